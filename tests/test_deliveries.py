"""Corrected rows, broken writes, merged files and loads taken back, on the hand-made marketplace."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.plans import history
from strata.plans.silver import CLEANERS, clean_order_items
from strata.schemas import BRONZE_TABLES, FEED_ORDER, FEEDS, GOLD_ORDER, GOLD_TABLES, RUN_LOG, SILVER_TABLES, WATERMARK
from strata.warehouse.catalog import Warehouse
from strata.warehouse.compaction import compact_tables
from strata.warehouse.control import FixedClock
from strata.warehouse.loads import LayerFailed, run_pipeline
from strata.warehouse.refresh import refresh_changed_rows
from tests import scenario

T1, T2, T3 = (dt.datetime(2024, 1, day) for day in (1, 2, 3))
TABLES = [BRONZE_TABLES[f] for f in FEED_ORDER] + [SILVER_TABLES[f] for f in FEED_ORDER] + [GOLD_TABLES[g] for g in GOLD_ORDER]
NOT_COMPARED = {"ingestion_timestamp", "source_system", "cleaned_at", "customer_key", "product_key", "sales_key", "order_key"}


def contents(wh, specs=TABLES, left_out=frozenset()):
    return {s.qualified: Counter(repr([r[c] for c in s.columns if c not in left_out]) for r in wh.table(s).collect()) for s in specs}


# Made-up corrections: a moved customer, one seen late, a new status, a buyer changed to an unknown one, and new lines.
CORRECTIONS = {
    "customers": [("c2", "u1", "20000", "niteroi", "rj"), ("c4", "u4", "40000", "recife", "pe"), (None, "u8", "1", "x", "xx")],
    "orders": [("o3", "c1", "delivered", "2018-01-05 10:00:00", *[None] * 4), ("o2", "c7", "created", *[None] * 5)],
    "order_items": [("o1", 2, "p2", None, None, "8.00", "1.00"), ("o4", None, "p1", None, None, "7.00", "0.70")],
    "products": [("p3", "books", None, None, 1, 300.0, None, None, None)],
    "payments": [("o2", 1, "boleto", 1, "25.00")],
}


def corrected(rows):
    """The feeds after the corrections, row by row."""
    result = {}
    for name, new in CORRECTIONS.items():
        at = [FEEDS[name].columns.index(k) for k in FEEDS[name].load_key]
        replaced = {tuple(r[i] for i in at) for r in new if None not in [r[i] for i in at]}
        result[name] = [r for r in rows[name] if tuple(r[i] for i in at) not in replaced] + new
    return result


@pytest.fixture(scope="module")
def loaded(spark):
    wh = Warehouse.fresh(spark, "corrections")
    run_pipeline(wh, scenario.frames(spark, scenario.batch_one()), "snapshot", FixedClock(T1), "csv_feed")
    return wh


def test_broken_third_table_leaves_the_layer(spark, loaded, monkeypatch):
    before = contents(loaded, [*SILVER_TABLES.values(), *GOLD_TABLES.values()])

    def breaking(bronze, cleaned_at):
        return clean_order_items(bronze, cleaned_at).withColumn("seller_id", F.raise_error(F.lit("disk full")).cast("string"))

    monkeypatch.setitem(CLEANERS, "order_items", breaking)
    rows = scenario.batch_two()
    with pytest.raises(LayerFailed):
        run_pipeline(loaded, scenario.frames(spark, rows), "snapshot", FixedClock(T2), "csv_feed")
    assert contents(loaded, [*SILVER_TABLES.values(), *GOLD_TABLES.values()]) == before
    log = {(r.pipeline_name.split(".")[0], r.status) for r in loaded.table(RUN_LOG).filter(F.col("start_time") == T2).collect()}
    assert log == {("bronze", "success"), ("silver", "failed")}
    # Bronze took the second batch and goes back with the run.
    loaded.undo_last_run()
    assert loaded.row_count(BRONZE_TABLES["customers"]) == len(scenario.CUSTOMERS_1)
    assert loaded.table(WATERMARK).first().last_load_date == T1


def test_corrections_merge_and_undo(spark, loaded):
    start = contents(loaded)
    keys = {r.customer_id: r.customer_key for r in loaded.table(GOLD_TABLES["dim_customers"]).collect()}
    refresh_changed_rows(loaded, scenario.frames(spark, CORRECTIONS), FixedClock(T3), "csv_feed")
    expected = Warehouse.fresh(spark, "expected")
    run_pipeline(expected, scenario.frames(spark, corrected(scenario.batch_one())), "snapshot", FixedClock(T3), "csv_feed")
    assert contents(loaded, left_out=NOT_COMPARED) == contents(expected, left_out=NOT_COMPARED)
    assert keys.items() <= {r.customer_id: r.customer_key for r in loaded.table(GOLD_TABLES["dim_customers"]).collect()}.items()

    refreshed = contents(loaded)
    done = compact_tables(loaded, TABLES)
    assert contents(loaded) == refreshed
    assert all(c.files_after <= c.files_before for c in done) and any(c.files_after < c.files_before for c in done)
    assert loaded.superseded_folders()
    loaded.undo_last_run()
    assert contents(loaded) == start


def test_customer_history(spark):
    days = [dt.date(2024, 1, d) for d in (1, 8, 15, 22)]
    rows = [
        ("a", "u", "1", " rio", "rj", days[0]),
        ("a", "u", "1", "RIO", "RJ", days[0]),
        ("a", "u", "1", "Rio ", "rj", days[1]),
        ("a", "u", "2", "niteroi", "rj", days[2]),
        ("a", "u", "1", "rio", "rj", days[3]),
        ("b", None, None, None, None, days[0]),
        ("b", None, None, None, None, days[1]),
        # Contradicting rows: neither counts on that day.
        ("b", "v", "1", "belem", "pa", days[2]),
        ("b", "v", "1", "recife", "pe", days[2]),
        (None, "v", "1", "recife", "pe", days[2]),
    ]
    columns = "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string"
    cleaned = history.cleaned_deliveries(spark.createDataFrame(rows, columns + ", delivered_on date"))
    versions = sorted((r.customer_id, r.customer_city, r.valid_from, r.valid_to) for r in history.customer_versions(cleaned).collect())
    assert versions == sorted(
        [("a", "RIO", days[0], days[2]), ("a", "NITEROI", days[2], days[3]), ("a", "RIO", days[3], None), ("b", None, days[0], None)], key=str
    )
    assert sorted(r.customer_city for r in history.conflicting_rows(cleaned).collect()) == ["BELEM", "RECIFE"]
