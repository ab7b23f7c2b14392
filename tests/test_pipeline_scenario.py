import datetime as dt
from decimal import Decimal as D

import pytest

from strata.schemas import GOLD_TABLES, RUN_LOG, SILVER_TABLES, WATERMARK
from strata.warehouse.catalog import Warehouse
from strata.warehouse.control import FixedClock
from strata.warehouse.loads import run_pipeline
from tests import scenario

T1 = dt.datetime(2024, 1, 1)


def inserted(run):
    return [t.rows_inserted for t in run.loads]


@pytest.fixture(scope="module")
def runs(spark):
    wh = Warehouse.fresh(spark, "scenario")
    first = run_pipeline(wh, scenario.frames(spark, scenario.batch_one()), "snapshot", FixedClock(T1), "csv_feed")
    after_first = {
        v: sorted((tuple(r) for r in wh.view(v).collect()), key=str)
        for v in ("sales_summary", "product_performance", "customer_revenue")
    }
    second = run_pipeline(
        wh, scenario.frames(spark, scenario.batch_two()), "incremental",
        FixedClock(T1 + dt.timedelta(days=1)), "csv_feed",
    )
    after_second = {
        v: sorted((tuple(r) for r in wh.view(v).collect()), key=str)
        for v in ("sales_summary", "product_performance", "customer_revenue")
    }
    third = run_pipeline(
        wh, scenario.frames(spark, scenario.batch_two()), "Incremental",
        FixedClock(T1 + dt.timedelta(days=2)), "csv_feed",
    )
    return wh, (first, second, third), after_first, after_second


def test_rows_inserted_per_run(runs):
    _, (first, second, third), _, _ = runs
    assert inserted(first) == [5, 5, 5, 3, 5, 3, 5, 5, 2, 5, 3, 2, 4, 4]
    assert first.total_rows == 56
    assert inserted(second) == [2, 0, 2, 1, 1, 1, 0, 3, 1, 1, 1, 1, 1, 1]
    assert second.total_rows == 16
    assert inserted(third) == [1, 0, 1, 0, 0, 0, 0, 3, 0, 0, 0, 0, 0, 0]
    assert third.total_rows == 5


def test_views_after_first_run(runs):
    _, _, views, _ = runs
    assert sorted(views["sales_summary"], key=str) == sorted([
        (dt.date(2018, 1, 1), 2, D("44.00"), D("14.666666")),
        (dt.date(2018, 1, 2), 1, D("7.70"), D("7.700000")),
        (None, 1, None, None),
    ], key=str)
    assert views["product_performance"] == sorted(
        [("toys", 3, D("27.00")), ("Unknown", 1, D("20.01"))], key=str
    )
    assert views["customer_revenue"] == [
        ("c1", "SAO PAULO", "SP", 2, D("22.00")),
        ("c2", "RIO", " RJ", 1, D("22.00")),
    ]


def test_views_after_second_run(runs):
    _, _, _, views = runs
    assert (dt.date(2018, 1, 3), 1, D("30.00"), D("30.000000")) in views["sales_summary"]
    assert views["product_performance"] == sorted(
        [("books", 1, D("5.00")), ("toys", 6, D("51.00")), ("Unknown", 1, D("20.01"))], key=str
    )
    assert views["customer_revenue"] == [
        ("c1", "SAO PAULO", "SP", 2, D("22.00")),
        ("c2", "RIO", " RJ", 2, D("52.00")),
        ("c4", "RECIFE", "PE", 1, D("7.70")),
    ]


def test_state_after_third_run(runs):
    wh, _, _, _ = runs
    orders = {r["order_id"]: r["order_status"] for r in wh.table(SILVER_TABLES["orders"]).collect()}
    assert orders["o3"] == "shipped"
    sales = wh.table(GOLD_TABLES["fact_sales"]).collect()
    assert sum(1 for r in sales if r["order_id"] == "o1") == 2
    log = wh.table(RUN_LOG).collect()
    assert len(log) == 9 and {r["status"] for r in log} == {"success"}
    assert sorted(r["log_id"] for r in log) == list(range(1, 10))
    marks = wh.table(WATERMARK).collect()
    assert [(r["table_name"], r["load_type"]) for r in marks] == [("bronze", "incremental")]


def test_surrogate_keys_dense_and_continued(runs):
    wh, _, _, _ = runs
    for name, spec in GOLD_TABLES.items():
        keys = sorted(r[0] for r in wh.table(spec).select(spec.surrogate_key).collect())
        assert keys == list(range(1, len(keys) + 1)), name
    dims = {r["customer_id"]: r["customer_key"] for r in wh.table(GOLD_TABLES["dim_customers"]).collect()}
    import hashlib

    first_run = sorted(["c1", "c2", "c3"], key=lambda k: (hashlib.md5(k.encode()).hexdigest()[:4], k))
    assert {k: dims[k] for k in first_run} == {k: i + 1 for i, k in enumerate(first_run)}
    assert dims["c4"] == 4  # arrived in the second run: numbered on from the largest key
