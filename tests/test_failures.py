"""Failed checks leave targets untouched, log the layer and stop the run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.validation import LoadRejected
from strata.schemas import BRONZE_TABLES, FEEDS, RUN_LOG, SILVER_TABLES, SOURCE_TABLES, WATERMARK
from strata.sources.csv_files import ingest_feed_csv
from strata.warehouse.catalog import Warehouse
from strata.warehouse.control import FixedClock
from strata.warehouse.loads import LayerFailed, run_pipeline
from tests import scenario

T1 = dt.datetime(2024, 1, 1)
T2 = dt.datetime(2024, 1, 2)


def fresh_after_first_run(spark, label):
    wh = Warehouse.fresh(spark, label)
    run_pipeline(wh, scenario.frames(spark, scenario.batch_one()), "snapshot", FixedClock(T1), "csv_feed")
    return wh


def last_log(wh):
    return wh.table(RUN_LOG).orderBy(F.col("log_id").desc()).first()


def test_conflicting_customer_keeps_old_silver(spark):
    wh = fresh_after_first_run(spark, "conflict")
    before = sorted(tuple(r) for r in wh.table(SILVER_TABLES["customers"]).collect())
    rows = scenario.batch_one()
    rows["customers"].append(("c1", "u1", "01001", "campinas", "SP"))
    with pytest.raises(LayerFailed):
        run_pipeline(wh, scenario.frames(spark, rows), "snapshot", FixedClock(T2), "csv_feed")
    assert sorted(tuple(r) for r in wh.table(SILVER_TABLES["customers"]).collect()) == before
    log = last_log(wh)
    assert (log["pipeline_name"], log["status"], log["rows_processed"]) == ("silver.usp_load_silver", "failed", 0)
    assert "customer_id" in log["error_message"]
    # no gold row after the failed silver layer
    assert wh.table(RUN_LOG).filter(F.col("start_time") == T2).count() == 2


def test_repeated_order_leaves_the_whole_layer(spark):
    wh = fresh_after_first_run(spark, "dup-order")
    items_before = wh.row_count(SILVER_TABLES["order_items"])
    rows = scenario.batch_one()
    rows["orders"].append(rows["orders"][0])
    rows["customers"].append(("c9", "u9", "90000", "natal", "rn"))
    with pytest.raises(LayerFailed, match="orders_clean"):
        run_pipeline(wh, scenario.frames(spark, rows), "snapshot", FixedClock(T2), "csv_feed")
    assert wh.row_count(SILVER_TABLES["customers"]) == 3  # checked, but not replaced either
    assert wh.row_count(SILVER_TABLES["orders"]) == 5  # untouched
    assert wh.row_count(SILVER_TABLES["order_items"]) == items_before


def test_overlong_state_fails_bronze_and_keeps_watermark(spark):
    wh = fresh_after_first_run(spark, "overlong")
    mark = wh.table(WATERMARK).first()
    rows = scenario.batch_one()
    rows["customers"][2] = ("c2", "u1", "20000", "rio", "ABCDEFGHIJK")
    with pytest.raises(LayerFailed, match="customer_state"):
        run_pipeline(wh, scenario.frames(spark, rows), "snapshot", FixedClock(T2), "csv_feed")
    assert wh.table(WATERMARK).first() == mark
    assert wh.row_count(BRONZE_TABLES["customers"]) == 5
    assert last_log(wh)["status"] == "failed"


def test_trailing_spaces_do_not_count_toward_width(spark):
    wh = Warehouse.fresh(spark, "width")
    rows = scenario.batch_one()
    rows["customers"][2] = ("c2", "u1", "20000", "rio", "RJ" + " " * 20)
    run_pipeline(wh, scenario.frames(spark, rows), "snapshot", FixedClock(T1), "csv_feed", layers=("bronze",))
    assert wh.row_count(BRONZE_TABLES["customers"]) == 5


def test_unknown_mode_rejected_before_any_write(spark):
    wh = Warehouse.fresh(spark, "mode")
    for mode in ("full", "incremental ", "", None):
        with pytest.raises(ValueError):
            run_pipeline(wh, scenario.frames(spark, scenario.batch_one()), mode, FixedClock(T1), "csv_feed")
    assert wh.row_count(RUN_LOG) == 0 and wh.row_count(BRONZE_TABLES["customers"]) == 0


def test_malformed_csv_keeps_source_table(spark, tmp_path):
    wh = Warehouse.fresh(spark, "csv")
    # made-up order lines; the second file carries a deliberately corrupted line number
    good = tmp_path / "items.csv"
    good.write_text(
        "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"
        'o1,1,p1,s1,2018-01-01 10:00:00,"10.00",1.00\n'
        "o1,2,p1,s1,,10.00,\n"
    )
    assert ingest_feed_csv(wh, str(good), "order_items") == 2
    bad = tmp_path / "items_bad.csv"
    bad.write_text(good.read_text() + "o2,x1,p2,s1,,5.00,0.50\n")
    with pytest.raises(LoadRejected, match="items_bad.csv"):
        ingest_feed_csv(wh, str(bad), "order_items")
    assert wh.row_count(SOURCE_TABLES["order_items"]) == 2


def test_csv_round_trip_of_awkward_text(spark, tmp_path):
    # made-up customer rows with quotes, commas, line breaks, tabs, spaces and accents
    rows = [
        ("c1", "u1", "01001", ' "quoted", city ', "sp"),
        ("c2", "u2", "", "two\nlines", " rj"),
        ("c3", None, "30000", "tab\there  ", "pa"),
        ("c4", "u4", "40000", "belém", "pe"),
        ("c5", "u5", "50000", "belém", None),
    ]
    df = spark.createDataFrame(rows, FEEDS["customers"].schema)
    path = str(tmp_path / "customers")
    df.write.options(header="true", escape='"', ignoreLeadingWhiteSpace="false",
                     ignoreTrailingWhiteSpace="false").csv(path)
    wh = Warehouse.fresh(spark, "csv-round")
    assert ingest_feed_csv(wh, path, "customers") == 5
    back = wh.table(SOURCE_TABLES["customers"])
    assert sorted((tuple(r) for r in back.collect()), key=str) == sorted(rows, key=str)
