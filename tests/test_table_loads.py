"""Loading single tables, reopening a warehouse, and checks on appended rows only."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from strata.functions.parsing import parse_money
from strata.operators.lineage import stamp_lineage
from strata.schemas import BRONZE_TABLES, GOLD_TABLES, SILVER_TABLES
from strata.session import scratch_location
from strata.sources.feeds import read_feeds
from strata.warehouse.catalog import Warehouse
from strata.warehouse.control import FixedClock
from strata.warehouse.loads import load_bronze, load_table_from_feeds

CLOCK = FixedClock(dt.datetime(2024, 1, 1))


def test_reopened_warehouse_keeps_its_bucket_count(spark, tiny):
    root, feeds = scratch_location(spark, "reopened"), read_feeds(spark, tiny)
    first = Warehouse(spark, root, "layout_a_", buckets=8).create()
    load_bronze(first, feeds, "snapshot", CLOCK, "test")
    with pytest.raises(ValueError, match="8 buckets"):
        Warehouse(spark, root, "layout_b_", buckets=4)
    spec = BRONZE_TABLES["orders"]
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        for partitions in (4, 16):
            spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
            again = Warehouse(spark, root, f"layout_{partitions}_").create()
            table = again.table(spec)
            assert table.groupBy("order_id").count().agg(F.sum("count")).first()[0] == feeds["orders"].count()
            keyed = {n: f.dropna(subset=list(BRONZE_TABLES[n].load_key)) for n, f in feeds.items()}
            assert load_bronze(again, keyed, "incremental", CLOCK, "test").rows == 0
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_repeated_orders_do_not_stop_other_tables(spark, tiny):
    feeds = read_feeds(spark, tiny)
    changed = feeds["orders"].withColumn("order_status", F.lit("again"))
    feeds["orders"] = feeds["orders"].unionByName(changed)
    for spec in (SILVER_TABLES["customers"], GOLD_TABLES["dim_products"]):
        wh = Warehouse.fresh(spark, "single")
        assert load_table_from_feeds(wh, spec, feeds, CLOCK, "test").count() > 0


def test_changed_old_row_with_long_text_does_not_block_new_rows(spark, tiny):
    feeds = read_feeds(spark, tiny)
    wh = Warehouse.fresh(spark, "widths")
    load_bronze(wh, feeds, "snapshot", CLOCK, "test")
    keyed = {n: f.dropna(subset=list(BRONZE_TABLES[n].load_key)) for n, f in feeds.items()}
    keyed["customers"] = keyed["customers"].withColumn("customer_city", F.lit("x" * 500))
    assert load_bronze(wh, keyed, "incremental", CLOCK, "test").rows == 0


def test_load_time_does_not_depend_on_the_process_zone(spark):
    before = os.environ.get("TZ")
    try:
        os.environ["TZ"] = "America/New_York"
        time.tzset()
        row = stamp_lineage(spark.range(1), dt.datetime(2024, 1, 1), "test").first()
    finally:
        if before is None:
            del os.environ["TZ"]
        else:
            os.environ["TZ"] = before
        time.tzset()
    assert row.ingestion_timestamp == dt.datetime(2024, 1, 1)


def test_vast_exponents_are_decided_without_their_digits(spark):
    texts = ["1e-9999999", "-5E-999999999", "0e9999999", "1e9999999", "1e2", "1e0002", "2.5"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_money("t")).collect()
    assert [None if r[0] is None else float(r[0]) for r in rows] == [0, 0, 0, None, 100, 100, 2.5]
