"""Streaming jobs on small hand-built arrival files, stopped and restarted."""

import datetime as dt
from decimal import Decimal

from strata.plans import views
from strata.plans.silver import clean_orders, clean_payments
from strata.schemas import BRONZE_TABLES, FEEDS, SILVER_TABLES
from strata.streaming import DailySalesStream, clean_lines_stream, land_feed_stream
from strata.warehouse.catalog import Warehouse
from tests import scenario


def arrive(spark, rows, feed, folder):
    spark.createDataFrame(rows, FEEDS[feed].schema).write.parquet(folder)


def test_landing_is_exactly_once_across_restarts(spark, tmp_path):
    wh = Warehouse.fresh(spark, "stream-land", buckets=0)
    rows = scenario.CUSTOMERS_1 + [scenario.CUSTOMERS_1[0]]  # a repeated row stays repeated
    arrivals, checkpoint = str(tmp_path / "in"), str(tmp_path / "ck")
    arrive(spark, rows[:3], "customers", f"{arrivals}/a")
    land_feed_stream(wh, "customers", f"{arrivals}/*", checkpoint, "csv_feed").awaitTermination()
    # a restart with nothing new lands nothing
    land_feed_stream(wh, "customers", f"{arrivals}/*", checkpoint, "csv_feed").awaitTermination()
    arrive(spark, rows[3:], "customers", f"{arrivals}/b")
    land_feed_stream(wh, "customers", f"{arrivals}/*", checkpoint, "csv_feed").awaitTermination()
    landed = wh.table(BRONZE_TABLES["customers"])
    got = sorted((tuple(r)[:5] for r in landed.collect()), key=repr)
    assert got == sorted(rows, key=repr)
    assert {r["source_system"] for r in landed.collect()} == {"csv_feed"}


def test_line_cleaning_matches_batch_rules(spark, tmp_path):
    wh = Warehouse.fresh(spark, "stream-lines", buckets=0)
    rows = scenario.ITEMS_1 + [(None, 1, "p1", None, None, "1.00", "1.00")]  # NULL order id is dropped
    arrivals = str(tmp_path / "in")
    arrive(spark, rows[:2], "order_items", f"{arrivals}/a")
    clean_lines_stream(wh, f"{arrivals}/*", str(tmp_path / "ck")).awaitTermination()
    arrive(spark, rows[2:], "order_items", f"{arrivals}/b")
    clean_lines_stream(wh, f"{arrivals}/*", str(tmp_path / "ck")).awaitTermination()
    got = wh.table(SILVER_TABLES["order_items"]).drop("cleaned_at")
    assert got.count() == 5
    prices = sorted((r["order_id"], r["price"], r["freight_value"]) for r in got.collect() if r["order_id"] == "o2")
    assert prices == [("o2", Decimal("20.01"), None)]


def test_daily_sales_wait_for_late_orders(spark, tmp_path):
    job = DailySalesStream(spark, str(tmp_path / "state"), str(tmp_path / "summary"))
    orders_in, payments_in, ck = str(tmp_path / "orders"), str(tmp_path / "payments"), str(tmp_path / "ck")
    # payments arrive first; their orders only in the next round
    arrive(spark, scenario.PAYMENTS_1, "payments", f"{payments_in}/a")
    arrive(spark, scenario.ORDERS_1[:1], "orders", f"{orders_in}/a")
    job.start(f"{orders_in}/*", f"{payments_in}/*", ck).awaitTermination()
    first = {r["order_date"]: r["total_orders"] for r in job.result().collect()}
    assert first == {dt.date(2018, 1, 1): 1}
    arrive(spark, scenario.ORDERS_1[1:], "orders", f"{orders_in}/b")
    job.start(f"{orders_in}/*", f"{payments_in}/*", ck).awaitTermination()
    orders = clean_orders(spark.createDataFrame(scenario.ORDERS_1, FEEDS["orders"].schema))
    payments = clean_payments(spark.createDataFrame(scenario.PAYMENTS_1, FEEDS["payments"].schema))
    expected = sorted((tuple(r) for r in views.sales_summary(orders, payments).collect()), key=repr)
    assert sorted((tuple(r) for r in job.result().collect()), key=repr) == expected
