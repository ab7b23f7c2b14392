"""Jobs over a warehouse that takes several deliveries: the first feeds, then the later ones by day."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import history
from strata.queries.common import SOURCE_NAME
from strata.queries.warehouse import snapshot_warehouse
from strata.schemas import BRONZE_TABLES, FEED_ORDER, GOLD_ORDER, GOLD_TABLES, SILVER_TABLES
from strata.session import scratch_location
from strata.sources.feeds import read_feeds, read_later_feeds
from strata.warehouse.catalog import Warehouse
from strata.warehouse.compaction import compact_tables as merge_small_files
from strata.warehouse.control import FixedClock
from strata.warehouse.drift import outdated_rows
from strata.warehouse.loads import run_pipeline
from strata.warehouse.parallel import for_each
from strata.warehouse.refresh import refresh_changed_rows as refresh

FIRST_DELIVERY = dt.date(2024, 1, 1)
LOADED = [BRONZE_TABLES[f] for f in FEED_ORDER] + [SILVER_TABLES[f] for f in FEED_ORDER] + [GOLD_TABLES[g] for g in GOLD_ORDER]


def later_deliveries(spark: SparkSession, data_dir: str) -> list[tuple[FixedClock, dict[str, DataFrame]]]:
    """The later feeds of each delivery day, oldest first, with a clock that reads that day."""
    later = read_later_feeds(spark, data_dir)
    days = reduce(DataFrame.union, [df.select("delivered_on") for df in later.values()]).distinct().collect()
    return [
        (
            FixedClock(dt.datetime.combine(day, dt.time())),
            {n: df.filter(F.col("delivered_on") == F.lit(day)).drop("delivered_on") for n, df in later.items()},
        )
        for (day,) in sorted(days)
    ]


def refreshed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """All deliveries applied, later rows replacing earlier ones of the same key."""
    wh = snapshot_warehouse(spark, data_dir)
    for clock, feeds in later_deliveries(spark, data_dir):
        refresh(wh, feeds, clock, SOURCE_NAME)
    return wh


def extended_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """All deliveries loaded incrementally, so that rows already held never change."""
    wh = snapshot_warehouse(spark, data_dir)
    for clock, feeds in later_deliveries(spark, data_dir):
        run_pipeline(wh, feeds, "incremental", clock, SOURCE_NAME)
    return wh


def refresh_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact with its customer after redelivered rows replaced their earlier versions."""
    wh = refreshed_warehouse(spark, data_dir)
    customers = wh.table(GOLD_TABLES["dim_customers"])
    return wh.table(GOLD_TABLES["fact_orders"]).join(customers, "customer_key").select(
        "order_id",
        "customer_id",
        "customer_city",
        "customer_state",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of a customer's place with its dates; contradicting rows go to a table beside it."""
    first = read_feeds(spark, data_dir)["customers"].withColumn("delivered_on", F.lit(FIRST_DELIVERY))
    cleaned = history.cleaned_deliveries(first.unionByName(read_later_feeds(spark, data_dir)["customers"]))
    folder = scratch_location(spark, "customer-history")
    history.conflicting_rows(cleaned).write.parquet(f"{folder}/quarantine")
    versions = history.customer_versions(cleaned)
    versions.write.parquet(f"{folder}/versions")
    return spark.read.schema(versions.schema).parquet(f"{folder}/versions")


def compact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of every warehouse table before and after small ones are merged."""
    done = merge_small_files(extended_warehouse(spark, data_dir), LOADED)
    # Tables whose rows had changed would have stopped the job.
    rows = [(c.table, c.rows, True, c.files_before, c.files_after) for c in done]
    return spark.createDataFrame(rows, "table_name string, rows bigint, same boolean, files_before bigint, files_after bigint")


def undo_last_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per table after a snapshot of old feeds replaced everything by mistake, and after it was taken back."""
    wh = extended_warehouse(spark, data_dir)
    run_pipeline(wh, read_feeds(spark, data_dir), "snapshot", FixedClock(dt.datetime(2024, 2, 1)), SOURCE_NAME)
    mistaken = [wh.row_count(s) for s in LOADED]
    wh.undo_last_run()
    rows = [(s.qualified, n, wh.row_count(s)) for s, n in zip(LOADED, mistaken)]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def warehouse_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows that incremental loads left out of date, per table, to decide when a refresh is due."""
    held, due = for_each(lambda load: load(spark, data_dir), (extended_warehouse, refreshed_warehouse))
    return outdated_rows(held, due, [SILVER_TABLES[f] for f in FEED_ORDER])
