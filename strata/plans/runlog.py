"""Reports over the run log (``control.pipeline_log``-shaped frames)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.runlog import elapsed_seconds, run_summary
from strata.operators.lineage import time_literal


def run_log_history(log: DataFrame) -> DataFrame:
    """The whole log, newest entry first (no limit)."""
    return log.orderBy(F.col("log_id").desc())


def run_durations(log: DataFrame) -> DataFrame:
    """Whole seconds crossed by each logged layer run."""
    return log.select(
        "log_id", "pipeline_name", "status", elapsed_seconds("start_time", "end_time").alias("elapsed_seconds")
    )


def run_summary_text(log: DataFrame) -> DataFrame:
    """One readable line per logged layer run."""
    seconds = elapsed_seconds("start_time", "end_time")
    return log.select(
        "log_id",
        run_summary("pipeline_name", "status", "rows_processed", "start_time", seconds).alias("summary"),
    )


def run_stats_by_layer(log: DataFrame) -> DataFrame:
    """Per layer: runs, failures, rows loaded, seconds taken, last success."""
    ok = F.col("status") == "success"
    return log.groupBy("pipeline_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failures"),
        F.coalesce(F.sum(F.when(ok, F.col("rows_processed"))), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.sum(elapsed_seconds("start_time", "end_time")).cast("bigint").alias("total_seconds"),
        F.max(F.when(ok, F.col("end_time"))).alias("last_success"),
    )


def run_total_rows(log: DataFrame, since: dt.datetime) -> DataFrame:
    """Rows loaded by successful layer runs that started at or after ``since``."""
    chosen = log.filter(
        (F.col("start_time") >= time_literal(since)) & (F.col("status") == "success")
    )
    return chosen.agg(F.coalesce(F.sum("rows_processed"), F.lit(0)).cast("bigint").alias("total_rows"))
