"""Reports over a data folder's run log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.plans import runlog
from strata.sources.feeds import read_run_log

# Start of the window run_total_rows sums over.
TOTAL_ROWS_SINCE = dt.datetime(2023, 1, 1, 0, 0, 0)


def run_log_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run log, newest entry first."""
    return runlog.run_log_history(read_run_log(spark, data_dir))


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elapsed whole seconds of each logged layer run."""
    return runlog.run_durations(read_run_log(spark, data_dir))


def run_summary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One readable summary line per logged layer run."""
    return runlog.run_summary_text(read_run_log(spark, data_dir))


def run_stats_by_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per layer: runs, failures, rows loaded, time taken and last success."""
    return runlog.run_stats_by_layer(read_run_log(spark, data_dir))


def run_total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded by successful layer runs started on or after 2023-01-01."""
    return runlog.run_total_rows(read_run_log(spark, data_dir), TOTAL_ROWS_SINCE)


ELAPSED = (
    "CAST(epoch(date_trunc('second', end_time)) - epoch(date_trunc('second', start_time)) AS BIGINT)"
)

RUN_LOG_HISTORY_DUCKDB_SQL = """
SELECT log_id, pipeline_name, start_time, end_time, rows_processed, status, error_message
FROM load_log ORDER BY log_id DESC
"""

RUN_DURATIONS_DUCKDB_SQL = f"""
SELECT log_id, pipeline_name, status, {ELAPSED} AS elapsed_seconds FROM load_log
"""

RUN_SUMMARY_TEXT_DUCKDB_SQL = f"""
SELECT log_id,
       pipeline_name || ' | ' || status || ' | ' || CAST(rows_processed AS VARCHAR) || ' rows | '
       || strftime(start_time, '%Y-%m-%d %H:%M:%S') || ' | ' || CAST({ELAPSED} AS VARCHAR) || 's'
       AS summary
FROM load_log
"""

RUN_STATS_BY_LAYER_DUCKDB_SQL = f"""
SELECT pipeline_name, COUNT(*) AS runs,
       COUNT(*) FILTER (WHERE status = 'failed') AS failures,
       CAST(COALESCE(SUM(rows_processed) FILTER (WHERE status = 'success'), 0) AS BIGINT) AS rows_loaded,
       CAST(SUM({ELAPSED}) AS BIGINT) AS total_seconds,
       MAX(end_time) FILTER (WHERE status = 'success') AS last_success
FROM load_log GROUP BY 1
"""

RUN_TOTAL_ROWS_DUCKDB_SQL = """
SELECT CAST(COALESCE(SUM(rows_processed), 0) AS BIGINT) AS total_rows
FROM load_log
WHERE start_time >= TIMESTAMP '2023-01-01 00:00:00' AND status = 'success'
"""
