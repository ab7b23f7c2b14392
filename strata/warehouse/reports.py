"""Result frames describing what a load did or would do."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.keys import rows_with_unseen_keys
from strata.operators.validation import bag_digest
from strata.schemas import BRONZE_TABLES, FEED_ORDER, RUN_LOG, TableSpec
from strata.warehouse.catalog import Warehouse
from strata.warehouse.loads import LayerResult, RunResult, TableLoad

LOADS_SCHEMA = "table_name string, rows_inserted bigint"
KEYED_LOADS_SCHEMA = "table_name string, rows_inserted bigint, min_new_key bigint, max_new_key bigint"
LOG_COLUMNS = [
    "log_id",
    "pipeline_name",
    "start_time",
    "end_time",
    "rows_processed",
    "status",
    "error_message",
]


def loads_frame(spark: SparkSession, loads: list[TableLoad], with_keys: bool = False) -> DataFrame:
    """One row per written table with its inserted rows (and new key range)."""
    if with_keys:
        rows = [(t.table, t.rows_inserted, t.min_new_key, t.max_new_key) for t in loads]
        return spark.createDataFrame(rows, KEYED_LOADS_SCHEMA)
    return spark.createDataFrame([(t.table, t.rows_inserted) for t in loads], LOADS_SCHEMA)


def loads_with_rows_after(wh: Warehouse, run: RunResult, specs: list[TableSpec]) -> DataFrame:
    """rows_inserted by ``run`` and the table's row count afterwards, per table."""
    inserted = {t.table: t.rows_inserted for t in run.loads}
    rows = [(s.qualified, inserted.get(s.qualified, 0), wh.row_count(s)) for s in specs]
    return wh.spark.createDataFrame(rows, "table_name string, rows_inserted bigint, rows_after bigint")


def layer_log_rows(wh: Warehouse, layers: list[LayerResult]) -> DataFrame:
    """The run-log rows the given layers appended."""
    ids = [layer.log_id for layer in layers if layer.log_id is not None]
    return wh.table(RUN_LOG).filter(F.col("log_id").isin(ids)).select(*LOG_COLUMNS)


def keyed_rows(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows whose load-key columns are all non-NULL."""
    cond = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return df.filter(cond)


def incremental_preview(wh: Warehouse, feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed, how many rows an incremental bronze run would append now.

    Nothing is written: each count is the anti join of the feed against its
    bronze table, the same plan the load itself runs.
    """
    frames = []
    for name in FEED_ORDER:
        spec = BRONZE_TABLES[name]
        unseen = rows_with_unseen_keys(feeds[name], wh.table(spec), spec.load_key)
        frames.append(unseen.agg(F.count(F.lit(1)).alias("rows_to_append")).select(
            F.lit(name).alias("feed"), "rows_to_append"
        ))
    return reduce(DataFrame.unionByName, frames)


def same_bag(a: DataFrame, b: DataFrame) -> bool:
    """Whether two frames hold the same rows with the same multiplicities."""
    return bag_digest(a) == bag_digest(b)
