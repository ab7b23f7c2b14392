"""Readers for the raw feeds and the control-table snapshots in a data folder.

A data folder holds one Parquet table per feed (``src_<feed>.parquet``) plus
``load_log.parquet`` and ``load_watermark.parquet``.  Every reader applies the
declared schema, so a scan reads only the columns a plan uses and a column
type never depends on what the files happen to contain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from strata.schemas import FEED_ORDER, FEEDS, RUN_LOG, WATERMARK, FeedSpec, TableSpec


def _read(spark: SparkSession, path: str, columns: list[str], schema) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_feed(spark: SparkSession, data_dir: str, feed: str | FeedSpec) -> DataFrame:
    """One raw feed with its declared column order and types."""
    spec = FEEDS[feed] if isinstance(feed, str) else feed
    return _read(spark, f"{data_dir.rstrip('/')}/{spec.table}.parquet", spec.columns, spec.schema)


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All five feeds, keyed by feed name."""
    return {name: read_feed(spark, data_dir, name) for name in FEED_ORDER}


def read_later_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The deliveries after the first, per feed, with the day each row was delivered."""
    later = {}
    for name in FEED_ORDER:
        schema = StructType([*FEEDS[name].schema.fields, StructField("delivered_on", DateType())])
        later[name] = _read(spark, f"{data_dir.rstrip('/')}/later_{name}.parquet", schema.names, schema)
    return later


def _read_control(spark: SparkSession, data_dir: str, file: str, spec: TableSpec) -> DataFrame:
    return _read(spark, f"{data_dir.rstrip('/')}/{file}.parquet", spec.columns, spec.schema)


def read_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run-log history shipped with a data folder."""
    return _read_control(spark, data_dir, "load_log", RUN_LOG)


def read_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watermark table shipped with a data folder."""
    return _read_control(spark, data_dir, "load_watermark", WATERMARK)
