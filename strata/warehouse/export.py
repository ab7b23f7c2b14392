"""Text files of the star schema and the three views, for dashboard tools that read files.

An export is written aside, whole.  Then the one before is moved away and the
new one takes its place, so a reader of ``<folder>/current`` never meets tables
of two loads or half a file; between the two renames it finds no folder for a
moment.  The export before stays under ``<folder>/earlier`` until someone
removes it.

Files are comma-separated with a header each.  Fields are quoted where needed,
NULL is an empty field and empty text a quoted empty one.  Decimals carry all
their places and times a fraction only if they have one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType, TimestampNTZType

from strata.plans.views import VIEWS
from strata.schemas import GOLD_ORDER, GOLD_TABLES
from strata.sources.csv_files import READ_OPTIONS
from strata.warehouse.catalog import Warehouse

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def dashboard_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """What a dashboard reads: the four star-schema tables and the three views, by name."""
    tables = {GOLD_TABLES[name].qualified: wh.table(GOLD_TABLES[name]) for name in GOLD_ORDER}
    return tables | {f"gold.{name}": wh.view(name) for name in VIEWS}


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> dict[str, int]:
    """Write each table to ``<folder>/current/<name>``; returns the records per table.

    If a write fails, the earlier export stays in place.
    """
    export = uuid.uuid4().hex
    rows = {name: _write(df, f"{folder}/drafts/{export}/{name}") for name, df in tables.items()}
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    current, earlier = path(f"{folder}/current"), path(f"{folder}/earlier/{export}")
    replaced = files.exists(current)
    if replaced:
        files.mkdirs(earlier.getParent())
        if not files.rename(current, earlier):
            raise OSError(f"{folder}: the earlier export could not be moved aside")
    if not files.rename(path(f"{folder}/drafts/{export}"), current):
        if replaced:
            files.rename(earlier, current)
        raise OSError(f"{folder}: the new export could not be put in place")
    return rows


def _write(df: DataFrame, folder: str) -> int:
    counted = Observation(f"exported_{uuid.uuid4().hex}")
    as_text = [
        F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, (DecimalType, TimestampNTZType)) else F.col(f.name)
        for f in df.schema.fields
    ]
    df.select(as_text).observe(counted, F.count(F.lit(1)).alias("rows")).write.options(**WRITE_OPTIONS).csv(folder)
    return int(counted.get.get("rows", 0) or 0)


def read_exported(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    """One exported table, read back with its declared types."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(f"{folder}/current/{name}")
