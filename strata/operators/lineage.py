"""Lineage columns stamped on landed rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def time_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ constant of exactly this wall-clock time, whatever the process's or session's zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def stamp_lineage(df: DataFrame, ingested_at: dt.datetime, source_system: str) -> DataFrame:
    """Add ``ingestion_timestamp`` (one value for the whole load) and ``source_system``."""
    return df.withColumns(
        {
            "ingestion_timestamp": time_literal(ingested_at),
            "source_system": F.lit(source_system).cast("string"),
        }
    )


def stamp_cleaned_at(df: DataFrame, cleaned_at: dt.datetime | None) -> DataFrame:
    """Add the ``cleaned_at`` audit column; None stamps the batch's own time."""
    value = time_literal(cleaned_at) if cleaned_at is not None else F.localtimestamp()
    return df.withColumn("cleaned_at", value)


def apply_column_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Add each defaulted column the frame lacks (columns it has are left alone)."""
    missing = {name: value for name, value in defaults.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df
