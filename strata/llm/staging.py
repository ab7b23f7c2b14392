"""Intermediate tables that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.session import scratch_location


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    Everything above is then computed a single time, survives lost executors,
    and later joins see a plain scan whose skewed partitions Spark can split.
    The files stay until the shared folder's own clean-up, as the returned
    DataFrame reads them lazily.
    """
    path = scratch_location(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
