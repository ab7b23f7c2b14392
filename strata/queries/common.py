"""Shared inputs of the named queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from strata.plans.silver import CleanTables
from strata.sources.feeds import read_feeds

# Run time and source name the fixed-clock jobs use.
RUN_TIME = dt.datetime(2024, 1, 1, 0, 0, 0)
SOURCE_NAME = "csv_feed"


def clean_tables(spark: SparkSession, data_dir: str) -> CleanTables:
    """The five feeds of ``data_dir``, cleaned lazily as silver defines."""
    return CleanTables(read_feeds(spark, data_dir), RUN_TIME)
