"""CSV ingest of the five feeds into the warehouse's source tables.

A feed file is comma-separated with a header line and standard quoting: a
field holding a comma, quote or line break is quoted and inner quotes are
doubled.  An empty unquoted field is NULL and a quoted empty field ("") is
empty text.  Files are read with the feed's declared schema (no inference),
every field of every line is parsed before the source table is replaced, and
a malformed field fails the ingest with the file's name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.validation import LoadRejected
from strata.schemas import FEEDS, SOURCE_TABLES
from strata.warehouse.catalog import Warehouse
from strata.warehouse.parallel import for_each

# Reader options.  Spark maps a field equal to ``nullValue`` to NULL; an
# unquoted empty field reads as that marker, a quoted empty field as "".  The
# NUL character does not occur in feed text, so only empty fields match it.
READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    # The header must name the declared columns in their order.
    "enforceSchema": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_feed_csv(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """A feed file (or folder of part files) read with the feed's declared schema."""
    return spark.read.schema(FEEDS[feed].schema).options(**READ_OPTIONS).csv(path)


def ingest_feed_files(wh: Warehouse, paths: dict[str, str]) -> dict[str, int]:
    """Replace the source tables of the given feeds from their files; returns rows per feed.

    Each file is parsed once.  Only when all of them are sound are the source
    tables replaced, together.
    """
    with wh.changes() as changes:

        def parse(feed: str) -> int:
            try:
                return changes.write(SOURCE_TABLES[feed], read_feed_csv(wh.spark, paths[feed], feed), overwrite=True)
            except Exception as exc:
                raise LoadRejected(f"malformed feed file {paths[feed]}: {str(exc).splitlines()[0]}") from exc

        return dict(zip(paths, for_each(parse, paths)))


def ingest_feed_csv(wh: Warehouse, path: str, feed: str) -> int:
    """Replace one feed's source table from its file; returns its rows."""
    return ingest_feed_files(wh, {feed: path})[feed]
