"""Expressions over run-log rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Second boundaries crossed from ``start`` to ``end``.

    Both ends are truncated to the second first, so 12:00:00.900 to
    12:00:01.100 counts 1 and 12:00:00.100 to 12:00:00.900 counts 0.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff(
        "SECOND", F.date_trunc("second", s), F.date_trunc("second", e)
    ).cast("bigint")


def run_summary(
    name: Column | str,
    status: Column | str,
    rows: Column | str,
    start: Column | str,
    seconds: Column,
) -> Column:
    """'name | status | N rows | yyyy-MM-dd HH:mm:ss | Ns'; NULL if any part is NULL."""

    def c(x: Column | str) -> Column:
        return F.col(x) if isinstance(x, str) else x

    return F.concat(
        c(name),
        F.lit(" | "),
        c(status),
        F.lit(" | "),
        c(rows).cast("string"),
        F.lit(" rows | "),
        F.date_format(c(start), "yyyy-MM-dd HH:mm:ss"),
        F.lit(" | "),
        seconds.cast("string"),
        F.lit("s"),
    )
