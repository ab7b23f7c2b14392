"""Exact decimal aggregation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.schemas import SUM_MONEY


def money_sum(c: Column | str) -> Column:
    """Exact sum of money as DECIMAL(38,2); NULL when every input is NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(SUM_MONEY)


def truncated_ratio(numerator: str, denominator: str, scale: int = 6) -> Column:
    """``numerator / denominator`` truncated toward zero to ``scale`` places.

    Works on column names (or SQL expressions).  Integer division of the
    scaled numerator keeps the result exact; decimal division would round
    instead.  NULL when the denominator is 0 or NULL, or the numerator NULL.
    """
    factor = 10**scale
    unit = f"0.{'0' * (scale - 1)}1"
    return F.expr(
        f"CAST(CAST((({numerator}) * {factor}) DIV NULLIF({denominator}, 0) AS DECIMAL(20,0))"
        f" * {unit} AS DECIMAL(38,{scale}))"
    )
