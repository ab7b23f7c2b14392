"""Ranking rows inside groups that may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.staging import stage


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` with ``rank``: 0, 1, ... inside each group, in the given order.

    The rows are sorted into ranges by group and order, so a large group spans
    many ranges.  Each range numbers its own rows of a group, and one small row
    per group and range says how many came before.  Rows equal in group and
    order get different ranks.  NULL groups are groups; an empty table stays
    empty.
    """
    keys = [F.col(c) for c in (*groups, *order)]
    # Finding the ranges reads the rows once more, so they are computed before.
    df = stage(df, "unranked")
    spread = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    sorted_rows = stage(spread.withColumn("_place", F.monotonically_increasing_id()), "ranges")
    part = F.shiftright("_place", 33).alias("_part")
    starts = sorted_rows.groupBy(*groups, part).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stage(
        starts.select(
            *[F.col(g).alias(f"_{g}") for g in groups],
            "_part",
            (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        ),
        "offsets",
    )
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups]
    placed = sorted_rows.withColumn("_own", part)
    condition = F.col("_own") == F.col("_part")
    for equal in same:
        condition = condition & equal
    return placed.join(offsets, condition).select(*df.columns, (F.col("_place") + F.col("_shift")).alias("rank"))
