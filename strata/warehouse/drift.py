"""How far a warehouse is from the state it should have."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.schemas import TableSpec
from strata.warehouse.catalog import Warehouse


def outdated_rows(held: Warehouse, due: Warehouse, specs: list[TableSpec]) -> DataFrame:
    """Per table the rows held and due, and how many are held but not due, or due but not held.

    Copies count; ``cleaned_at`` does not.  Equal rows meet in one group, so each
    table is shuffled once, after copies were counted where they lie.
    """
    frames = []
    for spec in specs:
        columns = [c for c in spec.columns if c != "cleaned_at"]
        both = held.table(spec).select(*columns, F.lit(1).alias("h"), F.lit(0).alias("d"))
        both = both.unionByName(due.table(spec).select(*columns, F.lit(0).alias("h"), F.lit(1).alias("d")))
        rows = both.groupBy(*columns).agg(F.sum("h").alias("h"), F.sum("d").alias("d"))

        def total(value):
            return F.coalesce(F.sum(value), F.lit(0)).cast("long")

        frames.append(
            rows.agg(
                total(F.col("h")).alias("rows_held"),
                total(F.col("d")).alias("rows_due"),
                total(F.greatest(F.col("h") - F.col("d"), F.lit(0))).alias("outdated"),
                total(F.greatest(F.col("d") - F.col("h"), F.lit(0))).alias("missing"),
            ).select(F.lit(spec.qualified).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, frames)
