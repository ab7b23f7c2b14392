"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import stage


def _smallest_neighbour(links: DataFrame, node: str, neighbour: str) -> DataFrame:
    return stage(links.groupBy(F.col(node).alias("node")).agg(F.min(neighbour).alias("lowest")), "lowest")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Per linked node its ``component``: the smallest node reachable over the links.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  The links
    turn into stars around each component's smallest node after a number of
    rounds that grows with the logarithm of the longest path.  Each round is
    written out, so a lost executor costs one round at most, and both sides of
    its joins are plain scans, so the many links of one hub are split over
    tasks.  Links with a NULL end and links from a node to itself are ignored;
    no links give no rows.
    """
    high, low = F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    usable = links.filter((F.col(a) != F.col(b)) & F.col(a).isNotNull() & F.col(b).isNotNull())
    current, before = stage(usable.select(high, low).distinct(), "links"), None
    while True:
        state = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20)"))
        ).first()
        if state == before or state[0] == 0:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        before = state
        both = current.unionByName(current.select(F.col("low").alias("high"), F.col("high").alias("low")))
        lowest = _smallest_neighbour(both, "high", "low")
        to_lowest = F.least("node", "lowest")
        handed = stage(
            both.filter("low > high")
            .join(lowest, F.col("high") == F.col("node"))
            .select(F.col("low").alias("high"), to_lowest.alias("low"))
            .distinct(),
            "links",
        )
        lowest = _smallest_neighbour(handed, "high", "low")
        smaller = (
            handed.join(lowest, F.col("high") == F.col("node"))
            .filter("low > lowest")
            .select(F.col("low").alias("high"), F.col("lowest").alias("low"))
        )
        stars = lowest.select(F.col("node").alias("high"), F.col("lowest").alias("low"))
        current = stage(smaller.unionByName(stars).distinct(), "links")
