"""Nearest neighbours by random projections to a few dimensions and kd-trees over them.

Projecting on Gaussian directions keeps distances in proportion: the squared
projected distance of a pair, divided by its squared true distance, follows a
chi-square distribution.  So vectors are looked up in order of their projected
distance and verified with the original vectors until the test says that any
vector still as close as the k-th found would almost surely have come by.

A first kd-tree, fitted on a bounded sample, deals all vectors out to cells.  A
query searches its own cell, then every cell that the test cannot rule out.  A
task holds one part of a cell, for which it builds a tree of its own, and one
block of the queries that search there; both are of bounded size.

Vectors that are NULL, zero or hold a NULL, NaN or infinite component take no
part.  Fewer than k candidates give fewer rows; an empty table gives none.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.staging import stage

DIMENSIONS = 8
CONFIDENCE = 0.97
SAMPLE = 20_000
CELL_ROWS = 8_000
# Queries that search a part of a cell at once.
BLOCK_ROWS = 8_000
LEAF_ROWS = 32
LEAVES_AT_ONCE = 8


def chi_square(x: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Chi-square distribution function for an even number of dimensions."""
    half = np.asarray(x, float) / 2
    with np.errstate(over="ignore", invalid="ignore"):
        tail = np.exp(-half) * sum(half**i / factorial(i) for i in range(dimensions // 2))
    return np.where(np.isfinite(half), 1 - tail, 1.0)


def kd_boxes(points: np.ndarray, leaf_rows: int, whole_space: bool = False) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Leaves of a kd-tree: row numbers per leaf, and the lower and upper corners of their boxes.

    Splits at the median of the widest dimension.  Boxes are tight around the
    leaf's points, or together cover the whole space.
    """
    infinite = np.full(points.shape[1], np.inf)
    waiting, leaves = [(np.arange(len(points)), -infinite, infinite)], []
    while waiting:
        rows, low, high = waiting.pop()
        inside = points[rows]
        spread = np.ptp(inside, axis=0) if len(rows) else np.zeros(points.shape[1])
        axis = int(spread.argmax())
        if len(rows) <= leaf_rows or spread[axis] == 0:
            leaves.append((rows, low, high) if whole_space or not len(rows) else (rows, inside.min(axis=0), inside.max(axis=0)))
            continue
        cut = float(np.median(inside[:, axis]))
        left = inside[:, axis] <= cut
        if left.all():
            cut = float(np.nextafter(cut, -np.inf))
            left = inside[:, axis] <= cut
        below, above = high.copy(), low.copy()
        below[axis], above[axis] = cut, cut
        waiting += [(rows[left], low, below), (rows[~left], above, high)]
    rows, lows, highs = zip(*leaves)
    return list(rows), np.array(lows), np.array(highs)


def box_distances(point: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Squared distance from a point to each box, 0 inside."""
    gap = np.maximum(np.maximum(lows - point, point - highs), 0)
    return (gap * gap).sum(axis=1)


@dataclass
class Cells:
    """Projection directions and the boxes that deal the projected space out."""

    directions: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def of(self, projected: np.ndarray) -> np.ndarray:
        """The cell of each projected vector; a point on a border belongs to the lower side."""
        cell = np.zeros(len(projected), np.int64)
        for k, (low, high) in enumerate(zip(self.lows, self.highs)):
            cell[((projected > low) & (projected <= high)).all(axis=1)] = k
        return cell


def in_bounded_groups(
    index: DataFrame, queries: DataFrame, part_rows: int = CELL_ROWS, block_rows: int = BLOCK_ROWS
) -> tuple[DataFrame, DataFrame]:
    """``index`` and ``queries`` with the columns cell, part and block, by which each query meets each vector of its ``cells`` once.

    Hashes of the rows deal a cell's vectors out to parts and its queries to
    blocks, of about ``part_rows`` and ``block_rows`` at most.  Every part is
    repeated for every block of its cell and the other way round.
    """
    parts = index.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / part_rows).alias("parts"))
    blocks = queries.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks"))
    # One row per cell, so at most as many as the sample has.
    sizes = F.broadcast(stage(parts.join(blocks, "cell"), "cell-sizes"))
    left = (
        index.join(sizes, "cell")
        .withColumn("part", F.pmod(F.xxhash64("vec_id", "embedding"), "parts"))
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    )
    right = (
        queries.withColumn("cell", F.explode("cells"))
        .join(sizes, "cell")
        .withColumn("block", F.pmod(F.xxhash64("query_id", "embedding"), "blocks"))
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    )
    return left.drop("parts", "blocks"), right.drop("parts", "blocks", "cells")


def search_cell(vectors: np.ndarray, ids: np.ndarray, queries: pd.DataFrame, directions: np.ndarray, k: int) -> pd.DataFrame:
    """The k nearest of a cell's vectors for each query, its own id left out.

    ``queries.bound`` is the distance of the k-th neighbour known so far.
    """
    projected = vectors @ directions
    leaves, lows, highs = kd_boxes(projected, LEAF_ROWS)
    found = []
    for query_id, query, bound in zip(queries.query_id, queries.embedding, queries.bound):
        query = np.asarray(query, float)
        away = box_distances(query @ directions, lows, highs)
        order = np.argsort(away, kind="stable")
        near, near_ids = np.empty(0), np.empty(0, np.int64)
        for at in range(0, len(order), LEAVES_AT_ONCE):
            reach = min(bound, near[k - 1]) if len(near) >= k else bound
            if reach < np.inf and away[order[at]] > 0 and (reach == 0 or chi_square(away[order[at]] / reach**2) >= CONFIDENCE):
                break
            rows = np.concatenate([leaves[leaf] for leaf in order[at : at + LEAVES_AT_ONCE]])
            rows = rows[ids[rows] != query_id]
            difference = vectors[rows] - query
            near = np.concatenate([near, np.sqrt((difference * difference).sum(axis=1))])
            near_ids = np.concatenate([near_ids, ids[rows]])
            best = np.lexsort([near_ids, near])[:k]
            near, near_ids = near[best], near_ids[best]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": near_ids, "score": near}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def usable(vector: Column) -> Column:
    """Whether a vector takes part: finite components only, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, seed: int = 11) -> DataFrame:
    """For every query row of (vec_id, embedding) its k nearest other rows: query_id, rank, vec_id, score.

    ``score`` is the Euclidean distance of the original vectors, ties go to the
    smaller vec_id.  Of equal vectors only the k + 1 smallest ids can ever be
    among the nearest, so the index drops further copies without loss.
    """
    valid = stage(vectors.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", "embedding"), "vectors")
    n = valid.count()
    sample = np.array(valid.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas().embedding.tolist(), float)
    if n == 0:
        return valid.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    directions = np.random.default_rng(seed).normal(size=(sample.shape[1], DIMENSIONS))
    _, lows, highs = kd_boxes(sample @ directions, max(LEAF_ROWS, CELL_ROWS * len(sample) // n), whole_space=True)
    cells = Cells(directions, lows, highs)

    @F.pandas_udf("long")
    def own_cell(embedding: pd.Series) -> pd.Series:
        return pd.Series(cells.of(np.array(embedding.tolist(), float) @ cells.directions))

    @F.pandas_udf("array<long>")
    def open_cells(embedding: pd.Series, own: pd.Series, bound: pd.Series) -> pd.Series:
        routes = []
        for vector, home, reach in zip(embedding, own, bound):
            away = box_distances(np.asarray(vector, float) @ cells.directions, cells.lows, cells.highs)
            with np.errstate(divide="ignore", invalid="ignore"):
                closed = (away > 0) & (chi_square(away / reach**2) >= CONFIDENCE)
            routes.append([c for c in np.flatnonzero(~closed).tolist() if c != home])
        return pd.Series(routes, dtype=object)

    copies = Window.partitionBy("embedding").orderBy("vec_id")
    index = stage(
        valid.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy").withColumn("cell", own_cell("embedding")),
        "index",
    )

    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_cell(np.array(rows.embedding.tolist(), float), rows.vec_id.to_numpy(), queries, cells.directions, k)

    def searched(queries: DataFrame) -> DataFrame:
        group = ["cell", "part", "block"]
        left, right = in_bounded_groups(index, queries)
        return left.groupBy(*group).cogroup(right.groupBy(*group)).applyInPandas(search, "query_id long, vec_id long, score double")

    def nearest(found: DataFrame) -> DataFrame:
        by_distance = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return found.withColumn("rank", F.row_number().over(by_distance)).filter(F.col("rank") <= k)

    queries = valid.filter(is_query).select(F.col("vec_id").alias("query_id"), "embedding", own_cell("embedding").alias("cell"))
    own = queries.select("query_id", "embedding", F.array("cell").alias("cells"), F.lit(float("inf")).alias("bound"))
    first = stage(nearest(searched(own)).drop("rank"), "first-cells")
    bounds = first.groupBy("query_id").agg(F.when(F.count("score") >= k, F.max("score")).alias("bound"))
    onward = stage(
        queries.join(bounds, "query_id", "left")
        .withColumn("bound", F.coalesce("bound", F.lit(float("inf"))))
        .select("query_id", "embedding", open_cells("embedding", "cell", "bound").alias("cells"), "bound"),
        "onward",
    )
    return nearest(first.unionByName(searched(onward))).select("query_id", "rank", "vec_id", "score")
