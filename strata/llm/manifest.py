"""A manifest of the documents table: one root digest, and a proof for every row.

Per language the rows' digests, in id order, are the leaves of a binary hash tree;
the trees' roots, in language order, are the leaves of one more tree.  H is the
lower-case hex SHA-256 of its inputs written one after the other.  A node without a
sibling is hashed alone.

Each tree is cut into aligned subtrees of ``height`` levels, and the subtrees' roots
are the leaves of the next tier, until one is left.  A subtree is stored as one
array in which every half-height part lies in one piece (van Emde Boas order), so that a
path from leaf to root touches few distant places at any cache or page size.

Missing values have their own mark, so they differ from empty ones.  Rows with
equal ids are ordered by digest; a missing id or language comes first.  Very long texts
are only hashed.  An empty table has no root and gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.numbering import rank_within
from strata.llm.staging import stage

HEIGHT = 10
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# Stands for the node itself in a step of a path: "*<sibling>", "<sibling>*", or "*" without one.
SELF = "*"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(columns: Sequence[str | Column] = COLUMNS) -> Column:
    """H over a row's values, each as its UTF-8 byte count, a colon and the value, or ``-`` if missing."""

    def framed(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[framed(c) for c in columns]), 256)


@cache
def addresses(levels: int) -> list[np.ndarray]:
    """For each level, top first, where the nodes of a full tree are stored.

    The upper half of the levels comes first, then each subtree below it, every part
    laid out by the same rule.
    """
    if levels == 1:
        return [np.zeros(1, np.int64)]
    above, below = addresses(levels // 2), addresses(levels - levels // 2)
    upper, lower = (1 << levels // 2) - 1, (1 << levels - levels // 2) - 1
    starts = upper + np.arange(upper + 1) * lower
    return above + [(starts[:, None] + level).ravel() for level in below]


def build_subtree(leaves: Sequence[str], height: int) -> np.ndarray:
    """All nodes of a subtree over 1 to 2**height digests, in stored order; absent ones are empty."""
    places = addresses(height + 1)
    nodes = np.zeros((2 << height) - 1, "S64")
    nodes[places[height][: len(leaves)]] = leaves
    n = len(leaves)
    for level in range(height, 0, -1):
        below = nodes[places[level][: n + n % 2]].tolist()
        n = (n + 1) // 2
        nodes[places[level - 1][:n]] = [sha256(a + b).hexdigest() for a, b in zip(below[::2], below[1::2])]
    return nodes


def steps_to_root(nodes: np.ndarray, height: int, places: np.ndarray) -> list[list[str]]:
    """Per leaf place the steps up to the subtree's root, each with its sibling where it has one."""
    stored = addresses(height + 1)
    columns = []
    for level in range(height, 0, -1):
        own = places >> (height - level)
        siblings = nodes[stored[level][own ^ 1]].tolist()
        columns.append([s.decode() + SELF if odd else SELF + s.decode() for s, odd in zip(siblings, (own & 1).tolist())])
    return [list(steps) for steps in zip(*columns)] if columns else [[] for _ in places]


def fold(leaf: str, steps: Sequence[str]) -> str:
    """The root that a leaf and the steps above it lead to."""
    for step in steps:
        leaf = sha256(step.replace(SELF, leaf).encode()).hexdigest()
    return leaf


def _subtrees(nodes: DataFrame, height: int) -> DataFrame:
    """One stored subtree per (tree, block) of ``nodes`` (tree, rank, digest), with its root."""
    sizes = nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("n"))
    blocks = nodes.withColumn("block", F.shiftright("rank", height)).join(stage(sizes, "tree-sizes"), "tree")
    # Without this, the join's partitioning by tree would also serve the grouping, one task for a whole tree.
    blocks = blocks.repartition("tree", "block")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        # A tree that fits into one subtree ends where one node is left.
        levels = min(height, (int(first.n) - 1).bit_length())
        subtree = build_subtree(rows.sort_values("rank").digest.tolist(), levels)
        root = subtree[0].decode()
        return pd.DataFrame({"tree": [first.tree], "block": [first.block], "levels": [levels], "nodes": [subtree.tobytes()], "root": [root]})

    return stage(
        blocks.groupBy("tree", "block").applyInPandas(build, "tree string, block long, levels int, nodes binary, root string"), "subtrees"
    )


def _with_steps(nodes: DataFrame, subtrees: DataFrame, height: int) -> DataFrame:
    """``nodes`` (tree, rank, ...) with ``steps``: up through its own subtree, then those of ``subtrees``' roots."""
    kept = [f for f in nodes.schema.fields if f.name not in ("tree", "rank")]
    keyed = nodes.withColumn("block", F.shiftright("rank", height))

    def climb(rows: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        subtree = stored.iloc[0]
        places = (rows["rank"] & ((1 << height) - 1)).to_numpy()
        own = steps_to_root(np.frombuffer(subtree.nodes, "S64"), int(subtree.levels), places)
        return rows.drop(columns="block").assign(steps=[steps + list(subtree.steps) for steps in own])

    schema = "tree string, rank long, " + "".join(f"{f.name} {f.dataType.simpleString()}, " for f in kept) + "steps array<string>"
    ordered = keyed.select("tree", "rank", *[f.name for f in kept], "block")
    return ordered.groupBy("tree", "block").cogroup(subtrees.groupBy("tree", "block")).applyInPandas(climb, schema)


def _tiers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """Stored subtrees of all trees in ``nodes`` (tree, rank, digest), tier over tier up to single roots."""
    tiers = [_subtrees(nodes, height)]
    while not tiers[-1].filter("block > 0").isEmpty():
        roots = tiers[-1].select("tree", F.col("block").alias("rank"), F.col("root").alias("digest"))
        tiers.append(_subtrees(roots, height))
    return tiers


def _steps_down(tiers: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """The lowest tier's subtrees, each with the steps from its root to the top; ``above`` has those of whole trees."""
    current = tiers[-1].join(above, "tree")
    for tier in reversed(tiers[:-1]):
        roots = tier.select("tree", F.col("block").alias("rank"))
        climbed = _with_steps(roots, current, height).select("tree", F.col("rank").alias("block"), "steps")
        current = tier.join(climbed, ["tree", "block"])
    return current


def dataset_manifest(rows: DataFrame, height: int = HEIGHT) -> DataFrame:
    """``rows`` (doc_id, lang, leaf, ...) with ``subroot``, ``root`` and ``steps``, the proof up to the root.

    ``leaf`` is the row's digest; other columns pass through and may not be named
    like the added ones, ``tree``, ``rank`` or ``block``.
    """
    # An absent language sorts before every other, the empty one included.
    leaves = rows.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))).drop("lang")
    leaves = stage(rank_within(leaves, ["tree"], ["doc_id", "leaf"]), "leaves")
    trees = _tiers(leaves.select("tree", "rank", F.col("leaf").alias("digest")), height)
    tops = trees[-1].select(F.col("tree").alias("lang_tree"), F.col("root").alias("digest"))
    tops = stage(rank_within(tops, [], ["lang_tree"]).withColumn("tree", F.lit("")), "subroots")
    crown = _tiers(tops.select("tree", "rank", "digest"), height)
    root = crown[-1].select("tree", F.array().cast("array<string>").alias("steps"))
    above = _with_steps(tops, _steps_down(crown, root, height), height)
    above = stage(above.select(F.col("lang_tree").alias("tree"), F.col("digest").alias("subroot"), "steps"), "crown")
    proven = _with_steps(leaves, _steps_down(trees, above.select("tree", "steps"), height), height)
    whole = crown[-1].first()
    return (
        proven.join(above.select("tree", "subroot"), "tree")
        .withColumn("root", F.lit(whole.root if whole else None).cast("string"))
        .withColumn("lang", F.when(F.col("tree") != "", F.substring("tree", 2, 2**31 - 1)))
        .drop("tree", "rank")
    )


def siblings_digest(steps: Column) -> Column:
    """H over the siblings on a proof, from the leaf up."""
    return F.sha2(F.replace(F.array_join(steps, ""), F.lit(SELF), F.lit("")), 256)


def folded_root(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to over the steps of a proof."""

    @F.pandas_udf("string")
    def folded(leaves: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([fold(node, path) for node, path in zip(leaves, paths)], dtype=object)

    return folded(leaf, steps)
