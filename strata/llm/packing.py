"""Packing documents into fixed training windows with next to no padding.

A document longer than the window fills whole windows by itself; what remains
is one piece shorter than a window.  How those pieces share windows is decided
on their length histogram alone, so the decision costs the same for any corpus:
combinations of two or three lengths that fill a window exactly are enumerated,
non-negative least squares says how often to repeat each so that the histogram
is used up, and what rounding leaves is packed greedily, still on the histogram.
Documents then take their places by rank among the pieces of their length.

A NULL text is an empty document: its closing id alone.  Repeated rows are
packed one by one.  An empty table gives no pieces.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.numbering import rank_within
from strata.llm.staging import stage
from strata.llm.tokens import windows

PARTNERS = 12
SOLVER_STEPS = 400


def window_fillings(window: int, partners: int = PARTNERS) -> np.ndarray:
    """Rows of three ascending lengths that sum to ``window``; a first length of 0 marks a pair.

    All pairs, and for every smallest length ``partners`` evenly spread triples.
    """
    pairs = [(0, a, window - a) for a in range(1, window // 2 + 1)]
    triples = {
        (a, b, window - a - b)
        for a in range(1, window // 3 + 1)
        for b in np.linspace(a, (window - a) // 2, partners).astype(int).tolist()
    }
    return np.array(pairs + sorted(triples), dtype=np.int64)


def solve_repeats(fillings: np.ndarray, histogram: np.ndarray, steps: int = SOLVER_STEPS) -> np.ndarray:
    """Non-negative least squares: repeats of each filling that best use up the histogram.

    Accelerated projected gradient; the matrix has three entries per column,
    so it is applied by look-ups.  Length 0 stands for no piece and is free.
    """
    wanted = histogram.astype(float)
    wanted[0] = 0
    # The largest eigenvalue is bounded by the largest row sum times three entries per column.
    rate = 1.0 / (3 * np.bincount(fillings.ravel(), minlength=len(wanted))[1:].max())
    repeats = momentum = np.zeros(len(fillings))
    inertia = 1.0
    for _ in range(steps):
        used = np.bincount(fillings.ravel(), np.repeat(momentum, 3), len(wanted))
        missing = wanted - used
        missing[0] = 0
        following = np.maximum(0, momentum + rate * missing[fillings].sum(axis=1))
        next_inertia = (1 + np.sqrt(1 + 4 * inertia**2)) / 2
        momentum = following + (inertia - 1) / next_inertia * (following - repeats)
        repeats, inertia = following, next_inertia
    return repeats


def plan_windows(histogram: np.ndarray, window: int) -> list[tuple[tuple[int, ...], int]]:
    """Contents of all windows as (piece lengths, repeats), for piece counts by length.

    Every piece is placed.  The list has a few thousand entries at most per
    length combination used, however many pieces there are.
    """
    left = histogram.astype(np.int64).copy()
    plan = []
    if left[window]:
        plan.append(((window,), int(left[window])))
        left[window] = 0
    fillings = window_fillings(window)
    repeats = np.floor(solve_repeats(fillings, left[:window])).astype(np.int64)
    for k in np.argsort(-repeats, kind="stable"):
        if repeats[k] == 0:
            break
        lengths, needed = np.unique(fillings[k][fillings[k] > 0], return_counts=True)
        times = int(min(repeats[k], (left[lengths] // needed).min()))
        if times:
            left[lengths] -= times * needed
            plan.append((tuple(int(x) for x in fillings[k] if x), times))
    # The rest: start from the longest piece, always add the longest that still fits.
    while (present := np.flatnonzero(left)).size:
        space, lengths = window, []
        free = left.copy()
        while present.size and present[0] <= space:
            longest = int(present[np.searchsorted(present, space, side="right") - 1])
            lengths.append(longest)
            free[longest] -= 1
            space -= longest
            if not free[longest]:
                present = present[present != longest]
        used, needed = np.unique(lengths, return_counts=True)
        times = int((left[used] // needed).min())
        left[used] -= times * needed
        plan.append((tuple(lengths), times))
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]], window: int) -> pd.DataFrame:
    """For each run of ranks of a length: its first rank, first sequence and offset, ordered by length and rank."""
    next_rank = np.zeros(window + 1, np.int64)
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, next_rank[length], sequence, offset))
            next_rank[length] += times
            offset += length
        sequence += times
    places = pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"], dtype="int64")
    return places.sort_values(["length", "rank"], ignore_index=True)


def pack_documents(documents: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 2) -> DataFrame:
    """Every piece of every document with its place: ``sequence_id`` and ``offset``.

    ``tokenizer`` is the path of a vocabulary file.  A sequence's pieces follow
    each other without a gap from offset 0.
    """
    cut = documents.select("doc_id", F.inline(windows(F.col("text"), tokenizer, window, end_id)))
    pieces = rank_within(cut, ["length"], ["doc_id", "start"])
    # One row per length at most: a window's worth of numbers.
    counts = stage(pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")), "piece-lengths").toPandas()
    histogram = np.zeros(window + 1, np.int64)
    histogram[counts.length.to_numpy(np.int64)] = counts.n.to_numpy(np.int64)
    places = _places(plan_windows(histogram, window), window)
    starts = {length: rows.index[0] for length, rows in places.groupby("length")}
    ranks, sequences, offsets = (places[c].to_numpy() for c in ("rank", "sequence", "offset"))
    ends = {length: rows.index[-1] + 1 for length, rows in places.groupby("length")}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        found = np.empty(len(length), np.int64)
        lengths, wanted = length.to_numpy(), rank.to_numpy()
        for each in np.unique(lengths):
            rows = np.flatnonzero(lengths == each)
            first = starts[each]
            found[rows] = first + np.searchsorted(ranks[first : ends[each]], wanted[rows], side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[found] + wanted - ranks[found], "offset": offsets[found]})

    placed = pieces.withColumn("_place", place("length", "rank"))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "_place.sequence_id", "_place.offset")
