"""Passages that repeat themselves back to back, found exactly in whole texts.

A run is a stretch of words with smallest period q (words q apart are equal), at
least ``exponent`` periods and ``shortest`` words long, that neither neighbouring
word extends.  Suffixes of a text that share their first words form classes.
Classes are united by decreasing length of the shared part; whenever two
positions of a class become neighbours at a distance within that length, the
text repeats there with that distance as its period.

A missing text counts as an empty one, which has no runs.  Texts of any length
are read whole; memory grows with the words of the longest text or with
``PORTION`` words, whichever is more, and time with n log n.  Repeated rows each
get their own result, and an empty table gives no rows.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain, count, zip_longest
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SHORTEST = 24
EXPONENT = 3
# Words looked at together; many short texts share the cost of one sort.
PORTION = 1 << 18
# Positions in one piece of an ordered set, which bounds what an insertion moves.
CHUNK = 1024


def _shared_prefix_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... symbols, until all differ.

    Suffixes with equal ranks begin alike.  A place beyond the end ranks lowest.
    Each step sorts only suffixes that still share their rank with another.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(symbols[order]) != 0]) if n else np.zeros(0, int)
    rank = np.full(n + 1, -1, np.int64)
    rank[order] = np.repeat(starts, np.diff(np.r_[starts, n]))
    levels, width = [rank], 1
    shared = np.repeat(np.diff(np.r_[starts, n]) > 1, np.diff(np.r_[starts, n]))
    open_ = order[shared]
    while len(open_):
        own, next_ = rank[open_], rank[np.minimum(open_ + width, n)]
        order = np.lexsort((next_, own))
        open_, own, next_ = open_[order], own[order], next_[order]
        new_group = np.r_[True, own[1:] != own[:-1]]
        new_part = new_group | np.r_[True, next_[1:] != next_[:-1]]
        place = np.arange(len(open_))
        group_start = np.maximum.accumulate(np.where(new_group, place, 0))
        part_start = np.maximum.accumulate(np.where(new_part, place, 0))
        rank = rank.copy()
        rank[open_] = own + part_start - group_start
        levels.append(rank)
        width *= 2
        alone = new_part & np.r_[new_part[1:], True]
        open_ = open_[~alone]
    return levels


def _neighbouring_suffixes(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes next to each other in sorted order with the length they share, where it is ``least`` or more."""
    levels = _shared_prefix_ranks(symbols)
    n = len(symbols)
    deep = levels[min(least.bit_length() - 1, len(levels) - 1)][:n]
    # Only suffixes that still share their first symbols at that depth can share enough.
    sizes = np.bincount(deep, minlength=n) if n else np.zeros(0, int)
    candidates = np.flatnonzero(sizes[deep] > 1) if n else np.zeros(0, int)
    ordered = candidates[np.argsort(levels[-1][candidates])]
    a, b = ordered[:-1], ordered[1:]
    shared = np.zeros(len(a), np.int64)
    for level in reversed(range(len(levels))):
        rank = levels[level]
        left, right = rank[np.minimum(a + shared, n)], rank[np.minimum(b + shared, n)]
        shared += np.where((left == right) & (left >= 0), 1 << level, 0)
    enough = shared >= least
    return a[enough], b[enough], shared[enough]


def _insert(chunks: list[list[int]], position: int) -> tuple[int | None, int | None]:
    """Add a position to an ordered set kept in short chunks; returns its neighbours."""
    c = max(0, bisect_right(chunks, position, key=itemgetter(0)) - 1) if len(chunks) > 1 else 0
    chunk = chunks[c]
    k = bisect_left(chunk, position)
    before = chunk[k - 1] if k else None
    after = chunk[k] if k < len(chunk) else chunks[c + 1][0] if c + 1 < len(chunks) else None
    chunk.insert(k, position)
    if len(chunk) > CHUNK:
        chunks[c : c + 1] = [chunk[: CHUNK // 2], chunk[CHUNK // 2 :]]
    return before, after


def _newly_adjacent(into: list[list[int]], new: list[list[int]]) -> Iterator[tuple[int, int]]:
    """Add all positions of ``new`` to ``into``; gives the pairs that only now stand side by side."""
    last = None
    positions = list(chain.from_iterable(new))
    for position, following in zip_longest(positions, positions[1:]):
        before, after = _insert(into, position)
        if before is not None and before != last:
            yield before, position
        if after is not None and (following is None or after < following):
            yield position, after
        last = position


def find_runs(symbols: np.ndarray, shortest: int = SHORTEST, exponent: int = EXPONENT) -> list[tuple[int, int, int]]:
    """All runs of a sequence of integers as (start, length, period), by start, then period."""
    # A run of length n and period q repeats its first n - q symbols, which is never less than this.
    least = max(1, -(-shortest * (exponent - 1) // exponent))
    a, b, shared = _neighbouring_suffixes(symbols, least)
    order = np.argsort(-shared, kind="stable")
    parent: dict[int, int] = {}
    members: dict[int, list[list[int]]] = {}
    sizes: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    runs = set()
    for left, right, length in zip(a[order].tolist(), b[order].tolist(), shared[order].tolist()):
        large, small = root(left), root(right)
        if sizes.get(large, 1) < sizes.get(small, 1):
            large, small = small, large
        parent[small] = large
        sizes[large] = sizes.get(large, 1) + sizes.pop(small, 1)
        into, new = members.setdefault(large, [[large]]), members.pop(small, [[small]])
        for i, j in _newly_adjacent(into, new):
            period = j - i
            if period <= length and period + length >= max(shortest, exponent * period):
                # Only the leftmost start of a run is its start.
                if i == 0 or symbols[i - 1] != symbols[j - 1]:
                    runs.add((i, period + length, period))
    return sorted(runs)


def _portions(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    portion, size = [], 0
    for text in texts:
        words = (text or b"").split()
        if portion and size + len(words) > PORTION:
            yield portion
            portion, size = [], 0
        portion.append(words)
        size += len(words)
    if portion:
        yield portion


def runs_of_texts(texts: list[list[bytes]], shortest: int = SHORTEST, exponent: int = EXPONENT) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words."""
    symbols, starts, size = [], [], 0
    for words in texts:
        # A word's number is its first place, so different texts share no number and no run crosses them.
        first: dict[bytes, int] = {}
        symbols.append(np.fromiter(map(first.setdefault, words, count(size)), np.int64, len(words)))
        starts.append(size)
        size += len(words)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    owners = np.array(starts)
    for start, length, period in find_runs(np.concatenate(symbols), shortest, exponent) if size else []:
        text = int(np.searchsorted(owners, start, side="right")) - 1
        found[text].append((start - starts[text], length, period))
    return found


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, each run cut down to its first period."""
    if not runs:
        return b" ".join(words)
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(keep).tolist()])


def periodic_runs(text: Column, shortest: int = SHORTEST, exponent: int = EXPONENT) -> Column:
    """Struct column: ``n_words``, ``runs`` (start, length, period) and the ``collapsed`` text.

    Words are maximal runs without ASCII white space.
    """

    @F.pandas_udf("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for portion in _portions(texts):
                for words, runs in zip(portion, runs_of_texts(portion, shortest, exponent)):
                    spans = [{"start": s, "length": n, "period": p} for s, n, p in runs]
                    rows.append((len(words), spans, collapse(words, runs).decode("utf-8", "replace")))
            yield pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    return found(text.cast("binary"))
