"""Mixing sources to target weights, exactly to the word where the lengths allow it.

Each source gets a word budget by weight, filled by choosing how many documents
of each exact length to take, and how often, so that their lengths sum to it.
Only the histogram of lengths is needed for that choice, one source at a time.
Which documents of a length are taken follows from a seeded hash of their id,
or of their text if they have none.

Size is the number of words split at ASCII white space; a NULL text has size 0.
A NULL source is a source of its own and comes last.  Repeated rows are taken
one by one.  An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.numbering import rank_within
from strata.llm.staging import stage

SPACES = "[^\\x20\\x09-\\x0D]+"
# Up to this many words of a budget are fitted exactly, whatever the lengths; about 6 bytes of memory each.
KNAPSACK_WORDS = 1_000_000


def word_count(text: Column) -> Column:
    """Number of words of a text column, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACES)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """Word budget per source from (source, source_size).

    Sources in code-point order take the weights in turn.  Together the budgets
    equal the total size; none exceeds ``most_repeats`` times its source, and
    what a capped source cannot take goes to the others by weight.  With the
    sources ordered by how soon their cap binds, the level at which the rest
    share what is left is a running sum.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (position % len(weights) + 1).cast("int"))
    cap = (F.col("source_size") * most_repeats).cast("double")
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    levels = (
        sizes.withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("capped_before", F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("weight_from", F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("level", (F.col("total") - F.col("capped_before")) / F.col("weight_from"))
        # The first source that stays below its cap sets the level for all that follow.
        .withColumn("open_level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything))
    )
    shared = F.coalesce(F.col("open_level") * F.col("weight"), F.col("cap"))
    return levels.select("source", "source_size", F.least("cap", shared).alias("target"))


def fit_budget(lengths: Sequence[int], counts: Sequence[int], budget: int, most_repeats: int = 1) -> list[int]:
    """How many documents of each length to take, repeats counted, so that the words come nearest to ``budget``.

    All documents are first taken equally often, and what is left goes to some
    of them once more, a like share of every length.  Where that misses the
    budget, as with few or very unequal documents, the knapsack may choose any
    number of repeats.  The nearest possible sum is then certain if the budget
    is at most ``KNAPSACK_WORDS`` or twice the longest document.
    """
    total = sum(length * count for length, count in zip(lengths, counts))
    if total == 0 or budget <= 0:
        return [0] * len(lengths)
    longest = max(lengths)
    whole = min(most_repeats, budget // total)
    # Keep a tenth of the share free, so that the knapsack has every length to choose from.
    even = [whole * n + min(n, n * (budget - whole * total) * 9 // (total * 10)) for n in counts]
    evenly = _top_up(lengths, even, [min(whole + 1, most_repeats) * n for n in counts], budget, longest)
    if _words(lengths, evenly) == budget:
        return evenly
    room = max(2 * longest, KNAPSACK_WORDS)
    share = [n * max(0, budget - room) // total for n in counts]
    freely = _top_up(lengths, share, [most_repeats * n for n in counts], budget, room)
    return min(evenly, freely, key=lambda taken: abs(_words(lengths, taken) - budget))


def _words(lengths: Sequence[int], taken: Sequence[int]) -> int:
    return sum(length * n for length, n in zip(lengths, taken))


def _top_up(lengths: Sequence[int], taken: Sequence[int], limits: Sequence[int], budget: int, room: int) -> list[int]:
    """Add to ``taken``, up to ``limits``, so that the words come nearest to ``budget``.

    Documents are added from the longest down until about ``room`` words are
    missing; a bounded knapsack finds the best way to fill these.  It remembers
    one number for each sum, whatever the number of lengths.
    """
    taken, rest = list(taken), budget - _words(lengths, taken)
    order = sorted((i for i, length in enumerate(lengths) if length > 0), key=lambda i: -lengths[i])
    for i in order:
        extra = min(limits[i] - taken[i], max(0, rest - room) // lengths[i])
        taken[i] += extra
        rest -= extra * lengths[i]
    # A document of more than twice the rest leads further away than taking none.
    usable = [i for i in reversed(order) if taken[i] < limits[i] and lengths[i] <= 2 * rest]
    if not usable:
        return taken
    end = rest + min(rest, lengths[usable[-1]]) + 1
    unit = gcd(*(lengths[i] for i in usable))
    nearest = [s for s in {rest // unit * unit, -(-rest // unit) * unit} if s < end]
    least = min(abs(s - rest) for s in nearest)
    nearest = [s for s in nearest if abs(s - rest) == least]
    reached, first_step, steps = np.zeros(end, bool), np.zeros(end, np.int32), []
    reached[0] = True
    for i in usable:
        free, size = min(limits[i] - taken[i], (end - 1) // lengths[i]), 1
        while free > 0 and not reached[nearest].any():
            portion = min(size, free)
            shift = portion * lengths[i]
            new = reached[:-shift] & ~reached[shift:]
            first_step[shift:][new] = len(steps)
            reached[shift:] |= new
            steps.append((i, portion))
            free -= portion
            size *= 2
    sums = np.flatnonzero(reached)
    best = int(sums[np.abs(sums - rest).argmin()])
    while best:
        i, portion = steps[first_step[best]]
        taken[i] += portion
        best -= portion * lengths[i]
    return taken


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3, seed: int = 7) -> DataFrame:
    """Per document: ``size``, ``source_size``, its source's ``target`` and ``taken``, the words the mix takes.

    ``taken`` is a whole multiple of ``size``: how often the document occurs in
    the mix, at most ``most_repeats`` times.  The choice depends on the rows
    and ``seed`` only, so reruns agree.
    """
    return _planned(documents, weights, most_repeats, seed).select("doc_id", "size", "source_size", "target", "taken", "repeats")


def _planned(documents: DataFrame, weights: Sequence[float], most_repeats: int, seed: int, *carried: str) -> DataFrame:
    """The plan of ``mix_sources`` with the columns ``carried`` of each row."""
    turn = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(seed), "text")).otherwise(F.xxhash64(F.lit(seed), "doc_id"))
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), turn.alias("turn"), *carried)
    ranked = rank_within(sized, ["source", "size"], ["turn", "doc_id", *carried])
    histogram = stage(ranked.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "lengths")
    totals = histogram.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = stage(source_targets(totals, weights, most_repeats), "targets")

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size", ignore_index=True)
        picked = fit_budget(rows["size"].tolist(), rows.n.tolist(), round(rows.target[0]), most_repeats)
        return rows.assign(picked=picked)

    chosen = stage(
        histogram.join(targets, histogram.source.eqNullSafe(targets.source))
        .select(histogram.source, "size", "n", "source_size", "target")
        .groupBy("source")
        .applyInPandas(choose, "source string, size long, n long, source_size long, target double, picked long"),
        "chosen",
    )
    same = ranked.source.eqNullSafe(chosen.source) & (ranked["size"] == chosen["size"])
    repeats = F.floor(F.col("picked") / F.col("n")) + (F.col("rank") < F.col("picked") % F.col("n")).cast("long")
    return ranked.join(chosen, same).select(
        "doc_id", ranked["size"], "source_size", "target", (ranked["size"] * repeats).alias("taken"), repeats.alias("repeats"), *carried
    )


def mixed_documents(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3, seed: int = 7) -> DataFrame:
    """The rows of ``documents`` as often as the mix takes them; documents it leaves out are gone.

    Documents without a word carry no weight in the mix and are left out.  Every
    other row counts for itself, whether its doc_id is repeated or missing.
    """
    # Rows are told apart by a number of their own, which has to be written to stay the same.
    # The row itself is kept whole in one column, so that its columns may have any name.
    whole = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("d")
    numbered = stage(documents.select(whole, F.monotonically_increasing_id().alias("_row")), "numbered")
    plan = _planned(numbered.select("d.doc_id", "d.source", "d.text", "_row"), weights, most_repeats, seed, "_row")
    times = plan.filter("taken > 0").select("_row", F.col("repeats").cast("int").alias("_times"))
    copies = F.explode(F.sequence(F.lit(1), F.col("_times")))
    return numbered.join(times, "_row").withColumn("_copy", copies).select("d.*")
