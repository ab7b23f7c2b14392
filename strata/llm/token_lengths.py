"""Token counts of a corpus for every context limit, from one exact length histogram.

The corpus is encoded once and reduced to the number of documents per encoded
length.  Sums over the lengths from a limit upwards then say, for that limit,
how many documents exceed it, how many tokens the corpus keeps when every
document is cut there, and how many it loses.

A NULL or empty text has length 0 and is counted.  An empty table gives an
empty histogram, whose answers are zeros and NULL quantiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tokens import token_count


def length_histogram(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``n_documents`` per encoded length ``n_tokens``; ``tokenizer`` is a vocabulary file."""
    counted = documents.select(token_count(F.col("text"), tokenizer).alias("n_tokens"))
    return counted.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_documents"))


def context_table(histogram: DataFrame) -> DataFrame:
    """Per length L of the histogram, what a context limit of L tokens means for the corpus.

    ``n_longer`` and ``tokens_longer``: documents over the limit and all their
    tokens.  ``tokens_kept``: the corpus when every document is cut at L.
    ``quantile``: share of documents of at most L tokens.  The histogram has
    one row per distinct length, few enough to be summed in order.
    """
    above = Window.orderBy(F.col("n_tokens").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    tokens = F.col("n_tokens") * F.col("n_documents")
    n_longer = F.coalesce(F.sum("n_documents").over(above), F.lit(0))
    tokens_longer = F.coalesce(F.sum(tokens).over(above), F.lit(0))
    table = histogram.select(
        "n_tokens",
        "n_documents",
        n_longer.alias("n_longer"),
        tokens_longer.alias("tokens_longer"),
        F.sum(tokens).over(everything).alias("tokens_total"),
        F.sum("n_documents").over(everything).alias("documents_total"),
    )
    kept = F.col("tokens_total") - F.col("tokens_longer") + F.col("n_longer") * F.col("n_tokens")
    return table.select(
        "n_tokens",
        "n_documents",
        "n_longer",
        "tokens_longer",
        kept.alias("tokens_kept"),
        (F.col("tokens_total") - kept).alias("tokens_lost"),
        (1 - F.col("n_longer") / F.col("documents_total")).alias("quantile"),
    )


def _total(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast("long")


def totals_at(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For any limits, also between the lengths that occur: documents over the limit, tokens kept and lost."""
    tokens, n = F.col("n_tokens"), F.col("n_documents")
    answers = [
        F.struct(
            F.lit(limit).cast("long").alias("context_limit"),
            _total(F.when(tokens > limit, n)).alias("n_longer"),
            _total(n * F.least(tokens, F.lit(limit))).alias("tokens_kept"),
            _total(n * F.greatest(tokens - limit, F.lit(0))).alias("tokens_lost"),
        )
        for limit in limits
    ]
    return histogram.agg(F.array(*answers).alias("answers")).select(F.inline("answers"))


def length_quantile(table: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of all documents do not exceed; from ``context_table``."""
    return table.filter(F.col("quantile") >= share).agg(F.min("n_tokens")).first()[0]
