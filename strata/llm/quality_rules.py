"""Quality rules kept as a ledger: one failure bit per rule, applied by versioned policies.

Every rule is evaluated once per document.  The ledger stores the measurements
and a bitmask of the failed rules; choosing another policy, or asking what a
single rule costs, then only needs bit arithmetic and never reads a text again.
Everything is built-in column expressions.

Words are maximal runs without ASCII white space, lines are separated by
newlines.  A NULL text counts as an empty one: no words, no lines with a word,
so it fails ``few_words``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3

# When a document fails, by rule.  A rule's bit is its position; add new rules at the end, so
# that stored ledgers keep their meaning.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 40 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}

POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2": ("few_words", "repeated_words", "many_symbols", "repeated_lines", "odd_word_length"),
}
CURRENT_POLICY = "2"
MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def policy_mask(policy: str) -> int:
    """The bits of the rules a policy applies."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _symbols(text: Column) -> Column:
    # Most texts hold no symbol: a plain search is far cheaper than the pattern.
    found = reduce(lambda a, b: a | b, [F.contains(text, F.lit(c)) for c in SYMBOLS])
    return F.when(found, F.regexp_count(text, F.lit(f"[{SYMBOLS}]"))).otherwise(0).cast("long")


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, n: total + n)


def rule_ledger(documents: DataFrame, text: str = "text", name: str = "ledger") -> DataFrame:
    """``documents`` with a struct called ``name``: the measurements and ``failed``, the failure bits.

    ``n_repeat_words`` counts the words inside three-word windows that occur at
    least twice.  Windows are compared by a 64-bit hash within one document:
    sorted with their positions, equal neighbours are the repeated ones, and
    each start covers the words up to the next start, three at most.
    """
    columns = [F.col(f"`{c}`") for c in documents.columns]
    # One column per step: a later step reads an array many times and must not recompute it.
    d = documents.select(F.struct(*columns).alias("d"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("t"))
    d = d.withColumn("words", F.split(F.btrim("t", F.lit(SPACES)), "[\\x20\\x09-\\x0D]+"))
    d = d.withColumn("lines", F.filter(F.split("t", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != ""))
    d = d.select(
        "d",
        "words",
        F.char_length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        _symbols(F.col("t")).alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    words = F.col("words")
    hashes = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
        lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, WINDOW)]),
    )
    n_words = F.when(words[0] == "", 0).otherwise(F.size(words)).cast("long").alias("n_words")
    counted = ["d", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    d = d.select(*counted, n_words, hashes.alias("hashes"))
    placed = F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    d = d.withColumn("placed", F.when(repeats, placed))
    around = F.col("placed")
    repeated = F.filter(
        around,
        lambda p, k: (F.get(around, k - 1)["h"] == p["h"]) | F.coalesce(F.get(around, k + 1)["h"] == p["h"], F.lit(False)),
    )
    d = d.withColumn("starts", F.sort_array(F.transform(repeated, lambda p: p["i"])))
    starts = F.col("starts")
    covered = F.transform(
        starts, lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW)))
    )
    measured = d.select(*counted, "n_words", F.coalesce(_total(covered), F.lit(0)).cast("long").alias("n_repeat_words"))
    bits = [F.when(F.expr(failed), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, failed in enumerate(RULES.values())]
    failed = reduce(lambda a, b: a.bitwiseOR(b), bits)
    # Spark would move a later filter on the ledger below all steps and so repeat them; it can't pass an explode.
    ledger = F.explode_outer(F.array(F.struct(*MEASUREMENTS, failed.alias("failed")))).alias(name)
    return measured.select(*[F.col(f"d.`{c}`") for c in documents.columns], ledger)


def rejected_by(policy: str, failed: Column | None = None) -> Column:
    """Whether a ledger's failure bits hold a rule of the policy."""
    failed = F.col("ledger.failed") if failed is None else failed
    return failed.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) != 0


def rule_ablation(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of a policy: documents failing it, and documents that only this rule rejects.

    The ledger is first reduced to one row per combination of failure bits, so
    the cost does not depend on the number of rules.  An empty ledger gives
    every rule with zero counts.
    """
    applied = F.col("ledger.failed").bitwiseAND(F.lit(policy_mask(policy)).cast("long"))
    combinations = ledger.groupBy(applied.alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    names = list(RULES)
    counts = []
    for rule in POLICIES[policy]:
        bit = F.lit(1 << names.index(rule)).cast("long")
        fails = F.col("failed").bitwiseAND(bit) != 0
        counts.append(
            F.struct(
                F.lit(rule).alias("rule"),
                F.coalesce(F.sum(F.when(fails, F.col("n"))), F.lit(0)).alias("n_failed"),
                F.coalesce(F.sum(F.when(F.col("failed") == bit, F.col("n"))), F.lit(0)).alias("n_only"),
            )
        )
    return combinations.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))
