"""From raw documents to packed training windows: filter, de-duplicate, mix and pack a corpus.

Each stage is a function of (spark, docs, data_dir) and works on everything the
stage before it kept; ``run`` chains them over the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import line_crf, mixing, packing, quality_rules, simhash
from strata.llm.queries import KEEP_FROM, SHINGLE_WORDS, SIMHASH_RADIUS, VOCABULARY, WINDOW_TOKENS, read_table
from strata.llm.staging import stage
from strata.llm.tokens import tokenizer_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose lines the quality model finds good."""
    model = line_crf.train(docs, read_table(spark, data_dir, "labels"))
    return docs.filter(line_crf.quality_score(F.col("text"), model) >= KEEP_FROM)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the current rule policy."""
    # Longer than any column's name, so no document column is hidden by it.
    name = "ledger".ljust(1 + max(map(len, docs.columns)), "_")
    ledger = quality_rules.rule_ledger(docs, name=name)
    rejected = quality_rules.rejected_by(quality_rules.CURRENT_POLICY, F.col(f"{name}.failed"))
    return ledger.filter(~rejected).select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs, SHINGLE_WORDS, SIMHASH_RADIUS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for them."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every piece of every document and its place in the training windows."""
    return packing.pack_documents(docs, tokenizer_path(VOCABULARY), WINDOW_TOKENS)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each written out before the next begins."""
    docs = read_table(spark, data_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
