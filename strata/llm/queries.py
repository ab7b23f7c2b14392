"""The text-preparation jobs over a data folder's tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, licenses, line_crf, main_text, mixing, neighbours, packing, quality_rules, simhash, token_lengths, warc
from strata.llm.tokens import tokenizer_path

SHINGLE_WORDS = 4
SIMHASH_RADIUS = 4
VOCABULARY = "word_bpe_49k.json"
WINDOW_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    return simhash.near_duplicates(documents, SHINGLE_WORDS, SIMHASH_RADIUS)


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's rule measurements and whether the current policy keeps it."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ledger = quality_rules.rule_ledger(documents)
    return ledger.select(
        "doc_id",
        *[f"ledger.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        quality_rules.rejected_by("base").alias("base_failed"),
        (~quality_rules.rejected_by("base") & ~quality_rules.rejected_by(quality_rules.CURRENT_POLICY)).alias("kept"),
        F.col("ledger.failed").alias("failed_rules"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight 5, 2, 1 takes."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document and its place in the training windows."""
    documents = read_table(spark, data_dir, "documents")
    return packing.pack_documents(documents, tokenizer_path(VOCABULARY), WINDOW_TOKENS)


def token_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every encoded length, what a context limit there keeps and loses."""
    documents = read_table(spark, data_dir, "documents")
    return token_lengths.context_table(token_lengths.length_histogram(documents, tokenizer_path(VOCABULARY)))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from web archives, equal payloads stored once."""
    return warc.archive_round_trip(read_table(spark, data_dir, "pages"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements in every document."""
    return licenses.license_scan(read_table(spark, data_dir, "documents"))


KEEP_FROM = 0.7


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, from line labels learned on three quarters of the labelled documents."""
    documents = read_table(spark, data_dir, "documents")
    model = line_crf.train(documents, read_table(spark, data_dir, "labels"))
    scored = documents.select("doc_id", line_crf.quality_score(F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id", line_crf.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document belong to passages of benchmark items, and to which."""
    found = decontamination.contaminated_words(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    counted = found.withColumn("n_hit", decontamination.words_covered(F.col("spans")))
    return counted.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
