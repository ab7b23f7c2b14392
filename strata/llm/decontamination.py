"""Documents that hold passages of a benchmark, found exactly with built-in column expressions.

An item's windows are all its stretches of ``WINDOW`` consecutive words; a shorter item
is one window.  A document is contaminated where it holds all words of a window in order.

The search is a set join with a prefix filter.  A window is a set of shingles, and a
document that contains the window contains them all, so it is enough to join on one
of them: the one that occurs least often in the documents.  The shingle's place gives the only
place the window can have; candidates that would begin before or end after the
document are dropped, and the rest is compared word by word.

Words are runs of ASCII letters and digits and of all other characters beyond ASCII;
only A-Z are lower-cased.  Missing and empty texts have no words.  Items without an
id mark words but are not listed.  Repeated items count once, repeated document rows each get
their own result, and without items or documents nothing is hit.  Long texts are searched whole.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import stage

WINDOW = 10
SHINGLE = 5
BETWEEN_WORDS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
ASCII_BETWEEN_WORDS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
# Spark holds this many benchmark shingles in every executor (under 200 MB); more are joined by shuffling.
BROADCAST_SHINGLES = 4_000_000


def word_array(text: Column) -> Column:
    """The words of a text, without any for a missing one."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    trimmed = F.btrim(lowered, F.lit(ASCII_BETWEEN_WORDS))
    return F.when(trimmed != "", F.split(trimmed, BETWEEN_WORDS)).otherwise(F.array().cast("array<string>"))


def _shingles(words: Column, size: int) -> Column:
    """One hash per place at which ``size`` words begin."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(0)))
    return F.transform(starts, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, size)]))


def item_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, window): every different window of every item of (item_id, text)."""
    items = benchmark.select("item_id", word_array(F.col("text")).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(1)))
    placed = items.select("item_id", "words", F.explode(starts).alias("start"))
    return placed.select("item_id", F.slice("words", F.col("start"), F.lit(WINDOW)).alias("window")).distinct()


def _window_shingles(windows: DataFrame) -> DataFrame:
    """(window, shingle, offset): the shingles of each window; one of fewer words is its only shingle."""
    by_size = F.lit(None).cast("array<bigint>")
    for size in range(1, SHINGLE + 1):
        fits = F.size("window") >= size if size == SHINGLE else F.size("window") == size
        by_size = F.when(fits, _shingles(F.col("window"), size)).otherwise(by_size)
    return windows.select("window", F.posexplode(by_size).alias("offset", "shingle"))


def contaminated_words(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of (doc_id, text): ``n_words``, ``spans`` (start, length) that benchmark windows cover, and ``items``.

    Spans are ordered and may overlap; ``items`` lists the ids, as text, of items with a window in the document.
    """
    windows = stage(item_windows(benchmark), "windows")
    shingles = stage(_window_shingles(windows.select("window").distinct()), "shingles")
    wanted = stage(shingles.select("shingle").distinct(), "wanted")
    few = wanted.count() <= BROADCAST_SHINGLES
    sizes = [r[0] for r in windows.select(F.least(F.size("window"), F.lit(SHINGLE))).distinct().collect()]

    # Rows are told apart by id and text, as ids may repeat.
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), word_array(F.col("text")).alias("words"))
    found = [_shingles(F.col("words"), size) for size in sizes] or [F.array().cast("array<bigint>")]
    places = None
    for hashes in found:
        spread = texts.select("doc_id", "text_hash", F.size("words").alias("n_words"), F.posexplode(hashes).alias("place", "shingle"))
        hits = spread.join(F.broadcast(wanted) if few else wanted, "shingle", "left_semi")
        places = hits if places is None else places.unionByName(hits)
    places = stage(places, "places")

    # The rarest shingle of each window; a window with one that no document has cannot occur.
    counts = stage(places.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")), "rarity")
    rated = shingles.join(counts, "shingle", "left").select("window", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset").alias("rated"))
    prefixes = stage(rated.groupBy("window").agg(F.min("rated").alias("p")).filter("p.n > 0").select("window", "p.shingle", "p.offset"), "prefixes")

    start, length = F.col("place") - F.col("offset"), F.size("window")
    candidates = (
        places.join(prefixes, "shingle")
        .filter((start >= 0) & (start + length <= F.col("n_words")))
        .select("doc_id", "text_hash", F.struct(start.alias("start"), length.alias("length"), "window").alias("candidate"))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("candidate").alias("candidates"))
    )
    same_row = F.col("t.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("t.text_hash") == F.col("c.text_hash"))
    # The join moves texts, which take less room than their words.
    checked = (
        documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
        .alias("t")
        .join(stage(candidates, "candidates").alias("c"), same_row, "left")
        .select("t.doc_id", "t.text_hash", word_array(F.col("text")).alias("words"), F.coalesce("candidates", F.array()).alias("candidates"))
    )
    exact = F.filter("candidates", lambda c: F.slice(F.col("words"), c["start"] + 1, c["length"]) == c["window"])
    verified = checked.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"), F.sort_array(exact).alias("exact"))
    verified = stage(verified, "verified")

    held = verified.select("doc_id", "text_hash", F.explode("exact.window").alias("window")).distinct()
    items = (
        held.join(windows, "window")
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    same_row = F.col("v.doc_id").eqNullSafe(F.col("i.doc_id")) & (F.col("v.text_hash") == F.col("i.text_hash"))
    return verified.alias("v").join(items.alias("i"), same_row, "left").select(
        "v.doc_id",
        "n_words",
        F.transform("exact", lambda e: F.struct(e["start"].alias("start"), e["length"].alias("length"))).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def words_covered(spans: Column) -> Column:
    """How many words ordered, possibly overlapping spans (start, length) cover."""

    def add(total: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        new = F.greatest(F.lit(0), end - F.greatest(total["end"], span["start"]))
        return F.struct(F.greatest(total["end"], end).alias("end"), (total["n"] + new).alias("n"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), add, lambda total: total["n"].cast("long"))
