"""Near-duplicate groups from 64-bit SimHash fingerprints, compared on vertical bit planes.

A fingerprint's bit is 1 where more than half of the text's shingle hashes have
it.  Two fingerprints link when they differ in at most ``radius`` bits, and a
group is everything reachable over links.

Finding the links is exact.  The 64 bits are cut into ``radius + k`` blocks; two
linked fingerprints agree on at least ``k`` of them, so it is enough to compare
fingerprints that share a combination of ``k`` blocks.  Such a bucket is cut
into chunks, and each pair of chunks is one small unit of work, however large a
family of near copies makes the bucket.

Missing texts and texts without a word have fingerprint zero and link like any
other.  Documents without an id take no part in linking.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.staging import stage

BITS = 64
HASH_SEED = 42
CHUNK = 1024


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash of one text as a signed 64-bit number; words split at ASCII white space."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*[words[k:] for k in range(shingle_words)]))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
    majority = 2 * np.add.reduce(bits, axis=0, dtype=np.uint32) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Fingerprint column (long) of a text column."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text.cast("binary"))


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """The fingerprints stored vertically: row b holds bit b of all of them, 64 per word."""
    padded = np.zeros(-(-len(fingerprints) // 64) * 64, np.uint64)
    padded[: len(fingerprints)] = fingerprints
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, BITS)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def close_pairs(queries: np.ndarray, stored: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (query, stored) of all pairs differing in at most ``radius`` bits.

    Each word of a plane advances 64 distances at once: the differing bits are
    added to vertical counters with carries.  After every eight planes the
    words in which every distance already exceeds the radius are dropped.
    """
    planes = bit_planes(stored)
    flips = np.where((queries[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1), ~np.uint64(0), np.uint64(0))
    q, w = (x.ravel() for x in np.indices((len(queries), planes.shape[1])))
    digits = radius.bit_length()
    counters = [np.zeros(len(q), np.uint64) for _ in range(digits)]
    beyond = np.zeros(len(q), np.uint64)
    for bit in range(BITS):
        carry = planes[bit, w] ^ flips[q, bit]
        for counter in counters:
            overflow = counter & carry
            counter ^= carry
            carry = overflow
        beyond |= carry
        if bit % 8 == 7:
            greater, equal = np.zeros_like(beyond), ~np.zeros_like(beyond)
            for digit in reversed(range(digits)):
                if radius >> digit & 1:
                    equal &= counters[digit]
                else:
                    greater |= equal & counters[digit]
                    equal &= ~counters[digit]
            open_words = np.flatnonzero(~(beyond | greater))
            q, w, beyond = q[open_words], w[open_words], (beyond | greater)[open_words]
            counters = [counter[open_words] for counter in counters]
    within = np.unpackbits((~beyond).view(np.uint8), bitorder="little").reshape(-1, 64)
    word, lane = np.nonzero(within)
    left, right = q[word], w[word] * 64 + lane
    real = right < len(stored)
    return left[real], right[real]


def _spanning_links(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` items the smallest item it is connected to."""
    root = np.arange(n)
    while True:
        lowest = root.copy()
        np.minimum.at(lowest, left, root[right])
        np.minimum.at(lowest, right, root[left])
        lowest = np.minimum(lowest, lowest[lowest])
        if np.array_equal(lowest, root):
            return root
        root = lowest


def _links_of_chunks(rows: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links inside one pair of chunks, thinned to one per linked document: connections stay the same."""
    rows = rows.sort_values("doc_id", ignore_index=True)
    prints = rows.fingerprint.to_numpy(np.int64).view(np.uint64)
    first = np.flatnonzero(rows["first"].to_numpy())
    second = np.arange(len(rows)) if len(first) == len(rows) else np.flatnonzero(~rows["first"].to_numpy())
    left, right = close_pairs(prints[first], prints[second], radius)
    root = _spanning_links(first[left], second[right], len(rows))
    linked = np.flatnonzero(root != np.arange(len(rows)))
    ids = rows.doc_id.to_numpy()
    return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})


def _block_keys(radius: int, n: int) -> list[Column]:
    """One bucket key per combination of agreeing blocks, of so many bits that buckets stay near CHUNK."""
    wanted = max(0, (max(n, 1) // CHUNK).bit_length())
    agreeing = 1
    while agreeing < BITS - radius and agreeing * (BITS // (radius + agreeing)) < wanted and agreeing < 4:
        agreeing += 1
    edges = [round(i * BITS / (radius + agreeing)) for i in range(radius + agreeing + 1)]
    keys = []
    for chosen in combinations(range(radius + agreeing), agreeing):
        bits = [b for block in chosen for b in range(edges[block], edges[block + 1])][: max(wanted, 1)]
        mask = sum(1 << b for b in bits)
        keys.append(F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).cast("long")))
    return keys


def fingerprint_links(classes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all rows of (doc_id, fingerprint) within ``radius`` bits.

    ``classes`` holds each fingerprint once.  An empty table gives no links.
    """
    keys = _block_keys(radius, classes.count())
    keyed = classes.select(
        "doc_id", "fingerprint", F.posexplode(F.array(*keys)).alias("combination", "bucket")
    )
    sizes = stage(keyed.groupBy("combination", "bucket").agg(F.count(F.lit(1)).alias("n")), "bucket-sizes")
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    own = F.pmod(F.hash("fingerprint", F.lit(1)), F.col("chunks"))
    paired = (
        keyed.join(sizes.filter("n > 1"), ["combination", "bucket"])
        .withColumn("chunks", chunks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .select(
            "combination",
            "bucket",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            (F.col("own") <= F.col("other")).alias("first"),
            "doc_id",
            "fingerprint",
        )
    )

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        return _links_of_chunks(rows, radius)

    return paired.groupBy("combination", "bucket", "low", "high").applyInPandas(links, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` (hex) and ``component_id``, its group's smallest doc_id.

    Exact copies meet in one fingerprint first, so a text copied any number of
    times is compared once.  A document without an id gets the group of its
    fingerprint, NULL when no document with an id shares it.
    """
    prints = stage(documents.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    classes = stage(
        prints.filter("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "classes"
    )
    groups = connected_components(fingerprint_links(classes, radius))
    members = stage(
        classes.join(groups, classes.doc_id == groups.node, "left").select(
            "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
        ),
        "members",
    )
    return prints.join(members, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_per_group(documents: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``documents`` reduced to the smallest doc_id of each near-duplicate group.

    Repeated rows of one doc_id collapse to a single row.  Documents without
    an id cannot stand for a group or belong to one; they all stay.
    """
    groups = near_duplicates(documents, shingle_words, radius)
    kept = groups.filter("doc_id = component_id").select("doc_id").distinct()
    stays = documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return stays.unionByName(documents.filter("doc_id IS NULL")).select(*documents.columns)
