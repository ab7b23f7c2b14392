"""Benchmark passages, repeated passages and the manifest against brute-force versions."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import decontamination, manifest, repetition


def _brute_runs(s, shortest, exponent):
    runs = []
    for q in range(1, len(s) // exponent + 1):
        i = 0
        while i + q < len(s):
            j = i
            while j + q < len(s) and s[j] == s[j + q]:
                j += 1
            length = j - i + q
            smaller = any(all(s[k] == s[k + r] for k in range(i, i + length - r)) for r in range(1, q))
            if j > i and length >= max(shortest, exponent * q) and not smaller:
                runs.append((i, length, q))
            i = max(i + 1, j)
    return sorted(runs)


def test_runs_equal_brute_force():
    rng = random.Random(5)
    for _ in range(600):
        s = []
        while len(s) < rng.randint(0, 70):
            s += s[-rng.randint(1, 9) :] * rng.randint(1, 5) if s and rng.random() < 0.5 else [rng.randint(0, 2)]
        for shortest, exponent in ((2, 2), (6, 3), (24, 3)):
            assert repetition.find_runs(np.array(s, np.int64), shortest, exponent) == _brute_runs(s, shortest, exponent)


def test_runs_of_long_texts():
    assert repetition.runs_of_texts([[b"a"] * 200_000, [], [b"b"] * 30]) == [[(0, 200_000, 1)], [], [(0, 30, 1)]]
    blocks = [word for i in range(400) for word in [b"a"] * 250 + [b"x%d" % i]]
    assert repetition.runs_of_texts([blocks]) == [[(251 * i, 250, 1) for i in range(400)]]


def test_periodic_runs_column(spark):
    texts = [None, "", " \n ", "one", "go on " * 20 + "é end", "x\x0by\tz " * 9, "x\x0by\tz " * 9]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.found for r in rows.select("doc_id", repetition.periodic_runs(F.col("text")).alias("found")).collect()}
    assert [found[i].n_words for i in range(7)] == [0, 0, 0, 1, 42, 27, 27]
    assert [[tuple(run) for run in found[i].runs] for i in (3, 4, 5)] == [[], [(0, 40, 2)], [(0, 27, 3)]]
    assert [found[i].collapsed for i in (0, 3, 4, 6)] == ["", "one", "go on é end", "x y z"]


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _low_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("broadcast_shingles", [decontamination.BROADCAST_SHINGLES, -1])
def test_benchmark_passages_equal_brute_force(spark, monkeypatch, broadcast_shingles):
    monkeypatch.setattr(decontamination, "BROADCAST_SHINGLES", broadcast_shingles)
    rng = random.Random(8)
    vocabulary = "the river ran over Old stones Été 7 wind".split()

    def passage(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    items = [(i, passage(rng.choice([3, 6, 10, 14]))) for i in range(12)] + [(20, None), (21, " ! "), (None, passage(12)), (3, "Wind"), (3, "Wind")]
    texts = [None, "", "?", "wind", passage(40)]
    for _ in range(40):
        texts.append(f"{passage(rng.randint(0, 9))}, {rng.choice(items)[1] or ''}. {passage(rng.randint(0, 9))}")
    # Ids repeat, with the same text and with another one.
    rows = [(i % 40, t, "x") for i, t in enumerate(texts)] + [(4, texts[4], "x"), (None, texts[9], "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, words string")
    found = decontamination.contaminated_words(documents, spark.createDataFrame(items, "item_id long, text string"))
    found = found.select("doc_id", "n_words", decontamination.words_covered(F.col("spans")), "items")

    def brute(doc_id, text):
        words, hit, held = _low_words(text), set(), set()
        for item_id, item in items:
            w = _low_words(item)
            for window in [w[i : i + 10] for i in range(max(1, len(w) - 9))] if w else []:
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        held |= {str(item_id)} if item_id is not None else set()
        return doc_id, len(words), len(hit), sorted(held)

    assert sorted(map(repr, (tuple(r) for r in found.collect()))) == sorted(repr(brute(i, t)) for i, t, _ in rows)


def test_no_benchmark_or_no_documents(spark):
    documents = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert [tuple(r) for r in decontamination.contaminated_words(documents, items.limit(0)).collect()] == [(1, 3, [], [])]
    assert decontamination.contaminated_words(documents.limit(0), items).count() == 0


def _h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def test_addresses_keep_subtrees_together():
    assert [level.tolist() for level in manifest.addresses(3)] == [[0], [1, 4], [2, 3, 5, 6]]
    for levels in range(1, 8):
        stored = np.concatenate(manifest.addresses(levels))
        assert sorted(stored.tolist()) == list(range(2**levels - 1))


@pytest.mark.parametrize("height", [1, 2, 10])
def test_manifest_equals_a_plain_tree(spark, height):
    counts = {None: 1, "": 2, "de": 3, "en": 21, "fr": 8}
    rows = [(None if i == 5 else i // 2, lang, None if i % 4 else i, "é" * i) for lang, n in counts.items() for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, n_chars long, text string")
    table = table.select("doc_id", "lang", manifest.row_digest(("doc_id", "lang", "n_chars", "text")).alias("leaf"))
    proven = manifest.dataset_manifest(table, height).withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("steps")))
    proven = proven.withColumn("false", manifest.folded_root(F.reverse("leaf"), F.col("steps"))).collect()

    def framed(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    def top(nodes):
        while len(nodes) > 1:
            nodes = [_h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        return nodes[0]

    leaves = {lang: sorted((-1 if r[0] is None else r[0], _h(*map(framed, r))) for r in rows if r[1] == lang) for lang in counts}
    subroots = {lang: top([leaf for _, leaf in found]) for lang, found in leaves.items()}
    root = top(list(subroots.values()))
    assert sorted(r.leaf for r in proven) == sorted(leaf for found in leaves.values() for _, leaf in found)
    assert all((r.subroot, r.root, r.folded) == (subroots[r.lang], root, root) and r.false != root for r in proven)


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, "en", _h("x"))], "doc_id long, lang string, leaf string")
    row = manifest.dataset_manifest(one).withColumn("siblings", manifest.siblings_digest(F.col("steps"))).first()
    assert (row.root, row.subroot, row.steps, row.siblings) == (_h("x"), _h("x"), [], _h())
    assert manifest.dataset_manifest(one.limit(0)).count() == 0
