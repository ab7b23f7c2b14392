"""Texts of megabytes, and tables whose columns are named like the operators' own."""

import time

import numpy as np

import corpus_pipeline
from strata.llm import licenses, line_crf, mixing
from strata.llm.tokens import LONGEST_REMEMBERED, WordEncoder, tokenizer_path

HELPERS = ("ledger", "_row", "_times", "_copy", "rank", "d", "a.b")


def test_time_for_license_statements_grows_with_the_text():
    began = time.process_time()
    words, places, first, last, *_, labels, _ = licenses.scan(b"mit license and " * 300_000)
    assert (words, places, first, last, labels) == (900_000, 300_000, 0, 899_997, "mit")
    assert time.process_time() - began < 60


def test_time_for_short_lines_grows_with_the_text():
    weights = np.linspace(-1, 1, 3 * line_crf.N_MEASURES + 1)
    began = time.process_time()
    evidence, lengths, first = line_crf.line_evidence([b"a\n" * 2_500_000], weights)
    good = line_crf.good_probabilities(evidence, first, 1.0)
    assert len(good) == len(lengths) == 2_500_001 and np.isfinite(good).all()
    assert time.process_time() - began < 60


def test_text_without_spaces_is_encoded_but_not_remembered():
    encoder = WordEncoder(tokenizer_path("word_bpe_49k.json"))
    began = time.process_time()
    (ids,) = encoder.encode([("\u6587\u5b57" * 800_000).encode()])
    assert ids and time.process_time() - began < 60
    assert all(len(word) <= LONGEST_REMEMBERED for word in encoder._words)


def test_contained_statements_give_way():
    words = b"licensed under the gnu lesser general public license version 3 and the mit license".split()
    joined = b" " + b" ".join(words) + b" "
    found = {(joined[begin:end], rule.label) for begin, end, rule in licenses.detections(words)}
    assert {label for _, label in found} == {"lgpl", "mit"} and len(found) == 2


def test_stages_keep_columns_named_like_their_own(spark):
    # Made-up texts without repeats, long enough for every rule.
    texts = [" ".join(f"{word}{i}" for word in "some plain words about rivers stones and old roads".split() for i in range(n, n + 9)) for n in range(6)]
    columns = "doc_id long, text string, source string, " + ", ".join(f"`{c}` string" for c in HELPERS)
    docs = spark.createDataFrame([(i, t, "web", *HELPERS) for i, t in enumerate(texts)], columns)
    for kept in (corpus_pipeline.apply_quality_rules(spark, docs, ""), mixing.mixed_documents(docs)):
        assert kept.columns == docs.columns
        assert {tuple(r)[3:] for r in kept.collect()} == {HELPERS}
        assert {r.doc_id for r in kept.collect()} == set(range(6))
