"""Text operators against brute-force versions on small rows, odd ones included."""

import itertools
import operator
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from strata.llm import dom, licenses, line_crf, main_text, mixing, packing, quality_rules, simhash, token_lengths
from strata.llm.components import connected_components
from strata.llm.tokens import WordEncoder, tokenizer_path

WORDS = "the river ran over old stones and the wind moved on while people slept near warm fires".split()
LONG = " ".join(WORDS[(i * i) % len(WORDS)] + str(i % 97) for i in range(9000))
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "One two\x0bthree",
    " ".join(WORDS * 5),
    " ".join(WORDS * 5),
    " ".join(WORDS * 5) + " end",
    "same line\nsame line\n\nsame line\nother $$ | é",
    "a b c a b c x a b",
    LONG,
]


@pytest.fixture(scope="module")
def documents(spark):
    # "rank", "ledger" and "size" are names that the operators use themselves.
    rows = [(i, t, ["b", None, "a"][i % 3], i, "x", 1.5) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, rank int, ledger string, size double").cache()


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_close_pairs_equal_popcount():
    rng = np.random.default_rng(3)
    a = rng.integers(0, 2**63, 130, dtype=np.uint64)
    b = a.copy()
    for i in range(len(b)):
        for bit in rng.choice(64, i % 8, replace=False):
            b[i] ^= np.uint64(1) << np.uint64(bit)
    for radius in (0, 3, 4, 7):
        left, right = simhash.close_pairs(a, b, radius)
        brute = {(i, j) for i in range(len(a)) for j in range(len(b)) if int(a[i] ^ b[j]).bit_count() <= radius}
        assert set(zip(left.tolist(), right.tolist())) == brute


def test_fingerprints_and_groups(documents):
    def brute(text):
        words = _words((text or "").lower())
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        ones = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s.encode(), seed=42) >> b & 1)
        return sum(1 << b for b in range(64) if 2 * ones[b] > len(shingles))

    rows = {r.doc_id: r for r in simhash.near_duplicates(documents).collect()}
    prints = {i: brute(t) for i, t in enumerate(TEXTS)}
    assert {i: int(r.fingerprint, 16) for i, r in rows.items()} == prints
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    assert {i: r.component_id for i, r in rows.items()} == group
    kept = simhash.keep_one_per_group(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
    assert connected_components(links.limit(0)).count() == 0


def test_quality_rule_measurements(documents):
    ledger = quality_rules.rule_ledger(documents.drop("ledger"))
    for row in ledger.collect():
        text = TEXTS[row.doc_id] or ""
        words, lines = _words(text), [x for x in text.split("\n") if _words(x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        m = row.ledger
        assert (m.n_words, m.word_chars) == (len(words), sum(map(len, words)))
        assert m.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert m.n_dup_lines == len(lines) - len(set(lines))
        assert m.n_repeat_words == len(covered)
        assert bool(m.failed & 1) == (len(words) < 50)
    report = {r.rule: r for r in quality_rules.rule_ablation(ledger).collect()}
    assert report["few_words"].n_failed == sum(len(_words(t)) < 50 for t in TEXTS)
    # A filter on the ledger must not make Spark repeat the steps before it.
    passed = {r.doc_id for r in ledger.filter(~quality_rules.rejected_by("base")).collect()}
    assert passed == {r.doc_id for r in ledger.collect() if r.ledger.failed & 3 == 0}


def test_license_places_and_labels():
    assert licenses.scan(None) == licenses.scan(b"") == (0, 0, None, None, "", "", 0.0)
    found = licenses.scan("Under the MIT License; MIT license! Gnu Lesser General Public License, version 3".encode())
    assert found[:6] == (13, 3, 2, 8, "gpl,mit", "gpl,lgpl,mit")
    # "permit license" holds no phrase, and the LGPL statement hides the GPL one inside it.
    assert licenses.scan(b"permit license")[5] == ""
    rules = [rule.label for _, _, rule in licenses.detections(b"gnu lesser general public license version 3".split())]
    assert rules == ["lgpl"]


@pytest.mark.parametrize(
    "statement, label",
    [
        ("SPDX-License-Identifier: GPLv2", "gpl"),
        ("licensed under GPLv3", "gpl"),
        ("licensed under Apache2", "apache"),
        ("released under the GNU GPL", "gpl"),
        ("Creative Commons Zero", "cc0"),
        ("a Beerware license", "beerware"),
        ("LGPLv2.1", "lgpl"),
        ("GNU GPL version 3", "gpl"),
        ("GNU Lesser GPL version 3", "lgpl"),
        ("AGPLv3 licensed", "agpl"),
        ("the apache2 server runs php8", ""),
    ],
)
def test_license_wordings(statement, label):
    assert licenses.scan(f"This is {statement}, as said.".encode())[5] == label


def test_line_model_separates_made_up_junk():
    # Made-up clean and junk texts.
    rng = np.random.default_rng(1)
    clean = ["\n".join(" ".join(rng.choice(WORDS, 12)).capitalize() + "." for _ in range(6)) for _ in range(80)]
    junk = ["\n".join("$$$ ".join(rng.choice(WORDS, 12)) for _ in range(6)) for _ in range(80)]
    texts = [t.encode() for pair in zip(clean, junk) for t in pair]
    good = np.array([1.0, 0.0] * 80)
    model = line_crf.fit_line_model(texts[:100], good[:100])
    features, lengths, first = line_crf.line_features(texts[100:] + [None, b""])
    means = line_crf.document_means(line_crf.good_probabilities(features @ model.weights, first, model.agreement), lengths, first)
    assert ((means[:60] > 0.5) == (good[100:] > 0.5)).all() and np.isfinite(means).all()


def test_line_measurements_do_not_depend_on_the_batch():
    texts = [b"one", b"one", None, b"one one\ntwo", b"two", b"longword longword " * 1000, b"longword"]
    together, _, first = line_crf.line_features(texts)
    apart = [line_crf.line_features([text])[0] for text in texts]
    assert [len(a) for a in apart] == np.diff([*first, len(together)]).tolist()
    assert np.allclose(together, np.vstack(apart), rtol=0, atol=1e-12)
    repeats = len(line_crf.CLASSES) + 2
    assert together[first, repeats].tolist() == [0, 0, 0, 0.5, 0, 1999 / 2000, 0]


def test_line_marginals_equal_enumeration():
    evidence, agreement = np.array([0.7, -1.2, 0.4, 2.0]), 0.6
    weight = {}
    for bits in range(16):
        label = [bits >> k & 1 for k in range(4)]
        energy = sum(e * y for e, y in zip(evidence, label)) + agreement * sum(a == b for a, b in zip(label, label[1:]))
        weight[bits] = np.exp(energy)
    brute = [sum(w for b, w in weight.items() if b >> k & 1) / sum(weight.values()) for k in range(4)]
    assert np.allclose(line_crf.good_probabilities(evidence, np.array([0]), agreement), brute)


def test_long_chains_equal_a_plain_walk_over_the_lines():
    rng = np.random.default_rng(3)
    evidence, first, agreement = rng.normal(0, 3, 3000), np.array([0, 1, 1500]), 1.0
    forward, backward = np.zeros(3000), np.zeros(3000)

    def passed_on(odds):
        return np.logaddexp(odds + agreement, 0) - np.logaddexp(odds, agreement)

    for i in range(1, 3000):
        forward[i] = 0 if i in first else passed_on(forward[i - 1] + evidence[i - 1])
    for i in range(2998, -1, -1):
        backward[i] = 0 if i + 1 in first else passed_on(backward[i + 1] + evidence[i + 1])
    expected = 1 / (1 + np.exp(-(forward + backward + evidence)))
    assert np.allclose(line_crf.good_probabilities(evidence, first, agreement), expected, rtol=0, atol=1e-12)


def test_mix_meets_targets(documents):
    rows = mixing.mix_sources(documents).collect()
    sizes = {i: len(_words(t)) for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    assert abs(sum({r.doc_id % 3: r.target for r in rows}.values()) - sum(sizes.values())) < 1e-6
    assert all(r.taken <= 3 * r["size"] and (r["size"] == 0 or r.taken % r["size"] == 0) for r in rows)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_sources(documents).collect()))
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_mix_keeps_documents_without_an_id(spark):
    rows = [(None if i % 2 else i // 4, f"text {i} " + "word " * (i % 5), "ab"[i % 3 == 0]) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = Counter()
    for r in mixing.mix_sources(table).collect():
        planned[r.doc_id] += r.repeats
    mixed = mixing.mixed_documents(table)
    found = mixed.collect()
    assert mixed.columns == table.columns and planned[None] > 0
    assert Counter(r.doc_id for r in found) == +planned
    assert {tuple(r) for r in found} <= set(rows)
    assert sorted(r.text for r in found) == sorted(r.text for r in mixing.mixed_documents(table.repartition(3)).collect())


def test_budget_is_met_exactly():
    lengths, counts = [3, 7, 11, 50], [9, 9, 9, 9]
    taken = mixing.fit_budget(lengths, counts, 301)
    assert sum(a * b for a, b in zip(lengths, taken)) == 301 and all(0 <= t <= c for t, c in zip(taken, counts))


def test_no_mix_of_a_small_source_is_nearer():
    chance = random.Random(1)
    for _ in range(500):
        lengths = chance.sample(range(30), chance.randint(1, 4))
        counts = [chance.randint(1, 2) for _ in lengths]
        budget = chance.randint(0, 3 * sum(map(operator.mul, lengths, counts)))
        taken = mixing.fit_budget(lengths, counts, budget, 3)
        assert all(0 <= t <= 3 * n for t, n in zip(taken, counts))
        choices = itertools.product(*[range(3 * n + 1) for n in counts])
        nearest = min(abs(sum(map(operator.mul, lengths, choice)) - budget) for choice in choices)
        assert abs(sum(map(operator.mul, lengths, taken)) - budget) == nearest, (lengths, counts, budget)


def test_repeats_fill_the_gap_beside_a_giant():
    lengths, counts = [5_000_000, *range(10, 400)], [1] + [10] * 390
    budget = round(sum(map(operator.mul, lengths, counts)) * 0.2)
    taken = mixing.fit_budget(lengths, counts, budget, 3)
    assert sum(map(operator.mul, lengths, taken)) == budget


def test_taken_words_come_near_the_target(spark):
    # One source with a single long document, one with many short ones.
    rows = [(0, "word " * 300, "a")] + [(i, "word " * (i % 9), "b") for i in range(1, 150)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(table).collect()
    for source_size, target in {(r.source_size, r.target) for r in found}:
        taken = sum(r.taken for r in found if r.source_size == source_size)
        assert abs(taken - target) <= (150 if source_size == 300 else 0.5)


def test_token_ids_equal_the_tokenizers_own():
    path = tokenizer_path("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    texts = [t or "" for t in TEXTS] + ["\u6587\u5b57" * 3000, "https://example.org/" + "a/b-" * 50 + " again", "\ue000 divider"]
    encode = WordEncoder(path).encode
    for _ in range(2):
        for text, ids in zip(texts, encode([t.encode() for t in texts]), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_windows_hold_every_token_once(documents):
    path = tokenizer_path("word_bpe_49k.json")
    rows = packing.pack_documents(documents, path, window=64).collect()
    by_document, by_window = {}, {}
    for r in rows:
        by_document.setdefault(r.doc_id, []).append((r.start, r.length, r.doc_tokens))
        by_window.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert set(by_document) == set(range(len(TEXTS)))
    for pieces in list(by_document.values()) + list(by_window.values()):
        at = 0
        for start, length, *_ in sorted(pieces):
            assert start == at
            at += length
    assert all(sum(n for _, n in pieces) <= 64 for pieces in by_window.values())
    assert packing.pack_documents(documents.limit(0), path).count() == 0

    lengths = {i: p[0][2] - 1 for i, p in by_document.items()}
    histogram = token_lengths.length_histogram(documents, path)
    for r in token_lengths.context_table(histogram).collect():
        assert r.tokens_kept == sum(min(n, r.n_tokens) for n in lengths.values())
        assert r.n_longer == sum(n > r.n_tokens for n in lengths.values())
    assert token_lengths.totals_at(histogram, [50]).first().tokens_kept == sum(min(n, 50) for n in lengths.values())


def test_main_text(spark):
    page = (
        "<body><nav><ul><li><a href=1>Home</a><li><a href=2>News</a></ul></nav><div class='cookie-notice'>We use cookies.</div>"
        "<div id=content><h1>A title</h1><p>First &amp; foremost,\n this is <b>text</b>, and it goes on.<p>Second part, also text.</div>"
        "<section class=comments><p>I liked it, thanks.</p></section><footer>All rights reserved</footer><script>x='<p>'</script>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    rows = {r.page_id: r for r in main_text.extract_main_text(pages).collect()}
    assert rows[1].text == "A title\n\nFirst & foremost, this is text, and it goes on.\n\nSecond part, also text."
    assert rows[1].n_chars == len(rows[1].text) and (rows[2].text, rows[3].n_chars) == ("", 0)


@pytest.mark.parametrize(
    "page",
    [
        # Made-up pages with surplus or missing quotes.
        '<p class="x"">First</p><p class="x"">Second</p>',
        '<p class="x"">First</p><p>Second</p>',
        "<p it's>First</p><p>Second</p>",
        '<p title=5">First</p><p title="a > b">Second</p>',
        '<p class="x>First</p><p>Second</p>',
        '<p title=/s?q=">First</p><p class = \'x\'>Second</p>',
        '<script src="x"">"</script><p>First</p><p>Second</p>',
    ],
)
def test_a_stray_quote_costs_no_text(page):
    assert [node.text for node in dom.parse(page) if node.text] == ["First", "Second"]


def test_learning_leaves_out_held_out_documents(spark):
    ids = spark.range(200).select(line_crf.held_out(F.col("id")).alias("out"))
    assert 20 < ids.filter("out").count() < 80


@pytest.mark.parametrize("labelled", [[], [(i, 0) for i in range(11)], [(i, 1) for i in range(11)]])
def test_without_both_labels_no_document_is_dropped(spark, documents, tmp_path, labelled):
    spark.createDataFrame(labelled, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.drop_low_quality(spark, documents, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(len(TEXTS)))
