"""Web archives as an exact round trip; nearest neighbours against brute force."""

import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import neighbours, warc


def test_archive_round_trip(spark):
    pages = [(1, "http://a/é x", "<p>ä</p>"), (2, None, "<p>ä</p>"), (3, "u", None), (4, "u", ""), (5, "u", "y" * 3_000_000)]
    rows = {r.page_id: r for r in warc.archive_round_trip(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("revisit", 2),
        2: ("response", None),
        3: ("revisit", 4),
        4: ("response", None),
        5: ("response", None),
    }
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (rows[page_id].payload_bytes, rows[page_id].payload_digest) == (len(payload), warc.payload_digest(payload))


def test_damaged_records_are_refused():
    records = [warc.encode_record(i, "u", b"payload" * i, None) for i in (1, 2)]
    assert [payload for _, _, payload in warc.read_records(io.BytesIO(b"".join(records)))] == [b"payload", b"payload" * 2]
    with pytest.raises(warc.DamagedArchive):
        list(warc.read_records(io.BytesIO(b"".join(records)[:-12])))


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 16)).astype("float32")
    vectors[40:80] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    # Vectors that take no part.
    rows += [(1000, None), (1100, [0.0] * 16), (1200, [float("nan")] + [1.0] * 15), (1300, [None] + [1.0] * 15)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 100 == 0).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 600, 100))
    hits = 0
    for query, ranks in found.items():
        distance = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        order = [i for i in np.lexsort([np.arange(600), distance]) if i != query][:10]
        hits += len(set(order) & {i for i, _ in ranks.values()})
        assert all(abs(distance[i] - score) < 1e-12 for i, score in ranks.values())
    assert hits >= 54
    assert [found[0][k][0] for k in range(1, 11)] == list(range(40, 50))
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_groups_of_vectors_and_queries_are_bounded(spark):
    # Cell 0 holds most vectors, and every query opens it; nobody opens cell 2.
    index = spark.range(1000).selectExpr("id AS vec_id", "array(float(id)) AS embedding", "IF(id < 900, 0L, 1L + id % 2) AS cell")
    queries = spark.range(500).selectExpr("id AS query_id", "array(float(id)) AS embedding", "IF(id < 20, array(0L, 1L), array(0L)) AS cells")
    left, right = neighbours.in_bounded_groups(index, queries, part_rows=100, block_rows=100)
    group = ["cell", "part", "block"]
    for side in (left, right):
        assert max(r["count"] for r in side.groupBy(*group).count().collect()) < 150
    met = left.drop("embedding").join(right.drop("embedding"), group).select("query_id", "vec_id")
    assert met.count() == met.distinct().count() == 500 * 900 + 20 * 50


def test_neighbours_from_many_small_parts(spark, monkeypatch):
    deal = neighbours.in_bounded_groups
    monkeypatch.setattr(neighbours, "in_bounded_groups", lambda index, queries: deal(index, queries, 40, 3))
    test_neighbours_match_brute_force(spark)
