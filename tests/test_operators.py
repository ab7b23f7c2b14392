"""Key and validation operators on small hand-built frames."""

from pyspark.sql import functions as F

from strata.operators import (
    assign_surrogate_keys,
    first_duplicate_key,
    first_length_violation_in,
    length_violations,
    rows_with_unseen_keys,
)


def test_unseen_keys_keep_null_keys_and_batch_repeats(spark):
    batch = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 2), (None, 3), ("c", None), ("d", 4)], "k string, n int"
    )
    target = spark.createDataFrame([("a", 1), ("c", None), (None, 3), ("d", 9)], "k string, n int")
    got = sorted((tuple(r) for r in rows_with_unseen_keys(batch, target, ["k", "n"]).collect()), key=str)
    assert got == sorted([("b", 2), (None, 3), ("c", None), ("d", 4)], key=str)


def test_surrogate_keys_dense_and_layout_independent(spark):
    rows = [(f"id{i:04d}", i % 7) for i in range(500)] + [(None, 1)]
    df = spark.createDataFrame(rows, "k string, v int")
    layouts = [df, df.repartition(13), df.repartition(3, "v"), df.coalesce(1)]
    results = []
    for layout in layouts:
        keyed = assign_surrogate_keys(layout, "sk", ["k"], start_after=10)
        results.append(sorted((r["k"] or "", r["sk"]) for r in keyed.collect()))
    assert all(r == results[0] for r in results)
    keys = sorted(sk for _, sk in results[0])
    assert keys == list(range(11, 11 + len(rows)))
    import hashlib

    expected = sorted(
        (r[0] or "" for r in rows),
        key=lambda k: (hashlib.md5(k.encode()).hexdigest()[:4] if k else "", k),
    )
    assert [k for k, _ in sorted(results[0], key=lambda r: r[1])] == expected


def test_surrogate_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert assign_surrogate_keys(df, "sk", ["k"]).count() == 0


def test_duplicate_key_detection(spark):
    ok = spark.createDataFrame([("a",), ("b",)], "k string")
    dup = spark.createDataFrame([("a",), ("b",), ("a",)], "k string")
    null = spark.createDataFrame([("a",), (None,)], "k string")
    assert first_duplicate_key(ok, ["k"]) is None
    assert "occurs 2 times" in first_duplicate_key(dup, ["k"])
    assert first_duplicate_key(null, ["k"]) is not None


def test_length_checks_ignore_trailing_spaces(spark):
    df = spark.createDataFrame([("abc  ", " ab"), ("abcd", None)], "a string, b string")
    widths = {"a": 3, "b": 2}
    got = sorted(tuple(r) for r in length_violations(df, widths).collect())
    assert got == [("a", "abcd", 4), ("b", " ab", 3)]
    assert first_length_violation_in({"t": (df, widths)}) is not None
    assert first_length_violation_in({"t": (df.filter(F.col("a") == "abc  ").select("a"), {"a": 3})}) is None


def test_upsert_replaces_matching_keys_only(spark):
    from strata.operators import upsert_rows

    target = spark.createDataFrame([("bronze", 1), ("silver", 2), (None, 3)], "k string, v int")
    updates = spark.createDataFrame([("bronze", 9), ("gold", 8)], "k string, v int")
    got = sorted((tuple(r) for r in upsert_rows(target, updates, ["k"]).collect()), key=str)
    assert got == sorted([("bronze", 9), ("gold", 8), ("silver", 2), (None, 3)], key=str)


def test_defaults_fill_omitted_audit_columns(spark):
    from strata.schemas import BRONZE_TABLES
    from strata.warehouse.catalog import Warehouse

    wh = Warehouse.fresh(spark, "defaults")
    spec = BRONZE_TABLES["products"]
    feed = spark.createDataFrame([("p1", "toys", 1, 2, 3, 4.0, 5.0, 6.0, 7.0)],
                                 "product_id string, product_category_name string, product_name_lenght int,"
                                 " product_description_lenght int, product_photos_qty int,"
                                 " product_weight_g double, product_length_cm double,"
                                 " product_height_cm double, product_width_cm double")
    wh.write(spec, feed, overwrite=True)
    row = wh.table(spec).first()
    assert row["source_system"] == "csv_feed" and row["ingestion_timestamp"] is not None


def test_watermark_selection_is_exact(spark):
    import datetime as dt

    from strata.schemas import WATERMARK
    from strata.warehouse.control import select_watermark

    t = dt.datetime(2024, 1, 1)
    table = spark.createDataFrame(
        [("bronze", t, "snapshot"), ("Bronze", t, "incremental"), ("bronze ", t, "snapshot")], WATERMARK.schema
    )
    assert [r["load_type"] for r in select_watermark(table, "bronze").collect()] == ["snapshot"]
    assert select_watermark(table, "gold").count() == 0
    assert select_watermark(table).count() == 3
