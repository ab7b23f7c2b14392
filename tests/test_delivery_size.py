"""Loads of small deliveries: work follows the delivery, not the tables it goes to."""

import datetime as dt
from threading import Barrier

from pyspark.sql import functions as F

from strata.operators import keys as key_operators
from strata.operators.keys import delivered_rows_with_unseen_keys, possible_partners, rows_with_keys
from strata.operators.validation import bag_digest, first_duplicate_key
from strata.plans.silver import CLEANERS
from strata.schemas import FEEDS, GOLD_TABLES, SILVER_TABLES
from strata.warehouse.catalog import Warehouse
from strata.warehouse.control import FixedClock
from strata.warehouse.loads import GOLD_ROWS, run_pipeline
from strata.warehouse.parallel import for_each
from strata.sources.csv_files import ingest_feed_csv
from strata.sources.feeds import read_feeds
from tests import scenario

T1, T2, T3 = (FixedClock(dt.datetime(2024, 1, day)) for day in (1, 2, 3))


def recorded_cleaning(monkeypatch):
    """The number of bronze rows that each cleaning gets from now on."""
    seen = {}
    for name, clean in list(CLEANERS.items()):
        def counting(bronze, at, name=name, clean=clean):
            seen[name] = bronze.count()
            return clean(bronze, at)

        monkeypatch.setitem(CLEANERS, name, counting)
    return seen


def test_only_new_bronze_rows_are_cleaned_again(spark, monkeypatch):
    wh = Warehouse.fresh(spark, "new-rows")
    run_pipeline(wh, scenario.frames(spark, scenario.batch_one()), "snapshot", T1, "csv_feed")
    seen = recorded_cleaning(monkeypatch)
    run = run_pipeline(wh, scenario.frames(spark, scenario.batch_two()), "incremental", T2, "csv_feed")
    # A row with a NULL key part counts as new in every run: one customer, and one line in both its copies.
    assert seen == {"customers": 2, "orders": 0, "order_items": 3, "products": 1, "payments": 1}
    inserted = {t.table: t.rows_inserted for t in run.loads}
    # Order o4 and the line of p3 came before their customer and product.
    assert inserted["gold.fact_orders"] == 1 and inserted["gold.fact_sales"] == 1

    # Taken back, the second batch is new again.
    wh.undo_last_run()
    again = run_pipeline(wh, scenario.frames(spark, scenario.batch_two()), "incremental", T3, "csv_feed")
    assert {t.table: t.rows_inserted for t in again.loads} == inserted


def test_clean_tables_that_lost_rows_are_compared_in_full(spark):
    wh = Warehouse.fresh(spark, "lost-rows")
    feeds = scenario.frames(spark, scenario.batch_one())
    run_pipeline(wh, feeds, "snapshot", T1, "csv_feed")
    for spec in (SILVER_TABLES["orders"], GOLD_TABLES["fact_orders"]):
        wh.write(spec, wh.table(spec).filter("order_id <> 'o1'").localCheckpoint(), overwrite=True)
    inserted = {t.table: t.rows_inserted for t in run_pipeline(wh, feeds, "incremental", T2, "csv_feed").loads}
    assert inserted["silver.orders_clean"] == 1 and inserted["gold.fact_orders"] == 1


def test_large_target_is_not_shuffled_for_a_small_batch(spark):
    target = spark.range(1000).selectExpr("id AS k")
    batch = spark.createDataFrame([(5,), (5000,), (None,)], "k long")
    unseen = delivered_rows_with_unseen_keys(batch, target, ["k"])
    assert sorted(r.k or 0 for r in unseen.collect()) == [0, 5000]
    assert "BroadcastHashJoin" in unseen._jdf.queryExecution().executedPlan().toString()


def test_most_of_a_large_side_is_not_shuffled_for_a_batch_too_large_to_broadcast(spark, monkeypatch):
    keys = ["a_id", "n"]
    many = spark.range(20000).selectExpr("md5(string(id)) AS a_id", "int(id % 7) AS n", "id")
    some = many.filter("id % 10 = 3").select(*keys)
    near = possible_partners(many, some, keys)
    assert near.filter("id % 10 = 3").count() == 2000 and near.count() < 2100
    # A number of another type is hashed otherwise, so nothing may be left out.
    assert possible_partners(many, some.withColumn("n", some.n.cast("long")), keys).count() == 20000

    monkeypatch.setattr(key_operators, "FEW_ROWS", 100)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        batch = some.unionByName(spark.createDataFrame([("new", 1), ("new", None)], "a_id string, n int"))
        picked = rows_with_keys(many, some, keys)
        unseen = delivered_rows_with_unseen_keys(batch, many, keys, compact=True)
        for df in (picked, unseen):
            assert "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.id for r in picked.collect()) == list(range(3, 20000, 10))
        assert sorted((r.a_id, r.n or 0) for r in unseen.collect()) == [("new", 0), ("new", 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_new_facts_meet_few_members_that_are_not_theirs(spark, tiny, monkeypatch):
    feeds, wh = read_feeds(spark, tiny), Warehouse.fresh(spark, "members")
    first = {n: f.filter(~F.coalesce(F.col(f.columns[0]).startswith("f"), F.lit(False))) for n, f in feeds.items()}
    run_pipeline(wh, first, "snapshot", T1, "csv_feed")
    sizes, join = [], GOLD_ROWS["fact_orders"]
    monkeypatch.setitem(GOLD_ROWS, "fact_orders", lambda orders, members: sizes.append((orders.count(), members.count())) or join(orders, members))
    monkeypatch.setattr(key_operators, "FEW_ROWS", 0)
    run_pipeline(wh, feeds, "incremental", T2, "csv_feed")
    orders, members = wh.table(SILVER_TABLES["orders"]), wh.table(GOLD_TABLES["dim_customers"])
    (_, theirs), (known, _) = sizes
    assert 4 * theirs < members.count() and 4 * known < orders.count()
    assert wh.row_count(GOLD_TABLES["fact_orders"]) == orders.join(members, "customer_id").count()


def test_duplicate_keys_are_found_by_hash_and_by_value(spark):
    keys = ["a", "b"]
    assert first_duplicate_key(spark.createDataFrame([(1, 2), (2, 1)], "a int, b int"), keys) is None
    assert "a=1, b=2 occurs 2 times" in first_duplicate_key(spark.createDataFrame([(1, 2), (1, 2)], "a int, b int"), keys)
    assert "b=None" in first_duplicate_key(spark.createDataFrame([(1, None)], "a int, b int"), keys)


def test_digest_tells_which_column_is_null(spark):
    schema = "a string, b string"
    one, other = spark.createDataFrame([("x", None)], schema), spark.createDataFrame([(None, "x")], schema)
    assert bag_digest(one) != bag_digest(other)
    assert bag_digest(one.union(other)) == bag_digest(other.union(one)) != bag_digest(one.union(one))


def test_feed_files_are_stored_once(spark, tmp_path, monkeypatch):
    feed = spark.createDataFrame(scenario.PAYMENTS_1, FEEDS["payments"].schema)
    feed.write.csv(f"{tmp_path}/payments", header=True)
    wh = Warehouse.fresh(spark, "once")
    monkeypatch.setattr(wh, "staged", None)
    assert ingest_feed_csv(wh, f"{tmp_path}/payments", "payments") == len(scenario.PAYMENTS_1)


def test_independent_tables_load_at_the_same_time():
    both = Barrier(2, timeout=20)
    assert sorted(for_each(lambda _: both.wait(), "ab")) == [0, 1]
