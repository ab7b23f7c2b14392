"""Loads of large tables: what is shuffled are keys and packed ids, not whole rows."""

import datetime as dt

from pyspark.sql import functions as F

from strata.operators.compact import compact_join, distinct_rows, pack, unpack
from strata.operators.keys import assign_surrogate_keys
from strata.plans.silver import clean_customers
from strata.schemas import FEEDS
from strata.warehouse.catalog import Changes, Warehouse
from strata.warehouse.control import FixedClock
from strata.warehouse.loads import load_bronze
from tests import scenario

# Made up: hex digits, and texts that only look like them.
TEXTS = [None, "", "0", "00", "0a", "0A", "a", "0a0", "00a0", "xy", "0a ", " 0a", "\x00", "\x01", "\x01\n", "é", "5f" * 16, "5F" * 16, "5f" * 15 + "5"]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_packed_ids_are_the_same_texts_again(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "a_id string")
    small = pack(df, ["a_id"])
    assert [r.a_id for r in unpack(small, ["a_id"]).collect()] == TEXTS
    assert small.distinct().count() == len(TEXTS)
    assert small.filter(F.length("a_id") == 17).count() == 1


def test_compact_join_and_distinct_find_what_plain_ones_find(spark):
    left = spark.createDataFrame([(t, i) for i, t in enumerate(TEXTS)], "a_id string, n int")
    right = spark.createDataFrame([(t, f"m{t}") for t in TEXTS[::2]], "a_id string, b_id string")
    for how in ("inner", "left_anti", "left_semi"):
        got, plain = compact_join(left, right, "a_id", how), left.join(right, "a_id", how)
        assert got.schema == plain.schema
        assert sorted(map(str, got.collect())) == sorted(map(str, plain.collect()))
    # An id that is a number on one side.
    numbers = spark.createDataFrame([(0,)], "a_id int")
    some = left.filter("n IN (2, 3)")
    assert sorted(r.n for r in compact_join(some, numbers, "a_id", "left_semi").collect()) == [2, 3]
    assert sorted(map(str, distinct_rows(left.union(left)).collect())) == sorted(map(str, left.collect()))


def test_known_rows_of_a_whole_feed_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(Changes, "write", lambda self, spec, df, overwrite, write=Changes.write: plans.update({spec.name: plan(df)}) or write(self, spec, df, overwrite))
    plans, wh = {}, Warehouse.fresh(spark, "known")
    feeds = scenario.frames(spark, scenario.batch_one())
    load_bronze(wh, feeds, "snapshot", FixedClock(dt.datetime(2024, 1, 1)), "csv_feed")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        load_bronze(wh, feeds, "incremental", FixedClock(dt.datetime(2024, 1, 2)), "csv_feed")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert all("Exchange hashpartitioning" not in plans[f"bronze_{name}"] for name in feeds)


def test_ids_are_packed_before_they_are_shuffled(spark):
    customers = spark.createDataFrame([], FEEDS["customers"].schema)
    for df in (clean_customers(customers), assign_surrogate_keys(customers, "k", ["customer_id"])):
        _, below = plan(df).split("Exchange hashpartitioning", 1)
        assert "unhex(customer_id" in below
