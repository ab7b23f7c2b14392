"""A warehouse re-opened over the same folder continues where the last load stopped."""

import datetime as dt

from strata.schemas import GOLD_TABLES, RUN_LOG, SILVER_TABLES
from strata.session import scratch_location
from strata.warehouse.catalog import Warehouse
from strata.warehouse.control import FixedClock
from strata.warehouse.loads import run_pipeline
from tests import scenario


def test_new_catalog_over_same_root_continues_incrementally(spark):
    root = scratch_location(spark, "reopen")
    first = Warehouse(spark, root, "reopen_a_").create()
    run_pipeline(first, scenario.frames(spark, scenario.batch_one()), "snapshot",
                 FixedClock(dt.datetime(2024, 1, 1)), "csv_feed")
    # a second catalog namespace over the same files stands in for a later session
    again = Warehouse(spark, root, "reopen_b_").create()
    assert again.row_count(SILVER_TABLES["customers"]) == 3
    assert again.row_count(RUN_LOG) == 3
    run = run_pipeline(again, scenario.frames(spark, scenario.batch_two()), "incremental",
                       FixedClock(dt.datetime(2024, 1, 2)), "csv_feed")
    assert [t.rows_inserted for t in run.loads][-4:] == [1, 1, 1, 1]
    keys = sorted(r[0] for r in again.table(GOLD_TABLES["dim_customers"]).select("customer_key").collect())
    assert keys == [1, 2, 3, 4]
    assert sorted(r[0] for r in again.table(RUN_LOG).select("log_id").collect()) == [1, 2, 3, 4, 5, 6]
