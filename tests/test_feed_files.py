"""Feed files carried all the way to the star schema."""

import datetime as dt

import pytest

from strata.operators.validation import LoadRejected
from strata.schemas import GOLD_TABLES, SOURCE_TABLES
from strata.warehouse.catalog import Warehouse
from strata.warehouse.control import FixedClock
from strata.warehouse.files import load_from_files
from tests import scenario

CLOCK = FixedClock(dt.datetime(2024, 1, 1))


def write_files(spark, rows, folder):
    for name, df in scenario.frames(spark, rows).items():
        df.coalesce(1).write.csv(f"{folder}/{name}.csv", header=True, quote='"', escape='"',
                                 ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def test_files_to_facts_and_a_wrong_header(spark, tmp_path):
    wh = Warehouse.fresh(spark, "files")
    write_files(spark, scenario.batch_one(), tmp_path / "one")
    load_from_files(wh, str(tmp_path / "one"), "snapshot", CLOCK, "csv_feed")
    facts = wh.row_count(GOLD_TABLES["fact_sales"])
    assert facts > 0
    write_files(spark, scenario.batch_two(), tmp_path / "two")
    run = load_from_files(wh, str(tmp_path / "two"), "incremental", CLOCK, "csv_feed")
    added = {t.table: t.rows_inserted for t in run.loads}
    assert wh.row_count(GOLD_TABLES["fact_sales"]) == facts + added["gold.fact_sales"]

    before = {n: wh.row_count(s) for n, s in SOURCE_TABLES.items()}
    payments = scenario.frames(spark, scenario.batch_one())["payments"]
    swapped = payments.select("payment_sequential", "order_id", *payments.columns[2:])
    write_files(spark, {**scenario.batch_one(), "payments": []}, tmp_path / "three")
    swapped.write.mode("overwrite").csv(str(tmp_path / "three" / "payments.csv"), header=True)
    with pytest.raises(LoadRejected, match="payments.csv"):
        load_from_files(wh, str(tmp_path / "three"), "snapshot", CLOCK, "csv_feed")
    assert {n: wh.row_count(s) for n, s in SOURCE_TABLES.items()} == before
