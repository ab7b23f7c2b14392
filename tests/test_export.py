"""Exported dashboard files give back the tables they were written from."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from strata.session import scratch_location
from strata.warehouse.catalog import Warehouse
from strata.warehouse.control import FixedClock
from strata.warehouse.export import dashboard_tables, export_tables, read_exported
from strata.warehouse.loads import run_pipeline
from tests import scenario

# Made-up rows with everything that text files tend to lose.
ODD_ROWS = [
    (1, 'a "quoted", field', Decimal("1.50"), dt.datetime(2024, 1, 2, 3, 4, 5), dt.date(2024, 1, 2)),
    (2, "", Decimal("0.00"), dt.datetime(2024, 1, 2, 3, 4, 5, 120000), None),
    (3, None, None, None, None),
    (4, "  two\nlines\tand a tab, é ", Decimal("-12345678.90"), dt.datetime(1999, 12, 31), dt.date(1999, 12, 31)),
    (4, "  two\nlines\tand a tab, é ", Decimal("-12345678.90"), dt.datetime(1999, 12, 31), dt.date(1999, 12, 31)),
]
ODD_SCHEMA = "id bigint, name string, amount decimal(10,2), at timestamp_ntz, day date"


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_odd_fields_survive(spark):
    folder, table = scratch_location(spark, "export"), spark.createDataFrame(ODD_ROWS, ODD_SCHEMA)
    assert export_tables(spark, {"odd": table, "none": table.limit(0)}, folder) == {"odd": 5, "none": 0}
    assert bag(read_exported(spark, folder, "odd", table.schema)) == bag(table)
    assert read_exported(spark, folder, "none", table.schema).count() == 0
    lines = {r.value for r in spark.read.text(f"{folder}/current/odd").collect()}
    assert {"id,name,amount,at,day", '2,"",0.00,2024-01-02 03:04:05.12,', "3,,,,"} <= lines


def test_a_new_export_replaces_the_old_one_and_a_failed_one_does_not(spark):
    folder, table = scratch_location(spark, "export"), spark.createDataFrame(ODD_ROWS, ODD_SCHEMA)
    export_tables(spark, {"odd": table, "left": table}, folder)
    export_tables(spark, {"odd": table.filter("id < 3")}, folder)
    assert read_exported(spark, folder, "odd", table.schema).count() == 2
    with pytest.raises(PySparkException):
        read_exported(spark, folder, "left", table.schema).count()
    with pytest.raises(PySparkException):
        export_tables(spark, {"odd": table.withColumn("name", F.raise_error(F.lit("made to fail")).cast("string"))}, folder)
    assert read_exported(spark, folder, "odd", table.schema).count() == 2


def test_dashboard_tables_come_back(spark):
    wh = Warehouse.fresh(spark, "export")
    run_pipeline(wh, scenario.frames(spark, scenario.batch_two()), "snapshot", FixedClock(dt.datetime(2024, 1, 1)), "test")
    folder, tables = scratch_location(spark, "export"), dashboard_tables(wh)
    rows = export_tables(spark, tables, folder)
    assert len(rows) == 7
    for name, table in tables.items():
        assert table.count() == rows[name]
        assert bag(read_exported(spark, folder, name, table.schema)) == bag(table)
