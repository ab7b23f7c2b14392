"""Column expressions on small hand-built values, odd ones included."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from strata.functions import (
    clean_city,
    declared_length,
    elapsed_seconds,
    parse_money,
    parse_time,
    run_summary,
    truncated_ratio,
)

TIMES = [
    ("2022-05-06 07:08:09", dt.datetime(2022, 5, 6, 7, 8, 9)),
    ("2022-05-06T07:08:09", dt.datetime(2022, 5, 6, 7, 8, 9)),
    (" 2022-05-06 07:08 ", dt.datetime(2022, 5, 6, 7, 8)),
    ("2022-5-6 7:8:9.123456", dt.datetime(2022, 5, 6, 7, 8, 9, 123456)),
    ("2022", dt.datetime(2022, 1, 1)),
    ("2022-03", dt.datetime(2022, 3, 1)),
    ("1700-01-01 00:00:00", dt.datetime(1700, 1, 1)),
    ("\t2022-01-02\n", dt.datetime(2022, 1, 2)),
    ("", None),
    ("NULL", None),
    ("not-a-date", None),
    ("2022-02-30 10:00:00", None),
    ("2022-13-01", None),
    ("2022-00-10", None),
    ("31/12/2022 10:15", None),
    ("20220102", None),
    ("0000-01-01", None),
    ("2022-01-01 10", None),
    ("2022-01-01 24:00:00", None),
    ("+2022-01-01", None),
    ("12022-01-01", None),
    ("2022-01-01 10:15:00Z", None),
    ("2022-01-01 10:15:00.1234567", None),
    ("10:15:00", None),
    (None, None),
]

MONEY = [
    ("1.005", D("1.01")),
    ("-1.005", D("-1.01")),
    (" 12.5 ", D("12.50")),
    ("1e2", D("100.00")),
    ("1E-2", D("0.01")),
    ("+3", D("3.00")),
    (".5", D("0.50")),
    ("99999999.994", D("99999999.99")),
    ("99999999.995", None),
    ("100000000", None),
    ("", None),
    ("n/a", None),
    ("1,5", None),
    ("$5", None),
    ("NaN", None),
    ("Infinity", None),
    ("-", None),
    ("12.5.1", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", TIMES)
def test_parse_time(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_time("t")).first()[0]
    assert got == expected


@pytest.mark.parametrize("text,expected", MONEY)
def test_parse_money(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_money("t")).first()[0]
    assert got == expected


def test_clean_city_trims_spaces_only(spark):
    # made-up city spellings
    rows = [("  sao paulo ",), ("rio\t",), ("belo  horizonte",), ("belém",), ("belém",)]
    got = [r[0] for r in spark.createDataFrame(rows, "c string").select(clean_city("c")).collect()]
    assert got == ["SAO PAULO", "RIO\t", "BELO  HORIZONTE", "BELÉM", "BELÉM"]
    assert got[3] != got[4]


def test_declared_length(spark):
    rows = [("ab  ",), ("  ab",), ("é",), ("",)]
    got = [r[0] for r in spark.createDataFrame(rows, "c string").select(declared_length("c")).collect()]
    assert got == [2, 4, 2, 0]


def test_truncated_ratio_truncates_toward_zero(spark):
    df = spark.createDataFrame([(D("44.00"), 3), (D("-44.00"), 3), (D("1.00"), 0), (None, 2)],
                               "s decimal(20,2), n bigint")
    got = [r[0] for r in df.select(truncated_ratio("s", "n")).collect()]
    assert got == [D("14.666666"), D("-14.666666"), None, None]


def test_elapsed_seconds_counts_second_boundaries(spark):
    base = dt.datetime(2023, 5, 1, 12, 0, 0)
    rows = [
        (base + dt.timedelta(milliseconds=900), base + dt.timedelta(seconds=1, milliseconds=100)),
        (base + dt.timedelta(milliseconds=100), base + dt.timedelta(milliseconds=900)),
        (base, base + dt.timedelta(seconds=75)),
        (base, None),
    ]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    assert [r[0] for r in df.select(elapsed_seconds("s", "e")).collect()] == [1, 0, 75, None]


def test_run_summary_format(spark):
    row = (
        "gold.usp_load_gold", "success", 1200,
        dt.datetime(2023, 5, 1, 10, 0, 0, 250000), dt.datetime(2023, 5, 1, 10, 1, 15, 100000),
    )
    df = spark.createDataFrame([row, (None, "failed", 0, row[3], row[4])],
                               "n string, s string, r bigint, a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(run_summary("n", "s", "r", "a", elapsed_seconds("a", "b"))).collect()]
    assert got == ["gold.usp_load_gold | success | 1200 rows | 2023-05-01 10:00:00 | 75s", None]
