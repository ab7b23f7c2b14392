"""Run DuckDB SQL over a data folder and compare its rows with a Spark result."""

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    for path in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", repr(x)) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_bag(spark_df, duck, ordered=False):
    """Same rows as a bag; with ``ordered``, also the same sequence of sort keys.

    The sort keys are the columns the order is defined on: rows that tie on
    all of them may come in either order.
    """
    got = spark_rows(spark_df)
    if ordered:
        keys = ordered if isinstance(ordered, (list, tuple)) else range(len(got[0]) if got else 0)
        assert [tuple(_norm(r[k]) for k in keys) for r in got] == [
            tuple(_norm(r[k]) for k in keys) for r in duck
        ]
    a, b = normalise(got), normalise(duck)
    if a != b:
        extra = [r for r in a if r not in b][:5]
        missing = [r for r in b if r not in a][:5]
        raise AssertionError(
            f"rows differ: spark {len(a)} duckdb {len(b)}; only spark {extra}; only duckdb {missing}"
        )
