"""Daily line revenue per product category for the coming weeks, for stock planning.

Each category has a straight trend, a level per weekday and a surcharge for the
yearly sale week, fitted by least squares.  The fit needs only sums of products
of these terms, which Spark adds up where the rows are; what is then solved is
one small system per category.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.schemas import SUM_MONEY
from strata.session import ensure_checkpoint_dir

CATEGORY = "product_category_name"
# Pulls the terms of a category with few sales towards its mean.
RIDGE = 1.0


def daily_category_revenue(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Summed line prices per (product_category_name, day); days without a sale have no row."""
    lines = order_items.groupBy("order_id", "product_id").agg(F.sum("price").alias("revenue"))
    return (
        lines.join(products.select("product_id", CATEGORY), "product_id")
        .join(orders.select("order_id", F.to_date("order_purchase_timestamp").alias("day")), "order_id")
        .filter("day IS NOT NULL")
        .groupBy(CATEGORY, "day")
        .agg(F.sum("revenue").cast("double").alias("revenue"))
    )


def _terms(day: Column, last_day: dt.date, sale: tuple[int, int, int]) -> list[Column]:
    month, first, last = sale
    in_sale = (F.month(day) == month) & F.dayofmonth(day).between(first, last)
    flags = [F.dayofweek(day) == k for k in range(2, 8)] + [in_sale]
    return [F.lit(1.0), F.datediff(day, F.lit(last_day)) / 365.0, *[f.cast("double") for f in flags]]


def revenue_forecast(daily: DataFrame, days_ahead: int = 28, history_days: int = 1095, sale: tuple[int, int, int] = (11, 24, 28)) -> DataFrame:
    """Expected revenue per category for each of the ``days_ahead`` days after the last day with a sale.

    The fit looks back ``history_days`` from that day, or to a category's first
    sale in that time; days without a sale count as 0.  A category without any
    sale in that time has no forecast.  ``sale`` is the yearly sale's month and
    its first and last day.  No forecast is below 0.
    """
    ensure_checkpoint_dir(daily.sparkSession)
    daily = daily.checkpoint()
    last_day = daily.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
    recent = daily.filter(F.col("day") > F.lit(last_day - dt.timedelta(history_days)))
    since = recent.groupBy(CATEGORY).agg(F.min("day").alias("since"))
    every_day = since.select(CATEGORY, F.explode(F.sequence("since", F.lit(last_day))).alias("day"), F.lit(0.0).alias("revenue"))
    filled = recent.select(CATEGORY, "day", "revenue").union(every_day).groupBy(CATEGORY, "day").agg(F.sum("revenue").alias("revenue"))

    terms = _terms(F.col("day"), last_day, sale)
    n_terms = len(terms)
    pairs = list(combinations_with_replacement(range(n_terms), 2))
    named = filled.select(CATEGORY, "revenue", *[t.alias(f"x{i}") for i, t in enumerate(terms)])
    sums = named.groupBy(CATEGORY).agg(
        F.array(*[F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs]).alias("products"),
        F.array(*[F.sum(F.col(f"x{i}") * F.col("revenue")) for i in range(n_terms)]).alias("revenues"),
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, columns = zip(*pairs)
        for batch in batches:
            fitted = []
            for products, revenues in zip(batch["products"], batch["revenues"]):
                system = np.diag([0.0] + [RIDGE] * (n_terms - 1))
                system[rows, columns] += products
                system[columns, rows] = system[rows, columns]
                fitted.append(np.linalg.solve(system, revenues))
            yield pd.DataFrame({CATEGORY: batch[CATEGORY], "weights": fitted})

    fitted = sums.mapInPandas(solve, f"{CATEGORY} string, weights array<double>")
    ahead = F.sequence(F.lit(last_day + dt.timedelta(1)), F.lit(last_day + dt.timedelta(days_ahead)))
    coming = fitted.withColumn("day", F.explode(ahead))
    expected = sum((F.col("weights")[i] * t for i, t in enumerate(terms)), F.lit(0.0))
    return coming.select(CATEGORY, "day", F.greatest(expected, F.lit(0.0)).cast(SUM_MONEY).alias("expected_revenue"))
