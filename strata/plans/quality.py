"""Data-quality plans: feed profiles, key problems, parse failures, orphans.

Feed-level checks take raw feeds (as delivered); the orphan and
missing-partner checks take clean tables.  Every check scans each input once
and aggregates map-side before shuffling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.decimals import money_sum
from strata.functions.parsing import parse_money, parse_time
from strata.functions.text import clean_city
from strata.operators.keys import duplicate_keys, rows_with_unseen_keys
from strata.operators.validation import length_violations
from strata.plans.silver import ORDER_TIMES
from strata.schemas import FEED_ORDER, FEEDS

# Feed columns silver parses, with the rule each one follows.
PARSED_COLUMNS = {
    "orders": [(c, "time") for c in ORDER_TIMES],
    "order_items": [("shipping_limit_date", "time"), ("price", "money"), ("freight_value", "money")],
    "payments": [("payment_value", "money")],
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _long(agg_row: DataFrame, items: list[tuple[str, dict[str, str]]]) -> DataFrame:
    """Turn one wide aggregate row into one row per item (a one-row explode)."""
    structs = [
        F.struct(F.lit(name).alias("column_name"), *[F.col(src).alias(dst) for dst, src in cols.items()])
        for name, cols in items
    ]
    return agg_row.select(F.explode(F.array(*structs)).alias("x")).select("x.*")


def feed_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed column: rows, NULLs and distinct non-NULL values (one scan per feed)."""
    frames = []
    for name in FEED_ORDER:
        df = feeds[name]
        cols = FEEDS[name].columns
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(cols):
            aggs += [F.count(c).alias(f"_nn{i}"), F.countDistinct(c).alias(f"_d{i}")]
        wide = df.agg(*aggs)
        items = [
            (c, {"rows": "_rows", "non_null": f"_nn{i}", "distinct_values": f"_d{i}"})
            for i, c in enumerate(cols)
        ]
        frames.append(
            _long(wide, items).select(
                F.lit(name).alias("feed"),
                "column_name",
                "rows",
                (F.col("rows") - F.col("non_null")).alias("nulls"),
                "distinct_values",
            )
        )
    return _union(frames)


def null_key_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed: rows, rows with a NULL leading key, rows kept with a NULL second key."""
    frames = []
    for name in FEED_ORDER:
        spec = FEEDS[name]
        lead = F.col(spec.leading_key)
        second = (
            F.count(F.when(lead.isNotNull() & F.col(spec.second_key).isNull(), 1))
            if spec.second_key
            else F.lit(0).cast("bigint")
        )
        frames.append(
            feeds[name].agg(
                F.lit(name).alias("feed"),
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(lead.isNull(), 1)).alias("null_leading_key"),
                second.alias("null_second_key"),
            )
        )
    return _union(frames)


def repeated_feed_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed: rows, distinct rows (NULL equals NULL) and exact repeats."""
    frames = []
    for name in FEED_ORDER:
        df = feeds[name]
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(
            groups.agg(
                F.lit(name).alias("feed"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).withColumn("repeated", F.col("rows") - F.col("distinct_rows"))
        )
    return _union(frames)


def unparseable_values(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per parsed feed column: non-NULL texts and how many of them fail to parse."""
    frames = []
    for name in ("orders", "order_items", "payments"):
        df = feeds[name]
        aggs, items = [], []
        for i, (c, rule) in enumerate(PARSED_COLUMNS[name]):
            parsed = parse_time(c) if rule == "time" else parse_money(c)
            aggs += [
                F.count(c).alias(f"_nn{i}"),
                F.count(F.when(F.col(c).isNotNull() & parsed.isNull(), 1)).alias(f"_bad{i}"),
            ]
            items.append((c, {"non_null": f"_nn{i}", "unparseable": f"_bad{i}"}))
        frames.append(
            _long(df.agg(*aggs), items).select(
                F.lit(name).alias("feed"), "column_name", "non_null", "unparseable"
            )
        )
    return _union(frames)


def string_length_violations(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed row and column: values longer than the declared width."""
    return _union(
        [
            length_violations(feeds[name], FEEDS[name].widths).select(
                F.lit(name).alias("feed"), "column_name", "value", F.col("length").cast("int")
            )
            for name in FEED_ORDER
        ]
    )


def primary_key_violations(customers: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Key values that occur more than once in the clean tables that declare a key."""
    checks = [
        ("customers_clean", customers, "customer_id"),
        ("orders_clean", orders, "order_id"),
        ("products_clean", products, "product_id"),
    ]
    return _union(
        [
            duplicate_keys(df, [key]).select(
                F.lit(table).alias("table_name"), F.col(key).alias("key_value"), "copies"
            )
            for table, df, key in checks
        ]
    )


def orphan_order_items(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Clean lines whose product is NULL or unknown, per product id."""
    orphans = rows_with_unseen_keys(order_items, products, ["product_id"])
    return orphans.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
        money_sum("price").alias("revenue"),
    )


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean orders whose buyer account is NULL or unknown."""
    return rows_with_unseen_keys(orders, customers, ["customer_id"]).select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp"
    )


def lines_without_order(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Clean lines whose order is unknown, per order id."""
    loose = rows_with_unseen_keys(order_items, orders, ["order_id"])
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    return loose.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        money_sum(F.when(both, F.col("price") + F.col("freight_value"))).alias("revenue"),
    )


def orders_without_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Clean orders that have no clean payment row."""
    return rows_with_unseen_keys(orders, payments, ["order_id"]).select(
        "order_id", "order_status", "order_purchase_timestamp"
    )


def payments_without_order(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Clean payments whose order is unknown, per order id."""
    loose = rows_with_unseen_keys(payments, orders, ["order_id"])
    return loose.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"), money_sum("payment_value").alias("amount")
    )


def city_normalization(customers_feed: DataFrame) -> DataFrame:
    """Raw city spellings, the cleaned name each maps to, and their row counts."""
    rows = (
        customers_feed.filter(F.col("customer_id").isNotNull() & F.col("customer_city").isNotNull())
        .groupBy(F.col("customer_city").alias("raw_city"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return rows.select("raw_city", clean_city("raw_city").alias("cleaned_city"), "rows")
