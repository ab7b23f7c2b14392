"""Data-quality checks straight from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import quality
from strata.queries.common import clean_tables
from strata.queries.duckdb_sql import money_expr, time_expr, with_clean
from strata.schemas import FEED_ORDER, FEEDS
from strata.sources.feeds import read_feed, read_feeds


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed column: rows, NULLs and distinct non-NULL values, before cleaning."""
    return quality.feed_profile(read_feeds(spark, data_dir))


def null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: rows silver drops for a NULL leading key, rows kept with a NULL second key."""
    return quality.null_key_rows(read_feeds(spark, data_dir))


def repeated_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: how many rows exactly repeat another row."""
    return quality.repeated_feed_rows(read_feeds(spark, data_dir))


def unparseable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parsed feed column: non-NULL texts and how many fail to parse."""
    return quality.unparseable_values(read_feeds(spark, data_dir))


def string_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed values longer than the width their bronze column declares."""
    return quality.string_length_violations(read_feeds(spark, data_dir))


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values that would break a silver primary key after cleaning."""
    t = clean_tables(spark, data_dir)
    return quality.primary_key_violations(t.customers, t.orders, t.products)


def orphan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines whose product is missing, which the sales fact drops."""
    t = clean_tables(spark, data_dir)
    return quality.orphan_order_items(t.order_items, t.products)


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders whose buyer account is missing, which the order fact drops."""
    t = clean_tables(spark, data_dir)
    return quality.orphan_orders(t.orders, t.customers)


def lines_without_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines whose order is missing; the sales fact keeps them."""
    t = clean_tables(spark, data_dir)
    return quality.lines_without_order(t.order_items, t.orders)


def orders_without_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders with no clean payment row, which the sales views leave out."""
    t = clean_tables(spark, data_dir)
    return quality.orders_without_payment(t.orders, t.payments)


def payments_without_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean payments whose order is missing."""
    t = clean_tables(spark, data_dir)
    return quality.payments_without_order(t.payments, t.orders)


def city_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw city spellings, their cleaned names and customer rows per spelling."""
    return quality.city_normalization(read_feed(spark, data_dir, "customers"))


def _union_all(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


FEED_PROFILE_DUCKDB_SQL = _union_all(
    [
        f"SELECT '{f}' AS feed, '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT({c}) AS nulls,"
        f" COUNT(DISTINCT {c}) AS distinct_values FROM src_{f}"
        for f in FEED_ORDER
        for c in FEEDS[f].columns
    ]
)

NULL_KEY_ROWS_DUCKDB_SQL = _union_all(
    [
        f"SELECT '{f}' AS feed, COUNT(*) AS rows,"
        f" COUNT(*) FILTER (WHERE {FEEDS[f].leading_key} IS NULL) AS null_leading_key,"
        + (
            f" COUNT(*) FILTER (WHERE {FEEDS[f].leading_key} IS NOT NULL"
            f" AND {FEEDS[f].second_key} IS NULL) AS null_second_key"
            if FEEDS[f].second_key
            else " CAST(0 AS BIGINT) AS null_second_key"
        )
        + f" FROM src_{f}"
        for f in FEED_ORDER
    ]
)

REPEATED_FEED_ROWS_DUCKDB_SQL = _union_all(
    [
        f"SELECT '{f}' AS feed, (SELECT COUNT(*) FROM src_{f}) AS rows,"
        f" (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM src_{f})) AS distinct_rows,"
        f" (SELECT COUNT(*) FROM src_{f}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM src_{f}))"
        f" AS repeated"
        for f in FEED_ORDER
    ]
)

UNPARSEABLE_VALUES_DUCKDB_SQL = _union_all(
    [
        f"SELECT '{f}' AS feed, '{c}' AS column_name, COUNT({c}) AS non_null,"
        f" COUNT(*) FILTER (WHERE {c} IS NOT NULL AND ({time_expr(c) if rule == 'time' else money_expr(c)})"
        f" IS NULL) AS unparseable FROM src_{f}"
        for f, cols in quality.PARSED_COLUMNS.items()
        for c, rule in cols
    ]
)

STRING_LENGTH_VIOLATIONS_DUCKDB_SQL = _union_all(
    [
        f"SELECT '{f}' AS feed, '{c}' AS column_name, {c} AS value,"
        f" CAST(length(rtrim({c}, ' ')) AS INTEGER) AS length FROM src_{f}"
        f" WHERE length(rtrim({c}, ' ')) > {w}"
        for f in FEED_ORDER
        for c, w in FEEDS[f].widths.items()
    ]
)

PRIMARY_KEY_VIOLATIONS_DUCKDB_SQL = with_clean("customers_clean", "orders_clean", "products_clean") + """
SELECT 'customers_clean' AS table_name, customer_id AS key_value, COUNT(*) AS copies
FROM customers_clean GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL
SELECT 'orders_clean', order_id, COUNT(*) FROM orders_clean GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL
SELECT 'products_clean', product_id, COUNT(*) FROM products_clean GROUP BY 2 HAVING COUNT(*) > 1
"""

ORPHAN_ORDER_ITEMS_DUCKDB_SQL = with_clean("order_items_clean", "products_clean") + """
SELECT oi.product_id, COUNT(*) AS lines, COUNT(DISTINCT oi.order_id) AS orders,
       CAST(SUM(oi.price) AS DECIMAL(38,2)) AS revenue
FROM order_items_clean oi
WHERE NOT EXISTS (SELECT 1 FROM products_clean p WHERE p.product_id = oi.product_id)
GROUP BY 1
"""

ORPHAN_ORDERS_DUCKDB_SQL = with_clean("orders_clean", "customers_clean") + """
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp
FROM orders_clean o
WHERE NOT EXISTS (SELECT 1 FROM customers_clean c WHERE c.customer_id = o.customer_id)
"""

LINES_WITHOUT_ORDER_DUCKDB_SQL = with_clean("order_items_clean", "orders_clean") + """
SELECT oi.order_id, COUNT(*) AS lines,
       CAST(SUM(CASE WHEN oi.price IS NOT NULL AND oi.freight_value IS NOT NULL
                     THEN oi.price + oi.freight_value END) AS DECIMAL(38,2)) AS revenue
FROM order_items_clean oi
WHERE NOT EXISTS (SELECT 1 FROM orders_clean o WHERE o.order_id = oi.order_id)
GROUP BY 1
"""

ORDERS_WITHOUT_PAYMENT_DUCKDB_SQL = with_clean("orders_clean", "payments_clean") + """
SELECT o.order_id, o.order_status, o.order_purchase_timestamp
FROM orders_clean o
WHERE NOT EXISTS (SELECT 1 FROM payments_clean p WHERE p.order_id = o.order_id)
"""

PAYMENTS_WITHOUT_ORDER_DUCKDB_SQL = with_clean("payments_clean", "orders_clean") + """
SELECT p.order_id, COUNT(*) AS payments, CAST(SUM(p.payment_value) AS DECIMAL(38,2)) AS amount
FROM payments_clean p
WHERE NOT EXISTS (SELECT 1 FROM orders_clean o WHERE o.order_id = p.order_id)
GROUP BY 1
"""

CITY_NORMALIZATION_DUCKDB_SQL = """
SELECT customer_city AS raw_city, upper(trim(customer_city, ' ')) AS cleaned_city, COUNT(*) AS rows
FROM src_customers
WHERE customer_id IS NOT NULL AND customer_city IS NOT NULL
GROUP BY 1
"""
