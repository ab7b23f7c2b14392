"""Buying behaviour, expected sales and late deliveries straight from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import forecast, late_rows, shoppers
from strata.queries.common import clean_tables
from strata.queries.duckdb_sql import with_clean
from strata.sources.feeds import read_feeds, read_later_feeds


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs found in the same order, for recommendations and bundles."""
    return shoppers.products_bought_together(clean_tables(spark, data_dir).order_items)


def customer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buying person scored by recency, frequency and amount, to pick campaign targets."""
    t = clean_tables(spark, data_dir)
    return shoppers.customer_value_segments(t.customers, t.orders, t.payments)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected line revenue per category for each of the next 28 days, for stock planning."""
    t = clean_tables(spark, data_dir)
    return forecast.revenue_forecast(forecast.daily_category_revenue(t.orders, t.order_items, t.products))


def late_rows_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: rows that came after the orders needing them, and the orders they complete."""
    return late_rows.late_rows_by_load(read_feeds(spark, data_dir), read_later_feeds(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_DUCKDB_SQL = with_clean("order_items_clean", extra="""held AS (
  SELECT product_id, list(DISTINCT order_id) AS ids FROM order_items_clean
  WHERE product_id IS NOT NULL GROUP BY product_id)""") + """
SELECT a.product_id AS product_a, b.product_id AS product_b,
       len(list_intersect(a.ids, b.ids)) AS orders, len(a.ids) AS orders_a, len(b.ids) AS orders_b,
       CAST(len(list_intersect(a.ids, b.ids)) AS DOUBLE)
         * (SELECT COUNT(DISTINCT order_id) FROM order_items_clean WHERE product_id IS NOT NULL)
         / (CAST(len(a.ids) AS DOUBLE) * len(b.ids)) AS lift
FROM held a JOIN held b ON a.product_id < b.product_id AND list_has_any(a.ids, b.ids)
"""

CUSTOMER_VALUE_SEGMENTS_DUCKDB_SQL = with_clean("customers_clean", "orders_clean", "payments_clean", extra="""person AS (
  SELECT customer_unique_id, MAX(order_purchase_timestamp) AS last_purchase,
         COUNT(DISTINCT order_id) AS orders, CAST(SUM(COALESCE(payment_value, 0)) AS DECIMAL(38,2)) AS spent
  FROM customers_clean JOIN orders_clean USING (customer_id) JOIN payments_clean USING (order_id)
  WHERE order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL GROUP BY ALL)""") + """
SELECT *, CAST(1 + 5 * (RANK() OVER (ORDER BY last_purchase) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY spent) - 1) // COUNT(*) OVER () AS INTEGER) AS value_score
FROM person
"""
