"""Sales, customer, seller and delivery reports straight from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import reports
from strata.queries.common import clean_tables
from strata.queries.duckdb_sql import trunc6, with_clean


def monthly_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase month: distinct paid orders, payment revenue and mean payment."""
    t = clean_tables(spark, data_dir)
    return reports.monthly_sales_summary(t.orders, t.payments)


def daily_orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per purchase day and status, paid or not."""
    return reports.daily_orders_by_status(clean_tables(spark, data_dir).orders)


def revenue_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment revenue and paid orders per customer state and purchase month."""
    t = clean_tables(spark, data_dir)
    return reports.revenue_by_state_month(t.customers, t.orders, t.payments)


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue and freight per product category and purchase month."""
    t = clean_tables(spark, data_dir)
    return reports.category_monthly_revenue(t.order_items, t.products, t.orders)


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: lines, orders, products, revenue and freight."""
    return reports.seller_performance(clean_tables(spark, data_dir).order_items)


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person behind accounts: accounts, orders, first and last purchase."""
    t = clean_tables(spark, data_dir)
    return reports.repeat_customers(t.customers, t.orders)


def payment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment type: rows, orders, amount and mean instalments."""
    return reports.payment_type_mix(clean_tables(spark, data_dir).payments)


def delivery_performance_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer state: delivered orders, late ones and mean days to deliver."""
    t = clean_tables(spark, data_dir)
    return reports.delivery_performance_by_state(t.customers, t.orders)


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: line charges against payments, to find under- and over-payment."""
    t = clean_tables(spark, data_dir)
    return reports.order_payment_reconciliation(t.order_items, t.payments)


def freight_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: price and freight totals and freight's share."""
    t = clean_tables(spark, data_dir)
    return reports.freight_share_by_category(t.order_items, t.products)


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders have one, two, three or more clean lines."""
    return reports.basket_size_distribution(clean_tables(spark, data_dir).order_items)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention: persons by first-purchase month, active in each later month."""
    t = clean_tables(spark, data_dir)
    return reports.customer_cohorts(t.customers, t.orders)


MONTH = "CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE)"

MONTHLY_SALES_SUMMARY_DUCKDB_SQL = with_clean("orders_clean", "payments_clean") + f"""
SELECT {MONTH} AS order_month, COUNT(DISTINCT o.order_id) AS total_orders,
       CAST(SUM(p.payment_value) AS DECIMAL(38,2)) AS total_revenue,
       {trunc6('SUM(p.payment_value)', 'COUNT(p.payment_value)')} AS avg_payment
FROM orders_clean o JOIN payments_clean p ON o.order_id = p.order_id
GROUP BY 1
"""

DAILY_ORDERS_BY_STATUS_DUCKDB_SQL = with_clean("orders_clean") + """
SELECT CAST(order_purchase_timestamp AS DATE) AS order_date, order_status, COUNT(*) AS orders
FROM orders_clean GROUP BY 1, 2
"""

REVENUE_BY_STATE_MONTH_DUCKDB_SQL = with_clean("customers_clean", "orders_clean", "payments_clean") + f"""
SELECT c.customer_state, {MONTH} AS order_month, COUNT(DISTINCT o.order_id) AS orders,
       CAST(SUM(p.payment_value) AS DECIMAL(38,2)) AS revenue
FROM customers_clean c
JOIN orders_clean o ON c.customer_id = o.customer_id
JOIN payments_clean p ON o.order_id = p.order_id
GROUP BY 1, 2
"""

CATEGORY_MONTHLY_REVENUE_DUCKDB_SQL = with_clean("order_items_clean", "products_clean", "orders_clean") + f"""
SELECT pr.product_category_name, {MONTH} AS order_month, COUNT(*) AS lines,
       COUNT(DISTINCT oi.order_id) AS orders,
       CAST(SUM(oi.price) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(oi.freight_value) AS DECIMAL(38,2)) AS freight
FROM order_items_clean oi
JOIN products_clean pr ON oi.product_id = pr.product_id
JOIN orders_clean o ON oi.order_id = o.order_id
GROUP BY 1, 2
"""

SELLER_PERFORMANCE_DUCKDB_SQL = with_clean("order_items_clean") + """
SELECT seller_id, COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT product_id) AS products,
       CAST(SUM(price) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(freight_value) AS DECIMAL(38,2)) AS freight
FROM order_items_clean GROUP BY 1
"""

REPEAT_CUSTOMERS_DUCKDB_SQL = with_clean("customers_clean", "orders_clean") + """
SELECT c.customer_unique_id, COUNT(DISTINCT c.customer_id) AS accounts,
       COUNT(DISTINCT o.order_id) AS orders,
       MIN(o.order_purchase_timestamp) AS first_purchase,
       MAX(o.order_purchase_timestamp) AS last_purchase
FROM customers_clean c JOIN orders_clean o ON c.customer_id = o.customer_id
GROUP BY 1
"""

PAYMENT_TYPE_MIX_DUCKDB_SQL = with_clean("payments_clean") + """
SELECT payment_type, COUNT(*) AS payments, COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(payment_value) AS DECIMAL(38,2)) AS amount,
       AVG(CAST(payment_installments AS DOUBLE)) AS avg_installments
FROM payments_clean GROUP BY 1
"""

DELIVERY_PERFORMANCE_BY_STATE_DUCKDB_SQL = with_clean("customers_clean", "orders_clean") + """
SELECT c.customer_state, COUNT(*) AS delivered,
       COUNT(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late,
       CAST(COUNT(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date)
            AS DOUBLE) / COUNT(*) AS late_share,
       AVG((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp))
           / 86400000000.0) AS avg_days
FROM orders_clean o JOIN customers_clean c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
  AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
GROUP BY 1
"""

ORDER_PAYMENT_RECONCILIATION_DUCKDB_SQL = with_clean(
    "order_items_clean",
    "payments_clean",
    extra="""i AS (
  SELECT order_id, SUM(CASE WHEN price IS NOT NULL AND freight_value IS NOT NULL
                            THEN price + freight_value END) AS items_total
  FROM order_items_clean GROUP BY 1),
p AS (SELECT order_id, SUM(payment_value) AS paid_total FROM payments_clean GROUP BY 1)""",
) + """
SELECT i.order_id, CAST(i.items_total AS DECIMAL(38,2)) AS items_total,
       CAST(p.paid_total AS DECIMAL(38,2)) AS paid_total,
       CAST(p.paid_total - i.items_total AS DECIMAL(38,2)) AS difference
FROM i JOIN p ON i.order_id = p.order_id
"""

FREIGHT_SHARE_BY_CATEGORY_DUCKDB_SQL = with_clean("order_items_clean", "products_clean") + """
SELECT pr.product_category_name, COUNT(*) AS lines,
       CAST(SUM(oi.price) AS DECIMAL(38,2)) AS price_total,
       CAST(SUM(oi.freight_value) AS DECIMAL(38,2)) AS freight_total,
       CASE WHEN SUM(oi.price) + SUM(oi.freight_value) <> 0
            THEN CAST(SUM(oi.freight_value) AS DOUBLE)
                 / CAST(SUM(oi.price) + SUM(oi.freight_value) AS DOUBLE) END AS freight_share
FROM order_items_clean oi JOIN products_clean pr ON oi.product_id = pr.product_id
WHERE oi.price IS NOT NULL AND oi.freight_value IS NOT NULL
GROUP BY 1
"""

BASKET_SIZE_DISTRIBUTION_DUCKDB_SQL = with_clean("order_items_clean") + """
SELECT lines_in_order, COUNT(*) AS orders
FROM (SELECT order_id, COUNT(*) AS lines_in_order FROM order_items_clean GROUP BY 1)
GROUP BY 1
"""

CUSTOMER_COHORTS_DUCKDB_SQL = with_clean(
    "customers_clean",
    "orders_clean",
    extra=f"""pm AS (
  SELECT DISTINCT c.customer_unique_id AS person, {MONTH} AS m
  FROM orders_clean o JOIN customers_clean c ON o.customer_id = c.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL),
co AS (SELECT person, MIN(m) AS cm FROM pm GROUP BY person)""",
) + """
SELECT co.cm AS cohort_month,
       CAST((year(pm.m) - year(co.cm)) * 12 + month(pm.m) - month(co.cm) AS INTEGER) AS months_since,
       COUNT(*) AS active
FROM pm JOIN co ON pm.person = co.person
GROUP BY 1, 2
"""


def seller_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: lines handed to the carrier and how many after the seller's deadline."""
    t = clean_tables(spark, data_dir)
    return reports.seller_delivery_performance(t.order_items, t.orders)


def payment_split_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders by number of payment rows, with their payment revenue."""
    return reports.payment_split_orders(clean_tables(spark, data_dir).payments)


SELLER_DELIVERY_PERFORMANCE_DUCKDB_SQL = with_clean("order_items_clean", "orders_clean") + """
SELECT oi.seller_id, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE o.order_delivered_carrier_date > oi.shipping_limit_date) AS late_lines,
       CAST(COUNT(*) FILTER (WHERE o.order_delivered_carrier_date > oi.shipping_limit_date) AS DOUBLE)
         / COUNT(*) AS late_share
FROM order_items_clean oi JOIN orders_clean o ON oi.order_id = o.order_id
WHERE oi.shipping_limit_date IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL
GROUP BY 1
"""

PAYMENT_SPLIT_ORDERS_DUCKDB_SQL = with_clean("payments_clean") + """
SELECT payment_rows, COUNT(*) AS orders, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
FROM (SELECT order_id, COUNT(*) AS payment_rows, SUM(payment_value) AS revenue
      FROM payments_clean GROUP BY 1)
GROUP BY 1
"""
