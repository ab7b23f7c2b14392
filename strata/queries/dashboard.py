"""Dashboard figures and charts straight from a data folder; nothing is written for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import dashboard, views
from strata.queries.common import clean_tables


def _daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    t = clean_tables(spark, data_dir)
    return views.sales_summary(t.orders, t.payments)


def _categories(spark: SparkSession, data_dir: str) -> DataFrame:
    t = clean_tables(spark, data_dir)
    return views.product_performance(t.order_items, t.products)


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = clean_tables(spark, data_dir)
    return views.customer_revenue(t.customers, t.orders, t.payments)


def kpi_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total payment revenue over the daily sales view."""
    return dashboard.kpi_total_revenue(_daily_sales(spark, data_dir))


def kpi_total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of orders with at least one payment row."""
    return dashboard.kpi_total_orders(_daily_sales(spark, data_dir))


def kpi_avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per paid order."""
    return dashboard.kpi_avg_order_value(_daily_sales(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per purchase day in date order."""
    return dashboard.revenue_trend(_daily_sales(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue per category, largest first."""
    return dashboard.revenue_by_category(_categories(spark, data_dir))


def orders_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines per category, largest first."""
    return dashboard.orders_by_category(_categories(spark, data_dir))


def customer_revenue_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's orders and revenue, highest revenue first."""
    return dashboard.customer_revenue_table(_customers(spark, data_dir))


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment revenue and orders per customer state."""
    return dashboard.revenue_by_state(_customers(spark, data_dir))
