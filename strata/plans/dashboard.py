"""Dashboard figures and charts computed from the three views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.decimals import money_sum, truncated_ratio


def kpi_total_revenue(sales_summary: DataFrame) -> DataFrame:
    """Total payment revenue; NULL when no day has revenue."""
    return sales_summary.agg(money_sum("total_revenue").alias("total_revenue"))


def kpi_total_orders(sales_summary: DataFrame) -> DataFrame:
    """Orders with at least one payment row (each order has one purchase date)."""
    return sales_summary.agg(
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("total_orders")
    )


def kpi_avg_order_value(sales_summary: DataFrame) -> DataFrame:
    """Revenue per paid order, truncated to six places; NULL without orders or revenue."""
    return sales_summary.agg(
        truncated_ratio("sum(total_revenue)", "sum(total_orders)").alias("avg_order_value")
    )


def revenue_trend(sales_summary: DataFrame) -> DataFrame:
    """Revenue per known purchase day, in date order."""
    return (
        sales_summary.filter(F.col("order_date").isNotNull())
        .select("order_date", "total_revenue")
        .orderBy("order_date")
    )


def revenue_by_category(product_performance: DataFrame) -> DataFrame:
    """Line revenue per category, largest first (NULL revenue last, ties by name)."""
    return product_performance.select("product_category_name", "total_revenue").orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("product_category_name").asc()
    )


def orders_by_category(product_performance: DataFrame) -> DataFrame:
    """Order-line rows per category, largest first (ties by name)."""
    return product_performance.select("product_category_name", "total_orders").orderBy(
        F.col("total_orders").desc(), F.col("product_category_name").asc()
    )


def customer_revenue_table(customer_revenue: DataFrame) -> DataFrame:
    """Every customer's orders and revenue, highest revenue first (ties by id)."""
    return customer_revenue.orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("customer_id").asc()
    )


def revenue_by_state(customer_revenue: DataFrame) -> DataFrame:
    """Payment revenue and orders per customer state as cleaned."""
    return customer_revenue.groupBy("customer_state").agg(
        money_sum("total_revenue").alias("total_revenue"),
        F.sum("total_orders").cast("bigint").alias("total_orders"),
    )
