"""Approximate dashboard figures straight from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import approx
from strata.queries.common import clean_tables


def approx_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct paid orders per purchase day."""
    t = clean_tables(spark, data_dir)
    return approx.approx_daily_orders(t.orders, t.payments)


def approx_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buying persons per customer state."""
    t = clean_tables(spark, data_dir)
    return approx.approx_customers_by_state(t.customers, t.orders)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase month: paid orders, approximate median and 90th percentile."""
    t = clean_tables(spark, data_dir)
    return approx.approx_order_value_quantiles(t.orders, t.payments)
