"""The three analytical views, registered over freshly loaded clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans.views import VIEWS
from strata.plans.silver import CLEANERS
from strata.queries.common import RUN_TIME
from strata.schemas import SILVER_TABLES
from strata.sources.feeds import read_feeds
from strata.warehouse.catalog import Warehouse


def _registered_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Write the clean tables a view reads and return the catalog view, which also shows later loads.

    A repeated key, which a silver load refuses, is summarized like any other row.
    """
    wh = Warehouse.fresh(spark, name)
    feeds = read_feeds(spark, data_dir)
    for table in VIEWS[name][1]:
        wh.write(SILVER_TABLES[table], CLEANERS[table](feeds[table], RUN_TIME), overwrite=True)
    return wh.view(name)


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase date: distinct paid orders, payment revenue, mean payment."""
    return _registered_view(spark, data_dir, "sales_summary")


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product category: order-line rows and summed price (freight excluded)."""
    return _registered_view(spark, data_dir, "product_performance")


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean customer: distinct paid orders and summed payments."""
    return _registered_view(spark, data_dir, "customer_revenue")
