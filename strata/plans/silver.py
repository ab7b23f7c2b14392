"""Silver transforms: bronze (or raw feed) rows to clean, typed rows.

Each function is a pure ``DataFrame -> DataFrame`` map over a bronze-shaped
frame; lineage columns, if present, are ignored.  Rows whose leading key is
NULL are dropped; customers and products keep one copy of equal cleaned rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.parsing import parse_money, parse_time
from strata.functions.text import clean_city
from strata.operators.compact import distinct_rows
from strata.operators.keys import drop_null_keys
from strata.operators.lineage import stamp_cleaned_at
from strata.schemas import SILVER_TABLES

ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
UNKNOWN_CATEGORY = "Unknown"


def _finish(df: DataFrame, table: str, cleaned_at: dt.datetime | None) -> DataFrame:
    spec = SILVER_TABLES[table]
    return stamp_cleaned_at(df, cleaned_at).select(*spec.columns)


def clean_customers(bronze: DataFrame, cleaned_at: dt.datetime | None = None) -> DataFrame:
    """Trim and upper-case the city, upper-case the state, collapse equal rows."""
    df = drop_null_keys(bronze, "customer_id").select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        clean_city("customer_city").alias("customer_city"),
        F.upper("customer_state").alias("customer_state"),
    )
    return distinct_rows(_finish(df, "customers", cleaned_at))


def clean_orders(bronze: DataFrame, cleaned_at: dt.datetime | None = None) -> DataFrame:
    """Parse the five order times; a bad time becomes NULL and the row stays."""
    df = drop_null_keys(bronze, "order_id").select(
        "order_id",
        "customer_id",
        "order_status",
        *[parse_time(c).alias(c) for c in ORDER_TIMES],
    )
    return _finish(df, "orders", cleaned_at)


def clean_order_items(bronze: DataFrame, cleaned_at: dt.datetime | None = None) -> DataFrame:
    """Parse the shipping deadline, price and freight; repeated lines stay."""
    df = drop_null_keys(bronze, "order_id").select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        parse_time("shipping_limit_date").alias("shipping_limit_date"),
        parse_money("price").alias("price"),
        parse_money("freight_value").alias("freight_value"),
    )
    return _finish(df, "order_items", cleaned_at)


def clean_products(bronze: DataFrame, cleaned_at: dt.datetime | None = None) -> DataFrame:
    """Default a missing category, drop two columns, collapse equal rows."""
    df = drop_null_keys(bronze, "product_id").select(
        "product_id",
        F.coalesce(F.col("product_category_name"), F.lit(UNKNOWN_CATEGORY)).alias(
            "product_category_name"
        ),
        "product_name_lenght",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )
    return distinct_rows(_finish(df, "products", cleaned_at))


def clean_payments(bronze: DataFrame, cleaned_at: dt.datetime | None = None) -> DataFrame:
    """Parse the payment amount; repeated payments stay."""
    df = drop_null_keys(bronze, "order_id").select(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        parse_money("payment_value").alias("payment_value"),
    )
    return _finish(df, "payments", cleaned_at)


CLEANERS = {
    "customers": clean_customers,
    "orders": clean_orders,
    "order_items": clean_order_items,
    "products": clean_products,
    "payments": clean_payments,
}


class CleanTables:
    """Lazily cleaned frames of all five feeds (nothing is written).

    Reports read these when they run straight off a data folder; the same
    transforms feed the silver tables when the warehouse is loaded.
    """

    def __init__(self, feeds: dict[str, DataFrame], cleaned_at: dt.datetime | None = None):
        self.feeds = feeds
        self.cleaned_at = cleaned_at
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = CLEANERS[name](self.feeds[name], self.cleaned_at)
        return self._cache[name]

    @property
    def customers(self) -> DataFrame:
        return self._get("customers")

    @property
    def orders(self) -> DataFrame:
        return self._get("orders")

    @property
    def order_items(self) -> DataFrame:
        return self._get("order_items")

    @property
    def products(self) -> DataFrame:
        return self._get("products")

    @property
    def payments(self) -> DataFrame:
        return self._get("payments")
