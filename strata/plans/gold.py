"""Gold transforms: the star-schema rows before surrogate keys are assigned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.compact import compact_join
from strata.schemas import LINE_TOTAL

# Column order used to number each gold table.  Natural keys are unique in
# the dimensions and the order fact; sales rows that tie on all four columns
# are identical, so the numbering never depends on the input layout.
KEY_ORDER = {
    "dim_customers": ("customer_id",),
    "dim_products": ("product_id",),
    "fact_sales": ("order_id", "product_key", "price", "freight_value"),
    "fact_orders": ("order_id",),
}


def customer_members(customers_clean: DataFrame) -> DataFrame:
    return customers_clean.select("customer_id", "customer_city", "customer_state")


def product_members(products_clean: DataFrame) -> DataFrame:
    return products_clean.select("product_id", "product_category_name", "product_weight_g")


def sales_lines(order_items_clean: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Clean lines with a known product, keyed by the product's surrogate key.

    AQE splits the partition of a product that carries an outsized share of
    the lines; callers mark a side that is small enough to be broadcast.
    """
    dim = dim_products.select("product_id", "product_key")
    return compact_join(order_items_clean, dim, "product_id").select(
        "order_id",
        "product_key",
        "price",
        "freight_value",
        (F.col("price") + F.col("freight_value")).cast(LINE_TOTAL).alias("total_amount"),
    )


def order_rows(orders_clean: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Clean orders with a known buyer, keyed by the buyer's surrogate key."""
    dim = dim_customers.select("customer_id", "customer_key")
    return compact_join(orders_clean, dim, "customer_id").select(
        "order_id",
        "customer_key",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
    )
