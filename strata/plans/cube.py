"""Sales by month, customer state and product category, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.decimals import money_sum

CELL = ("order_month", "customer_state", "product_category_name")


def _with_and_without(df: DataFrame, flag: str, column: str) -> DataFrame:
    """Every row twice: split by ``column``, and with the column left out (NULL)."""
    both = df.withColumn(flag, F.explode(F.array(F.lit(True), F.lit(False))))
    return both.withColumn(column, F.when(F.col(flag), F.col(column)))


def sales_cube(sales: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines, orders, customers and revenue at all eight levels, from the star schema.

    Nothing is counted distinct over the whole cube.  Lines are summed to one
    row per order and category, these to one row per customer, these to the
    cube's cells, and each step adds the subtotals of one column.  So an order
    or a customer is a single row by the time it is counted, and each shuffle
    moves fewer rows than the one before, however popular a category is.
    """
    per_product = sales.groupBy("order_id", "product_key").agg(F.count(F.lit(1)).alias("lines"), F.sum("total_amount").alias("revenue"))
    bought = (
        per_product.join(products.select("product_key", "product_category_name"), "product_key")
        .join(orders.select("order_id", "customer_key", F.trunc("order_purchase_timestamp", "month").alias("order_month")), "order_id")
        .join(customers.select("customer_key", "customer_state"), "customer_key")
    )
    sums = (F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    per_order = (
        _with_and_without(bought, "by_category", "product_category_name")
        .groupBy("by_category", *CELL, "customer_key", "order_id")
        .agg(*sums)
    )
    per_customer = (
        _with_and_without(per_order, "by_month", "order_month")
        .groupBy("by_month", "by_category", *CELL, "customer_key")
        .agg(*sums, F.count(F.lit(1)).alias("orders"))
    )
    return (
        _with_and_without(per_customer, "by_state", "customer_state")
        .groupBy("by_month", "by_state", "by_category", *CELL)
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("orders").alias("orders"),
            F.count(F.lit(1)).alias("customers"),
            money_sum("revenue").alias("revenue"),
        )
    )
