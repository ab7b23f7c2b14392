"""Approximate dashboard figures: sketches instead of exact distinct counts and ranks.

HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna quantiles
(``percentile_approx``) merge partial sketches map-side, so the shuffle
carries one small sketch per group and task however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans.reports import purchase_month

# Relative standard deviation of the distinct-count sketch: about 1%, well
# inside a 5% error budget.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error about 1/QUANTILE_ACCURACY of
# the group size.
QUANTILE_ACCURACY = 10_000


def approx_daily_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Approximate distinct paid orders per purchase day (NULL day included).

    A semi join keeps orders that have a payment row without multiplying them
    by their payments.
    """
    paid = orders.join(payments.select("order_id"), "order_id", "left_semi")
    return paid.groupBy(F.to_date("order_purchase_timestamp").alias("order_date")).agg(
        F.approx_count_distinct("order_id", DISTINCT_RSD).alias("approx_orders")
    )


def approx_customers_by_state(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Approximate distinct buying persons per customer state."""
    buyers = customers.join(orders.select("customer_id").distinct(), "customer_id", "left_semi")
    return buyers.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).alias("approx_buyers")
    )


def approx_order_value_quantiles(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per purchase month: paid orders and approximate median and 90th percentile paid."""
    paid = (
        payments.filter(F.col("payment_value").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("payment_value").alias("paid"))
    )
    months = orders.select("order_id", purchase_month().alias("order_month")).distinct()
    per_order = months.join(paid, "order_id")
    return per_order.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("paid", 0.5, QUANTILE_ACCURACY).cast("decimal(38,2)").alias("p50"),
        F.percentile_approx("paid", 0.9, QUANTILE_ACCURACY).cast("decimal(38,2)").alias("p90"),
    )
