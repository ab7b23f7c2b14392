"""Buying behaviour: products bought together, and buyers scored for campaigns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.decimals import money_sum
from strata.session import ensure_checkpoint_dir


def products_bought_together(order_items: DataFrame) -> DataFrame:
    """Every pair of products that some order holds, with its lift over chance.

    Pairs are counted before they meet the per-product counts, so a best-selling
    product enters those joins once per partner, not once per order.
    """
    baskets = order_items.filter("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("sold"))
    orders = baskets.agg(F.countDistinct("order_id")).scalar()
    left = baskets.withColumnRenamed("product_id", "product_a")
    right = baskets.withColumnRenamed("product_id", "product_b")
    pairs = (
        left.join(right, "order_id")
        .filter("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return (
        pairs.join(sold.toDF("product_a", "orders_a"), "product_a")
        .join(sold.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a", "product_b", "orders", "orders_a", "orders_b",
            (F.col("orders").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


def fifth(people: DataFrame, size: int, value: str, group: Column) -> Column:
    """Score 1 to 5 by the share of people with a strictly lower value.

    ``group`` is a coarser value in the same order, such as the day of a time.
    People are counted per value within each group and the groups are then added
    up, so no task ranks everyone.  Five values at most reach the driver: the
    lowest of each score.
    """
    counts = people.groupBy(group.alias("_group"), F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    groups = counts.groupBy("_group").agg(F.sum("_n").alias("_n"))

    def below(window):
        return F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    offsets = groups.select("_group", below(Window.orderBy("_group")).alias("_offset"))
    lower = F.col("_offset") + F.col("_within")
    starts = (
        counts.withColumn("_within", below(Window.partitionBy("_group").orderBy("_value")))
        .join(offsets, "_group")
        .groupBy((F.lit(1) + F.floor(lower * 5 / F.lit(max(size, 1)))).cast("int").alias("score"))
        .agg(F.min("_value").cast("string").alias("start"))
        .collect()
    )
    kind = people.schema[value].dataType
    reached = [F.when(F.col(value) >= F.lit(s.start).cast(kind), F.lit(s.score)) for s in starts]
    return F.greatest(F.lit(1), F.lit(1), *reached)


def customer_value_segments(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per person: last purchase, orders and amount spent, each scored from 1 to 5 (best)."""
    paid = payments.groupBy("order_id").agg(F.sum(F.coalesce("payment_value", F.lit(0))).alias("spent"))
    bought = (
        orders.filter("order_purchase_timestamp IS NOT NULL")
        .join(paid, "order_id")
        .groupBy("customer_id", "order_id")
        .agg(F.max("order_purchase_timestamp").alias("bought"), F.sum("spent").alias("spent"))
    )
    accounts = customers.filter("customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id")
    ensure_checkpoint_dir(customers.sparkSession)
    people = (
        bought.join(accounts, "customer_id")
        .groupBy("customer_unique_id")
        .agg(
            F.max("bought").alias("last_purchase"),
            F.countDistinct("order_id").alias("orders"),
            money_sum("spent").alias("spent"),
        )
        .checkpoint()
    )
    size = people.count()
    return people.select(
        "*",
        fifth(people, size, "last_purchase", F.to_date("last_purchase")).alias("recency_score"),
        fifth(people, size, "orders", F.col("orders")).alias("frequency_score"),
        fifth(people, size, "spent", F.floor("spent")).alias("value_score"),
    )
