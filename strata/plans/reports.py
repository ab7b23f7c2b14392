"""Sales, customer, seller and delivery reports over the clean tables.

All functions take clean (silver-shaped) DataFrames and return lazy results.
Where a report joins order lines or payments to orders, or orders to
customers, it first reduces the many side to one row per join key and output
group (summing with multiplicity), so a hot key such as one reseller account
or one best-selling product reaches the join as a handful of pre-aggregated
rows.  Distinct counts are taken at order granularity, so repeated rows and
repeated keys give the same answers as the plain join-then-group SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.decimals import money_sum, truncated_ratio


def purchase_month(ts: str = "order_purchase_timestamp") -> Column:
    """First day of the purchase month (NULL for an unknown time)."""
    return F.trunc(F.to_date(F.col(ts)), "month")


def payments_per_order(payments: DataFrame) -> DataFrame:
    """order_id, revenue (sum of non-NULL values) and valued (their count)."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("revenue"), F.count("payment_value").alias("valued")
    )


def monthly_sales_summary(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per purchase month: distinct paid orders, payment revenue, mean payment."""
    per_order = (
        orders.select("order_id", purchase_month().alias("order_month"))
        .join(payments_per_order(payments), "order_id")
        .groupBy("order_month", "order_id")
        .agg(F.sum("revenue").alias("revenue"), F.sum("valued").alias("valued"))
    )
    return per_order.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("revenue").alias("total_revenue"),
        truncated_ratio("sum(revenue)", "sum(valued)").alias("avg_payment"),
    )


def daily_orders_by_status(orders: DataFrame) -> DataFrame:
    """Orders per purchase day and status as stored (NULL day and status are groups)."""
    return orders.groupBy(
        F.to_date("order_purchase_timestamp").alias("order_date"), "order_status"
    ).agg(F.count(F.lit(1)).alias("orders"))


def revenue_by_state_month(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment revenue and paid orders per customer state and purchase month."""
    per_order = (
        orders.select("order_id", "customer_id", purchase_month().alias("order_month"))
        .join(payments_per_order(payments).select("order_id", "revenue"), "order_id")
        .groupBy("customer_id", "order_month", "order_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    states = customers.select("customer_id", "customer_state")
    return (
        per_order.join(states, "customer_id")
        .groupBy("customer_state", "order_month", "order_id")
        .agg(F.sum("revenue").alias("revenue"))
        .groupBy("customer_state", "order_month")
        .agg(F.count(F.lit(1)).alias("orders"), money_sum("revenue").alias("revenue"))
    )


def category_monthly_revenue(
    order_items: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Line revenue and freight per product category and purchase month."""
    per_line_group = order_items.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
    )
    months = orders.select("order_id", purchase_month().alias("order_month"))
    categories = products.select("product_id", "product_category_name")
    per_order = (
        per_line_group.join(months, "order_id")
        .join(categories, "product_id")
        .groupBy("product_category_name", "order_month", "order_id")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("revenue").alias("revenue"),
            F.sum("freight").alias("freight"),
        )
    )
    return per_order.groupBy("product_category_name", "order_month").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        money_sum("revenue").alias("revenue"),
        money_sum("freight").alias("freight"),
    )


def seller_performance(order_items: DataFrame) -> DataFrame:
    """Per seller: lines, distinct orders and products, revenue and freight."""
    return order_items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("product_id").alias("products"),
        money_sum("price").alias("revenue"),
        money_sum("freight_value").alias("freight"),
    )


def repeat_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per person behind accounts: accounts, orders, first and last purchase."""
    per_order = orders.groupBy("customer_id", "order_id").agg(
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )
    people = customers.select("customer_id", "customer_unique_id").distinct()
    return (
        per_order.join(people, "customer_id")
        .groupBy("customer_unique_id")
        .agg(
            F.countDistinct("customer_id").alias("accounts"),
            F.countDistinct("order_id").alias("orders"),
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
        )
    )


def payment_type_mix(payments: DataFrame) -> DataFrame:
    """Per payment type: rows, distinct orders, amount and mean instalments."""
    return payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.countDistinct("order_id").alias("orders"),
        money_sum("payment_value").alias("amount"),
        F.avg(F.col("payment_installments").cast("double")).alias("avg_installments"),
    )


def delivery_performance_by_state(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per state: delivered orders, late ones, late share and mean days to deliver."""
    delivered = orders.filter(
        (F.col("order_status") == "delivered")
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    ).select(
        "customer_id",
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
        .cast("int")
        .alias("is_late"),
        (
            F.timestamp_diff(
                "MICROSECOND", F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
            )
            / F.lit(86_400_000_000.0)
        ).alias("days"),
    )
    per_customer = delivered.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.sum("is_late").alias("late"),
        F.sum("days").alias("days"),
    )
    per_state = (
        per_customer.join(customers.select("customer_id", "customer_state"), "customer_id")
        .groupBy("customer_state")
        .agg(
            F.sum("delivered").cast("bigint").alias("delivered"),
            F.sum("late").cast("bigint").alias("late"),
            F.sum("days").alias("days"),
        )
    )
    return per_state.select(
        "customer_state",
        "delivered",
        "late",
        (F.col("late") / F.col("delivered")).cast("double").alias("late_share"),
        (F.col("days") / F.col("delivered")).cast("double").alias("avg_days"),
    )


def order_payment_reconciliation(order_items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order with lines and payments: what the lines charge, what was paid."""
    charged = order_items.groupBy("order_id").agg(
        F.sum(
            F.when(
                F.col("price").isNotNull() & F.col("freight_value").isNotNull(),
                F.col("price") + F.col("freight_value"),
            )
        ).alias("items_total")
    )
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid_total"))
    both = charged.join(paid, "order_id")
    return both.select(
        "order_id",
        F.col("items_total").cast("decimal(38,2)").alias("items_total"),
        F.col("paid_total").cast("decimal(38,2)").alias("paid_total"),
        (F.col("paid_total") - F.col("items_total")).cast("decimal(38,2)").alias("difference"),
    )


def freight_share_by_category(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: price and freight totals and freight's share of the two."""
    priced = order_items.filter(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
    per_product = priced.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").alias("price_total"),
        F.sum("freight_value").alias("freight_total"),
    )
    per_category = (
        per_product.join(products.select("product_id", "product_category_name"), "product_id")
        .groupBy("product_category_name")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            money_sum("price_total").alias("price_total"),
            money_sum("freight_total").alias("freight_total"),
        )
    )
    whole = F.col("price_total").cast("double") + F.col("freight_total").cast("double")
    return per_category.withColumn(
        "freight_share",
        F.when(whole != 0, F.col("freight_total").cast("double") / whole),
    )


def basket_size_distribution(order_items: DataFrame) -> DataFrame:
    """How many orders have each number of clean lines."""
    sizes = order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines_in_order"))
    return sizes.groupBy("lines_in_order").agg(F.count(F.lit(1)).alias("orders"))


def customer_cohorts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Persons by month of first purchase, active in each later month.

    Orders are first reduced to distinct (account, month) pairs, so an account
    with a very large number of orders enters the join as at most one row per
    month.
    """
    account_months = (
        orders.filter(F.col("order_purchase_timestamp").isNotNull())
        .select("customer_id", purchase_month().alias("month"))
        .distinct()
    )
    people = (
        customers.filter(F.col("customer_unique_id").isNotNull())
        .select("customer_id", "customer_unique_id")
        .distinct()
    )
    person_months = (
        account_months.join(people, "customer_id").select("customer_unique_id", "month").distinct()
    )
    cohorts = person_months.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    since = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    return (
        person_months.join(cohorts, "customer_unique_id")
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active"))
    )


def seller_delivery_performance(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: lines handed to the carrier, how many after the seller's deadline.

    Lines pair with their order on order_id; a line counts when both its
    deadline and the order's carrier hand-over time are known.  Lines are
    reduced per (seller, order, deadline) before meeting the orders, so a
    seller with a very large share of lines enters the join pre-aggregated.
    """
    per_order = order_items.filter(F.col("shipping_limit_date").isNotNull()).groupBy(
        "seller_id", "order_id", "shipping_limit_date"
    ).agg(F.count(F.lit(1)).alias("lines"))
    handed = orders.filter(F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_id", "order_delivered_carrier_date"
    )
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    per_seller = (
        per_order.join(handed, "order_id")
        .groupBy("seller_id")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum(F.when(late, F.col("lines")).otherwise(0)).cast("bigint").alias("late_lines"),
        )
    )
    return per_seller.withColumn(
        "late_share", (F.col("late_lines") / F.col("lines")).cast("double")
    )


def payment_split_orders(payments: DataFrame) -> DataFrame:
    """How many orders were paid in one, two, three or more payment rows, and their revenue."""
    per_order = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_rows"), F.sum("payment_value").alias("revenue")
    )
    return per_order.groupBy("payment_rows").agg(
        F.count(F.lit(1)).alias("orders"), money_sum("revenue").alias("revenue")
    )
