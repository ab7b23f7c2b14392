"""Which rows of each delivery came after the orders that need them.

An incremental load appends the rows whose load key no earlier load held, so
what each load appended follows from the deliveries alone and nothing has to
be loaded to find out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.schemas import BRONZE_TABLES

DEPENDENT_FEEDS = ("customers", "products", "payments")


def appended_rows(first: DataFrame, later: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows each load appends, with its date as ``loaded_on`` (NULL for the first load).

    Rows with a NULL key part are appended by every load that brings them.
    """
    rows = first.withColumn("loaded_on", F.lit(None).cast("date")).unionByName(
        later.withColumnRenamed("delivered_on", "loaded_on"), allowMissingColumns=True
    )
    incomplete = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    complete = rows.filter(~incomplete)
    start = F.coalesce("loaded_on", F.lit("0001-01-01").cast("date"))
    earliest = F.min(start).over(Window.partitionBy(*keys))
    new = complete.withColumn("_start", start).withColumn("_earliest", earliest).filter("_start = _earliest")
    return new.drop("_start", "_earliest").unionByName(rows.filter(incomplete))


def late_rows_by_load(first: dict[str, DataFrame], later: dict[str, DataFrame]) -> DataFrame:
    """Per delivery and feed: rows appended, rows that were late, and the earlier orders they complete.

    A customer, product or payment row is late when an order from an earlier
    load needs it.  Every delivery date has a row for each feed, with zeros
    where nothing came.
    """
    loads = {n: appended_rows(first[n], later[n], BRONZE_TABLES[n].load_key) for n in first}
    start = F.coalesce("loaded_on", F.lit("0001-01-01").cast("date"))
    orders = loads["orders"].filter("order_id IS NOT NULL").select("order_id", "customer_id", start.alias("ordered"))
    known = orders.select("order_id", "ordered").distinct()
    lines = loads["order_items"].select("order_id", F.col("product_id").alias("needed"), start.alias("since"))
    needs = {
        "customers": orders.select("order_id", "ordered", F.col("customer_id").alias("needed"), F.col("ordered").alias("since")).distinct(),
        "products": lines.groupBy("order_id", "needed").agg(F.min("since").alias("since")).join(known, "order_id"),
        "payments": known.select("order_id", "ordered", F.col("order_id").alias("needed"), F.col("ordered").alias("since")),
    }
    ids = {"customers": "customer_id", "products": "product_id", "payments": "order_id"}
    figures = []
    for feed in DEPENDENT_FEEDS:
        arrived = loads[feed].filter("loaded_on IS NOT NULL").groupBy("loaded_on", F.col(ids[feed]).alias("needed")).agg(
            F.count(F.lit(1)).alias("copies")
        )
        completed = arrived.join(needs[feed], "needed").filter("ordered < loaded_on AND since <= loaded_on")
        late_ids = completed.groupBy("loaded_on", "needed").agg(F.max("copies").alias("copies"))
        parts = [
            arrived.groupBy("loaded_on").agg(F.sum("copies").alias("rows_appended")),
            late_ids.groupBy("loaded_on").agg(F.sum("copies").alias("late_rows")),
            completed.groupBy("loaded_on").agg(F.countDistinct("order_id").alias("late_orders")),
        ]
        figures.append(reduce(lambda a, b: a.join(b, "loaded_on", "left"), parts).withColumn("feed", F.lit(feed)))
    dates = reduce(DataFrame.unionByName, [d.select("delivered_on") for d in later.values()]).distinct()
    spine = dates.select(
        F.col("delivered_on").alias("loaded_on"), F.explode(F.array(*map(F.lit, DEPENDENT_FEEDS))).alias("feed")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_appended", "late_rows", "late_orders")]
    return spine.join(reduce(DataFrame.unionByName, figures), ["loaded_on", "feed"], "left").select(
        F.col("loaded_on").alias("delivered_on"), "feed", *counts
    )
