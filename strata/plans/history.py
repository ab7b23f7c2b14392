"""Every version of a customer's place, with the dates between which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.plans.silver import clean_customers

VERSIONED = ("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")


def cleaned_deliveries(deliveries: DataFrame) -> DataFrame:
    """Cleaned, differing customer rows per ``delivered_on``, with ``versions``: how many their id has that day."""
    days = Window.partitionBy("customer_id", "delivered_on")
    # Cleaning collapses equal rows of one day only, as the day is part of the id it sees.
    keyed = deliveries.filter("customer_id IS NOT NULL").withColumn("customer_id", F.to_json(F.struct("customer_id", "delivered_on")))
    parts = F.from_json("customer_id", "customer_id string, delivered_on date")
    clean = clean_customers(keyed).select(parts.alias("of"), *VERSIONED).select("of.*", *VERSIONED)
    return clean.withColumn("versions", F.count(F.lit(1)).over(days))


def conflicting_rows(cleaned: DataFrame) -> DataFrame:
    """Rows of ids that one delivery holds with different values; none of them says where the customer lives."""
    return cleaned.filter("versions > 1").drop("versions")


def customer_versions(cleaned: DataFrame) -> DataFrame:
    """One row per version: the cleaned columns, ``valid_from`` and ``valid_to`` (NULL for the newest).

    A version starts with a customer's first row and with each row that differs from
    the one before; moving back to an old place starts one too.
    """
    history = Window.partitionBy("customer_id").orderBy("delivered_on")
    place = F.struct(*VERSIONED)
    single = cleaned.filter("versions = 1").withColumn("before", F.lag(place).over(history))
    started = single.filter(F.col("before").isNull() | ~place.eqNullSafe(F.col("before")))
    return started.select(
        "customer_id",
        *VERSIONED,
        F.col("delivered_on").alias("valid_from"),
        F.lead("delivered_on").over(history).alias("valid_to"),
    )
