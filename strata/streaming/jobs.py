"""Streaming jobs: land feeds, clean order lines, keep daily sales current.

Arriving rows are files dropped into a folder per feed (Parquet by default),
read with the feed's declared schema.  Progress lives in a checkpoint folder,
so a stopped job restarts where it left off.

* Landing and line cleaning add each micro-batch to its table as one stored
  load, and the warehouse remembers the last batch of each stream: a replayed
  batch never doubles rows, and readers see whole batches only.  Batch loads may
  write the same tables.
* The daily sales job unions clean orders and clean payments into one stream
  and, per micro-batch, stores the new rows (replays overwrite the same
  batch folder), finds the purchase days the batch touches (new orders'
  days, and the days of earlier orders that new payments belong to), and
  recomputes only those days (from their orders and those orders' payments)
  into a table partitioned by day with dynamic partition overwrite.  No row is ever dropped as late: a payment that
  arrives before its order simply waits in the state tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans import views
from strata.plans.silver import clean_order_items, clean_orders, clean_payments
from strata.schemas import BRONZE_TABLES, FEEDS, SILVER_TABLES, TableSpec, struct
from strata.schemas import DATE_TYPE, LONG, MEAN_MONEY, SUM_MONEY
from strata.warehouse.catalog import Warehouse


def _arrivals(spark: SparkSession, feed: str, path: str, fmt: str, files_per_batch: int | None):
    reader = spark.readStream.schema(FEEDS[feed].schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(path)


def _start(wh: Warehouse, spec: TableSpec, df: DataFrame, name: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def add(batch: DataFrame, number: int) -> None:
        with wh.changes() as changes:
            changes.once(checkpoint, number)
            changes.write(spec, batch, overwrite=False)

    writer = df.writeStream.queryName(name).foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def land_feed_stream(
    wh: Warehouse,
    feed: str,
    arrivals: str,
    checkpoint: str,
    source_system: str,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each arriving feed row to its bronze table exactly once, with lineage.

    ``ingestion_timestamp`` is the micro-batch's time.  With ``available_now``
    the query processes what has arrived and stops; otherwise it polls.
    """
    spec = BRONZE_TABLES[feed]
    rows = _arrivals(wh.spark, feed, arrivals, fmt, files_per_batch)
    stamped = rows.withColumns(
        {"ingestion_timestamp": F.localtimestamp(), "source_system": F.lit(source_system)}
    )
    return _start(wh, spec, stamped, f"land_{feed}", checkpoint, available_now)


def clean_lines_stream(
    wh: Warehouse,
    arrivals: str,
    checkpoint: str,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean arriving order lines as the batch load does and append them to silver."""
    spec = SILVER_TABLES["order_items"]
    rows = _arrivals(wh.spark, "order_items", arrivals, fmt, files_per_batch)
    clean = clean_order_items(rows, cleaned_at=None)
    return _start(wh, spec, clean, "clean_lines", checkpoint, available_now)


SUMMARY_SCHEMA = struct(
    ("total_orders", LONG),
    ("total_revenue", SUM_MONEY),
    ("avg_order_value", MEAN_MONEY),
    ("order_date", DATE_TYPE),
)
_ORDER_STATE = "order_id string, order_purchase_timestamp timestamp_ntz, batch_id bigint"
_PAYMENT_STATE = "order_id string, payment_value decimal(10,2), batch_id bigint"


class DailySalesStream:
    """Daily sales figures kept current from order and payment streams.

    ``state`` is a folder for the stored clean rows and ``summary`` the
    day-partitioned result; both should sit in shared storage.
    """

    def __init__(self, spark: SparkSession, state: str, summary: str):
        self.spark = spark
        self.state = state.rstrip("/")
        self.summary = summary.rstrip("/")

    def start(
        self,
        orders: str,
        payments: str,
        checkpoint: str,
        fmt: str = "parquet",
        files_per_batch: int | None = None,
        available_now: bool = True,
    ) -> StreamingQuery:
        spark = self.spark
        self._ensure_state()
        o = clean_orders(_arrivals(spark, "orders", orders, fmt, files_per_batch), None).select(
            F.lit("o").alias("kind"),
            "order_id",
            "order_purchase_timestamp",
            F.lit(None).cast("decimal(10,2)").alias("payment_value"),
        )
        p = clean_payments(_arrivals(spark, "payments", payments, fmt, files_per_batch), None).select(
            F.lit("p").alias("kind"),
            "order_id",
            F.lit(None).cast("timestamp_ntz").alias("order_purchase_timestamp"),
            "payment_value",
        )
        writer = (
            o.unionByName(p)
            .writeStream.queryName("daily_sales")
            .foreachBatch(self._process)
            .option("checkpointLocation", checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def _ensure_state(self) -> None:
        for name, schema in (("orders", _ORDER_STATE), ("payments", _PAYMENT_STATE)):
            base = self.spark.createDataFrame([], schema).drop("batch_id")
            base.write.mode("overwrite").parquet(f"{self.state}/{name}/batch_id=-1")
        empty = self.spark.createDataFrame([], SUMMARY_SCHEMA)
        empty.write.mode("ignore").partitionBy("order_date").parquet(self.summary)

    def _read_state(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{self.state}/{name}").drop("batch_id")

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            new_orders = batch.filter(F.col("kind") == "o").select("order_id", "order_purchase_timestamp")
            new_payments = batch.filter(F.col("kind") == "p").select("order_id", "payment_value")
            new_orders.write.mode("overwrite").parquet(f"{self.state}/orders/batch_id={batch_id}")
            new_payments.write.mode("overwrite").parquet(f"{self.state}/payments/batch_id={batch_id}")
            orders = self._read_state(spark, "orders", _ORDER_STATE)
            payments = self._read_state(spark, "payments", _PAYMENT_STATE)
            day = F.to_date("order_purchase_timestamp").alias("order_date")
            touched = (
                new_orders.select(day)
                .unionByName(
                    orders.join(new_payments.select("order_id"), "order_id", "left_semi").select(day)
                )
                .distinct()
            )
            affected = orders.withColumn("order_date", F.to_date("order_purchase_timestamp")).join(
                touched.withColumnRenamed("order_date", "touched_date"),
                F.col("order_date").eqNullSafe(F.col("touched_date")),
                "left_semi",
            )
            # Only the payments of affected orders are aggregated; AQE broadcasts
            # the affected order ids when they are small enough.
            affected = affected.drop("order_date")
            their_payments = payments.join(
                affected.select("order_id").distinct(), "order_id", "left_semi"
            )
            figures = views.sales_summary(affected, their_payments)
            (
                figures.select(*[f.name for f in SUMMARY_SCHEMA.fields])
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("order_date")
                .parquet(self.summary)
            )
        finally:
            batch.unpersist()

    def result(self) -> DataFrame:
        """The current daily figures: order_date, total_orders, total_revenue, avg_order_value."""
        df = self.spark.read.schema(SUMMARY_SCHEMA).parquet(self.summary)
        return df.select("order_date", "total_orders", "total_revenue", "avg_order_value")
