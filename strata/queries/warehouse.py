"""Warehouse jobs over a data folder: table loads, layer entry points, control tables.

Each job loads a new warehouse under the session's shared folder (see
``strata.session.shared_root``) with a fixed run time and source name, then
reads the written tables back.  A per-table job loads that table and what it is
made from, nothing else.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import cube
from strata.queries.common import RUN_TIME, SOURCE_NAME
from strata.queries.duckdb_sql import with_clean
from strata.schemas import BRONZE_TABLES, FEED_ORDER, GOLD_TABLES, RUN_LOG, SILVER_TABLES, WATERMARK
from strata.session import scratch_location
from strata.sources.feeds import read_feeds, read_run_log, read_watermark
from strata.warehouse import control
from strata.warehouse.catalog import Warehouse
from strata.warehouse.control import FixedClock
from strata.warehouse.export import dashboard_tables, export_tables
from strata.warehouse.loads import load_bronze, load_gold, load_silver, load_table_from_feeds, run_pipeline
from strata.warehouse.reports import layer_log_rows, loads_frame


def snapshot_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """A new warehouse after one snapshot run over the folder's feeds."""
    wh = Warehouse.fresh(spark, "snapshot")
    run_pipeline(wh, read_feeds(spark, data_dir), "snapshot", FixedClock(RUN_TIME), SOURCE_NAME)
    return wh


def export_dashboard_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per table after the star schema and the views are written out as text files."""
    folder = scratch_location(spark, "dashboard-files")
    rows = export_tables(spark, dashboard_tables(snapshot_warehouse(spark, data_dir)), folder)
    return spark.createDataFrame(list(rows.items()), "table_name string, rows bigint")


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by month, state and category with all subtotals, over a freshly loaded star schema."""
    wh = snapshot_warehouse(spark, data_dir)
    return cube.sales_cube(*[wh.table(GOLD_TABLES[t]) for t in ("fact_sales", "fact_orders", "dim_products", "dim_customers")])


def seeded_warehouse(spark: SparkSession, data_dir: str, label: str) -> Warehouse:
    """A new warehouse whose control tables start as the folder's snapshots."""
    wh = Warehouse.fresh(spark, label)
    control.seed_control_tables(wh, read_watermark(spark, data_dir), read_run_log(spark, data_dir))
    return wh


def _table(spec):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        wh = Warehouse.fresh(spark, spec.name)
        return load_table_from_feeds(wh, spec, read_feeds(spark, data_dir), FixedClock(RUN_TIME), SOURCE_NAME)

    job.__name__ = spec.name
    job.__doc__ = f"Contents of {spec.qualified} after a snapshot load of the feeds it is made from."
    return job


bronze_customers = _table(BRONZE_TABLES["customers"])
bronze_orders = _table(BRONZE_TABLES["orders"])
bronze_order_items = _table(BRONZE_TABLES["order_items"])
bronze_products = _table(BRONZE_TABLES["products"])
bronze_payments = _table(BRONZE_TABLES["payments"])
silver_customers = _table(SILVER_TABLES["customers"])
silver_orders = _table(SILVER_TABLES["orders"])
silver_order_items = _table(SILVER_TABLES["order_items"])
silver_products = _table(SILVER_TABLES["products"])
silver_payments = _table(SILVER_TABLES["payments"])
dim_customers = _table(GOLD_TABLES["dim_customers"])
dim_products = _table(GOLD_TABLES["dim_products"])
fact_sales = _table(GOLD_TABLES["fact_sales"])
fact_orders = _table(GOLD_TABLES["fact_orders"])


def load_bronze_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze entry point in snapshot mode: rows inserted per bronze table."""
    wh = seeded_warehouse(spark, data_dir, "bronze")
    layer = load_bronze(wh, read_feeds(spark, data_dir), "snapshot", FixedClock(RUN_TIME), SOURCE_NAME)
    return loads_frame(spark, layer.loads)


def load_silver_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver entry point in snapshot mode over a freshly landed bronze layer."""
    wh = seeded_warehouse(spark, data_dir, "silver")
    clock = FixedClock(RUN_TIME)
    load_bronze(wh, read_feeds(spark, data_dir), "snapshot", clock, SOURCE_NAME)
    return loads_frame(spark, load_silver(wh, "snapshot", clock).loads)


def load_gold_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold entry point in snapshot mode over freshly loaded bronze and silver."""
    wh = seeded_warehouse(spark, data_dir, "gold")
    clock = FixedClock(RUN_TIME)
    load_bronze(wh, read_feeds(spark, data_dir), "snapshot", clock, SOURCE_NAME)
    load_silver(wh, "snapshot", clock)
    return loads_frame(spark, load_gold(wh, "snapshot", clock).loads)


def run_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of all 14 tables; returns the three run-log rows it appended."""
    wh = seeded_warehouse(spark, data_dir, "run")
    run = run_pipeline(wh, read_feeds(spark, data_dir), "snapshot", FixedClock(RUN_TIME), SOURCE_NAME)
    return layer_log_rows(wh, run.layers)


def watermark_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 'bronze' row of the watermark table (exact name match)."""
    return control.select_watermark(read_watermark(spark, data_dir), "bronze")


def watermark_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ('bronze', 2024-01-02 00:00:00, 'incremental'); returns the whole table."""
    wh = seeded_warehouse(spark, data_dir, "watermark")
    control.watermark_update(wh, "bronze", dt.datetime(2024, 1, 2), "incremental")
    return wh.table(WATERMARK)


def reset_control_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty both control tables; returns their row counts afterwards."""
    wh = seeded_warehouse(spark, data_dir, "reset")
    counts = control.reset_control_tables(wh)
    return spark.createDataFrame(list(counts.items()), "table_name string, rows_after bigint")


# DuckDB statements of what the snapshot tables hold.  Surrogate keys follow
# the numbering order the loads use: the first four hex digits of the MD5 of
# the natural key, then the natural key.
_T = "TIMESTAMP '2024-01-01 00:00:00'"


def _bronze_sql(feed: str) -> str:
    return f"SELECT *, {_T} AS ingestion_timestamp, 'csv_feed' AS source_system FROM src_{feed}"


BRONZE_CUSTOMERS_DUCKDB_SQL = _bronze_sql("customers")
BRONZE_ORDERS_DUCKDB_SQL = _bronze_sql("orders")
BRONZE_ORDER_ITEMS_DUCKDB_SQL = _bronze_sql("order_items")
BRONZE_PRODUCTS_DUCKDB_SQL = _bronze_sql("products")
BRONZE_PAYMENTS_DUCKDB_SQL = _bronze_sql("payments")


def _silver_sql(table: str) -> str:
    return with_clean(table) + f"SELECT *, {_T} AS cleaned_at FROM {table}"


SILVER_CUSTOMERS_DUCKDB_SQL = _silver_sql("customers_clean")
SILVER_ORDERS_DUCKDB_SQL = _silver_sql("orders_clean")
SILVER_ORDER_ITEMS_DUCKDB_SQL = _silver_sql("order_items_clean")
SILVER_PRODUCTS_DUCKDB_SQL = _silver_sql("products_clean")
SILVER_PAYMENTS_DUCKDB_SQL = _silver_sql("payments_clean")

DIM_CUSTOMERS_DUCKDB_SQL = with_clean("customers_clean") + """
SELECT ROW_NUMBER() OVER (ORDER BY substr(md5(customer_id), 1, 4), customer_id) AS customer_key,
       customer_id, customer_city, customer_state
FROM customers_clean
"""
DIM_PRODUCTS_DUCKDB_SQL = with_clean("products_clean") + """
SELECT ROW_NUMBER() OVER (ORDER BY substr(md5(product_id), 1, 4), product_id) AS product_key,
       product_id, product_category_name, product_weight_g
FROM products_clean
"""


def _counts(rows: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM {source}) AS rows_inserted"
        for name, source in rows
    )


LOAD_BRONZE_SNAPSHOT_DUCKDB_SQL = _counts(
    [(f"bronze.{BRONZE_TABLES[f].name}", f"src_{f}") for f in FEED_ORDER]
)
LOAD_SILVER_SNAPSHOT_DUCKDB_SQL = with_clean(*[SILVER_TABLES[f].name for f in FEED_ORDER]) + _counts(
    [(f"silver.{SILVER_TABLES[f].name}", SILVER_TABLES[f].name) for f in FEED_ORDER]
)

WATERMARK_READ_DUCKDB_SQL = """
SELECT table_name, last_load_date, load_type FROM load_watermark WHERE table_name = 'bronze'
"""

WATERMARK_UPDATE_DUCKDB_SQL = """
SELECT table_name, last_load_date, load_type FROM load_watermark
WHERE table_name IS NULL OR table_name <> 'bronze'
UNION ALL
SELECT 'bronze', TIMESTAMP '2024-01-02 00:00:00', 'incremental'
"""

RESET_CONTROL_TABLES_DUCKDB_SQL = """
SELECT 'control.pipeline_watermark' AS table_name, CAST(COUNT(*) * 0 AS BIGINT) AS rows_after
FROM load_watermark
UNION ALL
SELECT 'control.pipeline_log', CAST(COUNT(*) * 0 AS BIGINT) FROM load_log
"""


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in every warehouse table after a snapshot load of the feeds it is made from."""
    wh = snapshot_warehouse(spark, data_dir)
    specs = (
        [BRONZE_TABLES[f] for f in FEED_ORDER]
        + [SILVER_TABLES[f] for f in FEED_ORDER]
        + [GOLD_TABLES[g] for g in ("dim_customers", "dim_products", "fact_sales", "fact_orders")]
        + [WATERMARK, RUN_LOG]
    )
    frames = [
        wh.table(s).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(s.layer).alias("layer"), F.lit(s.qualified).alias("table_name"), "rows"
        )
        for s in specs
    ]
    return reduce(DataFrame.unionByName, frames)

SALES_CUBE_DUCKDB_SQL = with_clean("customers_clean", "orders_clean", "order_items_clean", "products_clean", extra="""sold AS (
  SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_month, customer_state, product_category_name,
         order_id, customer_id, price + freight_value AS total_amount
  FROM order_items_clean JOIN (SELECT DISTINCT product_id, product_category_name FROM products_clean) USING (product_id)
  JOIN orders_clean USING (order_id) JOIN customers_clean USING (customer_id))""") + """
SELECT GROUPING(order_month) = 0 AS by_month, GROUPING(customer_state) = 0 AS by_state,
       GROUPING(product_category_name) = 0 AS by_category, order_month, customer_state, product_category_name,
       COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT customer_id) AS customers,
       CAST(SUM(total_amount) AS DECIMAL(38,2)) AS revenue
FROM sold GROUP BY CUBE (order_month, customer_state, product_category_name)
"""
