"""The three analytical views over the clean tables.

Each view is one Spark SQL text with placeholders for its input tables, so the
same definition serves two uses: a catalog view over the silver tables that
is re-evaluated on every read (and so reflects later loads), and a query over
any DataFrames passed to ``spark.sql`` as arguments.

The plans aggregate before they join.  Payments are summed per order before
meeting the orders, and orders are reduced to one row per buyer before
meeting the customers; a buyer account that owns a large share of all orders
then costs one pre-aggregated row per task instead of a skewed join
partition.  The results equal those of the plain join-then-group definitions,
repeated rows included: every sum is carried through each join with its
multiplicity and distinct counts are taken at order granularity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Per purchase date: distinct paid orders, payment revenue, and the mean of the
# non-NULL payment values truncated to six places.
SALES_SUMMARY_SQL = """
WITH paid AS (
  SELECT order_id, SUM(payment_value) AS revenue, COUNT(payment_value) AS valued
  FROM {payments}
  GROUP BY order_id
),
order_days AS (
  SELECT CAST(o.order_purchase_timestamp AS DATE) AS order_date, o.order_id,
         SUM(p.revenue) AS revenue, SUM(p.valued) AS valued
  FROM {orders} o JOIN paid p ON o.order_id = p.order_id
  GROUP BY CAST(o.order_purchase_timestamp AS DATE), o.order_id
)
SELECT order_date,
       COUNT(*) AS total_orders,
       CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(CAST((SUM(revenue) * 1000000) DIV NULLIF(SUM(valued), 0) AS DECIMAL(20,0))
            * 0.000001 AS DECIMAL(38,6)) AS avg_order_value
FROM order_days
GROUP BY order_date
"""

# Per product category: clean order-line rows and their summed price.
PRODUCT_PERFORMANCE_SQL = """
WITH per_product AS (
  SELECT product_id, COUNT(order_id) AS line_rows, SUM(price) AS revenue
  FROM {order_items}
  GROUP BY product_id
)
SELECT pr.product_category_name,
       CAST(SUM(pp.line_rows) AS BIGINT) AS total_orders,
       CAST(SUM(pp.revenue) AS DECIMAL(38,2)) AS total_revenue
FROM per_product pp JOIN {products} pr ON pp.product_id = pr.product_id
GROUP BY pr.product_category_name
"""

# Per clean customer: distinct paid orders and summed payments.
CUSTOMER_REVENUE_SQL = """
WITH paid AS (
  SELECT order_id, SUM(payment_value) AS revenue
  FROM {payments}
  GROUP BY order_id
),
customer_orders AS (
  SELECT o.customer_id, o.order_id, SUM(p.revenue) AS revenue
  FROM {orders} o JOIN paid p ON o.order_id = p.order_id
  GROUP BY o.customer_id, o.order_id
),
per_customer AS (
  SELECT customer_id, COUNT(*) AS total_orders, SUM(revenue) AS revenue
  FROM customer_orders
  GROUP BY customer_id
)
SELECT c.customer_id, c.customer_city, c.customer_state,
       MAX(pc.total_orders) AS total_orders,
       CAST(SUM(pc.revenue) AS DECIMAL(38,2)) AS total_revenue
FROM {customers} c JOIN per_customer pc ON c.customer_id = pc.customer_id
GROUP BY c.customer_id, c.customer_city, c.customer_state
"""

VIEWS = {
    "sales_summary": (SALES_SUMMARY_SQL, ("orders", "payments")),
    "product_performance": (PRODUCT_PERFORMANCE_SQL, ("order_items", "products")),
    "customer_revenue": (CUSTOMER_REVENUE_SQL, ("customers", "orders", "payments")),
}


def sales_summary(orders: DataFrame, payments: DataFrame) -> DataFrame:
    return orders.sparkSession.sql(SALES_SUMMARY_SQL, orders=orders, payments=payments)


def product_performance(order_items: DataFrame, products: DataFrame) -> DataFrame:
    return order_items.sparkSession.sql(
        PRODUCT_PERFORMANCE_SQL, order_items=order_items, products=products
    )


def customer_revenue(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    return customers.sparkSession.sql(
        CUSTOMER_REVENUE_SQL, customers=customers, orders=orders, payments=payments
    )


def create_catalog_views(spark: SparkSession, database: str, tables: dict[str, str]) -> list[str]:
    """Create or replace the three views in ``database`` over named tables.

    ``tables`` maps 'customers', 'orders', 'order_items', 'products' and
    'payments' to qualified table names.  The catalog stores the SQL text, so
    each read plans against the tables' current files.
    """
    created = []
    for name, (sql, inputs) in VIEWS.items():
        body = sql.format(**{k: tables[k] for k in inputs})
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {body}")
        created.append(f"{database}.{name}")
    return created
