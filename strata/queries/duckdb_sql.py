"""DuckDB SQL fragments that restate the silver cleaning rules independently.

The query modules build plain-SQL statements of what each report returns
from these fragments; the test suite runs them in DuckDB over the same
Parquet tables (registered as views under their table names) and compares
the results with the Spark jobs.  They are a second, independent statement
of the rules, not used by any job.
"""

from __future__ import annotations

WHITE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

TIME_RE = (
    r"^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})"
    r"(?::(\d{1,2})(\.\d{1,6})?)?)?)?)?$"
)
MONEY_RE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _part(text: str, group: int) -> str:
    return f"NULLIF(regexp_extract({text}, '{TIME_RE}', {group}), '')"


def time_expr(column: str) -> str:
    """The time rule: accepted text to TIMESTAMP, otherwise NULL."""
    t = f"trim({column}, {WHITE})"
    y = f"CAST({_part(t, 1)} AS INTEGER)"
    mo = f"COALESCE(CAST({_part(t, 2)} AS INTEGER), 1)"
    d = f"COALESCE(CAST({_part(t, 3)} AS INTEGER), 1)"
    h = f"COALESCE(CAST({_part(t, 4)} AS INTEGER), 0)"
    mi = f"COALESCE(CAST({_part(t, 5)} AS INTEGER), 0)"
    s = f"COALESCE(CAST({_part(t, 6)} AS INTEGER), 0)"
    frac = f"COALESCE(CAST('0' || {_part(t, 7)} AS DOUBLE), 0)"
    return (
        f"CASE WHEN regexp_full_match({t}, '{TIME_RE}') AND {y} > 0 AND {h} < 24 AND {mi} < 60"
        f" AND {s} < 60 THEN TRY(make_timestamp({y}, {mo}, {d}, {h}, {mi}, {s} + {frac})) END"
    )


def money_expr(column: str) -> str:
    """The money rule: decimal text rounded to DECIMAL(10,2), otherwise NULL."""
    t = f"trim({column}, {WHITE})"
    return (
        f"CASE WHEN regexp_full_match({t}, '{MONEY_RE}')"
        f" THEN TRY_CAST({t} AS DECIMAL(10,2)) END"
    )


CLEAN = {
    "customers_clean": """
  SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix,
         upper(trim(customer_city, ' ')) AS customer_city, upper(customer_state) AS customer_state
  FROM src_customers WHERE customer_id IS NOT NULL""",
    "orders_clean": f"""
  SELECT order_id, customer_id, order_status,
         {time_expr('order_purchase_timestamp')} AS order_purchase_timestamp,
         {time_expr('order_approved_at')} AS order_approved_at,
         {time_expr('order_delivered_carrier_date')} AS order_delivered_carrier_date,
         {time_expr('order_delivered_customer_date')} AS order_delivered_customer_date,
         {time_expr('order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM src_orders WHERE order_id IS NOT NULL""",
    "order_items_clean": f"""
  SELECT order_id, order_item_id, product_id, seller_id,
         {time_expr('shipping_limit_date')} AS shipping_limit_date,
         {money_expr('price')} AS price,
         {money_expr('freight_value')} AS freight_value
  FROM src_order_items WHERE order_id IS NOT NULL""",
    "products_clean": """
  SELECT DISTINCT product_id, COALESCE(product_category_name, 'Unknown') AS product_category_name,
         product_name_lenght, product_weight_g, product_length_cm, product_height_cm,
         product_width_cm
  FROM src_products WHERE product_id IS NOT NULL""",
    "payments_clean": f"""
  SELECT order_id, payment_sequential, payment_type, payment_installments,
         {money_expr('payment_value')} AS payment_value
  FROM src_payments WHERE order_id IS NOT NULL""",
}


def with_clean(*tables: str, extra: str = "") -> str:
    """A WITH clause defining the named clean tables (plus optional extra CTEs)."""
    parts = [f"{t} AS ({CLEAN[t]}\n)" for t in tables]
    if extra:
        parts.append(extra)
    return "WITH " + ",\n".join(parts) + "\n"


def trunc6(numerator: str, denominator: str) -> str:
    """``numerator / denominator`` truncated toward zero to six places, in DuckDB."""
    return (
        f"CAST(CAST(CAST(({numerator}) * 1000000 AS HUGEINT) // NULLIF({denominator}, 0)"
        f" AS DECIMAL(30,0)) * 0.000001 AS DECIMAL(38,6))"
    )
