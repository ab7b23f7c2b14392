"""Index of the named queries and of their DuckDB cross-checks.

Used by the command line (``python -m strata``) and the test suite.
"""

from __future__ import annotations

from strata.queries import approx, dashboard, deliveries, quality, reports, runlog, shoppers, views, warehouse

QUERIES = {
    # views
    "sales_summary": views.sales_summary,
    "product_performance": views.product_performance,
    "customer_revenue": views.customer_revenue,
    # dashboard
    "kpi_total_revenue": dashboard.kpi_total_revenue,
    "kpi_total_orders": dashboard.kpi_total_orders,
    "kpi_avg_order_value": dashboard.kpi_avg_order_value,
    "revenue_trend": dashboard.revenue_trend,
    "revenue_by_category": dashboard.revenue_by_category,
    "orders_by_category": dashboard.orders_by_category,
    "customer_revenue_table": dashboard.customer_revenue_table,
    "revenue_by_state": dashboard.revenue_by_state,
    # reports
    "monthly_sales_summary": reports.monthly_sales_summary,
    "daily_orders_by_status": reports.daily_orders_by_status,
    "revenue_by_state_month": reports.revenue_by_state_month,
    "category_monthly_revenue": reports.category_monthly_revenue,
    "seller_performance": reports.seller_performance,
    "repeat_customers": reports.repeat_customers,
    "payment_type_mix": reports.payment_type_mix,
    "delivery_performance_by_state": reports.delivery_performance_by_state,
    "order_payment_reconciliation": reports.order_payment_reconciliation,
    "freight_share_by_category": reports.freight_share_by_category,
    "basket_size_distribution": reports.basket_size_distribution,
    "customer_cohorts": reports.customer_cohorts,
    "seller_delivery_performance": reports.seller_delivery_performance,
    "payment_split_orders": reports.payment_split_orders,
    "products_bought_together": shoppers.products_bought_together,
    "customer_value_segments": shoppers.customer_value_segments,
    "revenue_forecast": shoppers.revenue_forecast,
    "late_rows_by_load": shoppers.late_rows_by_load,
    # data quality
    "feed_profile": quality.feed_profile,
    "null_key_rows": quality.null_key_rows,
    "repeated_feed_rows": quality.repeated_feed_rows,
    "unparseable_values": quality.unparseable_values,
    "string_length_violations": quality.string_length_violations,
    "primary_key_violations": quality.primary_key_violations,
    "orphan_order_items": quality.orphan_order_items,
    "orphan_orders": quality.orphan_orders,
    "lines_without_order": quality.lines_without_order,
    "orders_without_payment": quality.orders_without_payment,
    "payments_without_order": quality.payments_without_order,
    "city_normalization": quality.city_normalization,
    # run log and control tables
    "run_log_history": runlog.run_log_history,
    "run_durations": runlog.run_durations,
    "run_summary_text": runlog.run_summary_text,
    "run_stats_by_layer": runlog.run_stats_by_layer,
    "run_total_rows": runlog.run_total_rows,
    "watermark_read": warehouse.watermark_read,
    "watermark_update": warehouse.watermark_update,
    "reset_control_tables": warehouse.reset_control_tables,
    # approximate figures
    "approx_daily_orders": approx.approx_daily_orders,
    "approx_customers_by_state": approx.approx_customers_by_state,
    "approx_order_value_quantiles": approx.approx_order_value_quantiles,
    # warehouse tables and loads
    "bronze_customers": warehouse.bronze_customers,
    "bronze_orders": warehouse.bronze_orders,
    "bronze_order_items": warehouse.bronze_order_items,
    "bronze_products": warehouse.bronze_products,
    "bronze_payments": warehouse.bronze_payments,
    "silver_customers": warehouse.silver_customers,
    "silver_orders": warehouse.silver_orders,
    "silver_order_items": warehouse.silver_order_items,
    "silver_products": warehouse.silver_products,
    "silver_payments": warehouse.silver_payments,
    "dim_customers": warehouse.dim_customers,
    "dim_products": warehouse.dim_products,
    "fact_sales": warehouse.fact_sales,
    "fact_orders": warehouse.fact_orders,
    "load_bronze_snapshot": warehouse.load_bronze_snapshot,
    "load_silver_snapshot": warehouse.load_silver_snapshot,
    "load_gold_snapshot": warehouse.load_gold_snapshot,
    "run_snapshot": warehouse.run_snapshot,
    "table_row_counts": warehouse.table_row_counts,
    "export_dashboard_files": warehouse.export_dashboard_files,
    "sales_cube": warehouse.sales_cube,
    # several deliveries
    "refresh_changed_rows": deliveries.refresh_changed_rows,
    "customer_history": deliveries.customer_history,
    "compact_tables": deliveries.compact_tables,
    "undo_last_load": deliveries.undo_last_load,
    "warehouse_drift": deliveries.warehouse_drift,
}


def _sql(module, name: str) -> str | None:
    return getattr(module, f"{name.upper()}_DUCKDB_SQL", None)


def duckdb_checks() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query whose result plain SQL states."""
    checks = {}
    for name, job in QUERIES.items():
        module = __import__(job.__module__, fromlist=["_"])
        sql = _sql(module, name)
        if sql:
            checks[name] = sql
    return checks
