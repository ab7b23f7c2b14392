"""Physical plans stay JVM-side and never funnel a data table through one partition."""

import pytest

from strata.queries import approx, dashboard, quality, reports, runlog, views

JOBS = [
    views.sales_summary, views.product_performance, views.customer_revenue,
    dashboard.revenue_by_state, reports.monthly_sales_summary, reports.revenue_by_state_month,
    reports.category_monthly_revenue, reports.seller_performance, reports.repeat_customers,
    reports.delivery_performance_by_state, reports.order_payment_reconciliation,
    reports.freight_share_by_category, reports.basket_size_distribution, reports.customer_cohorts,
    quality.feed_profile, quality.repeated_feed_rows, quality.unparseable_values,
    quality.string_length_violations, quality.orphan_order_items, quality.lines_without_order,
    runlog.run_stats_by_layer, approx.approx_daily_orders, approx.approx_order_value_quantiles,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "Window")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_udf_or_cartesian_product(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, word
    # A single-partition exchange may only carry partial aggregates (one row per task).
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate" in lines[i + 1] and "partial_" in lines[i + 1], lines[i + 1]


def test_scans_read_only_needed_columns(spark, sf001):
    plan = views.sales_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "order_status" not in plan and "payment_type" not in plan


def test_incremental_anti_join_reads_bucketed_target_without_shuffle(spark):
    from strata.operators.keys import rows_with_unseen_keys
    from strata.schemas import BRONZE_TABLES, FEEDS
    from strata.warehouse.catalog import Warehouse
    from tests import scenario

    wh = Warehouse.fresh(spark, "bucketed", buckets=4)
    spec = BRONZE_TABLES["order_items"]
    feed = spark.createDataFrame(scenario.ITEMS_1, FEEDS["order_items"].schema)
    wh.write(spec, feed, overwrite=True)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = rows_with_unseen_keys(feed, wh.table(spec), spec.load_key)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and spec.name in line]
    assert scan and "Bucketed: true" in scan[0]
    assert plan.count("Exchange hashpartitioning") == 1  # only the new batch moves
