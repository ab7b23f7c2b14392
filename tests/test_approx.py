"""Approximate figures stay within their error budgets of the exact answers."""

import pytest
from pyspark.sql import functions as F

from strata.queries import approx, common, views
from strata.plans import reports


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_daily_orders(spark, request, folder):
    data = request.getfixturevalue(folder)
    exact = {r["order_date"]: r["total_orders"] for r in views.sales_summary(spark, data).collect()}
    got = {r["order_date"]: r["approx_orders"] for r in approx.approx_daily_orders(spark, data).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(1, 0.05 * n)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_customers_by_state(spark, request, folder):
    data = request.getfixturevalue(folder)
    t = common.clean_tables(spark, data)
    exact = {
        r[0]: r[1]
        for r in t.customers.join(t.orders.select("customer_id"), "customer_id")
        .groupBy("customer_state").agg(F.countDistinct("customer_unique_id")).collect()
    }
    got = {r[0]: r[1] for r in approx.approx_customers_by_state(spark, data).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= max(1, 0.05 * n)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_quantiles_rank_within_budget(spark, request, folder):
    data = request.getfixturevalue(folder)
    t = common.clean_tables(spark, data)
    paid = (
        t.payments.filter(F.col("payment_value").isNotNull()).groupBy("order_id")
        .agg(F.sum("payment_value").alias("paid"))
        .join(t.orders.select("order_id", reports.purchase_month().alias("m")).distinct(), "order_id")
    )
    values = {}
    for r in paid.collect():
        values.setdefault(r["m"], []).append(r["paid"])
    for r in approx.approx_order_value_quantiles(spark, data).collect():
        vals = sorted(values[r["order_month"]])
        n = len(vals)
        assert r["orders"] == n
        slack = max(1, 0.01 * n)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo = sum(1 for v in vals if v < got) + 1
            hi = sum(1 for v in vals if v <= got)
            target = q * n
            assert lo - slack <= target <= hi + slack, (r["order_month"], q)
