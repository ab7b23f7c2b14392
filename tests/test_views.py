"""Views, dashboard figures and facts against a row-by-row tally of the same feeds."""

from decimal import Decimal

import pytest

from strata.queries import dashboard, warehouse
from strata.queries import views as q
from strata.queries.common import clean_tables
from strata.schemas import GOLD_TABLES
from tests import tally
from tests.oracle import assert_same_bag


@pytest.fixture(scope="module", params=["sf001", "odd"])
def shop(spark, request):
    """A data folder, its clean rows, and the tallied views."""
    folder = request.getfixturevalue(request.param)
    clean = clean_tables(spark, folder)
    rows = {n: getattr(clean, n).collect() for n in ("customers", "orders", "order_items", "products", "payments")}
    return folder, {
        "days": tally.daily_sales(rows["orders"], rows["payments"]),
        "categories": tally.category_sales(rows["order_items"], rows["products"]),
        "customers": tally.customer_sales(rows["customers"], rows["orders"], rows["payments"]),
    }


def falling(rows, value, name):
    """Largest value first, unknown ones last, ties by name."""
    return sorted(rows, key=lambda r: (r[value] is None, -(r[value] or 0), r[name]))


def test_views(spark, shop):
    folder, tallied = shop
    assert_same_bag(q.sales_summary(spark, folder), tallied["days"])
    assert_same_bag(q.product_performance(spark, folder), tallied["categories"])
    assert_same_bag(q.customer_revenue(spark, folder), tallied["customers"])


def test_dashboard_figures(spark, shop):
    folder, tallied = shop
    revenue, orders = tally.total(d[2] for d in tallied["days"]), sum(d[1] for d in tallied["days"])
    assert_same_bag(dashboard.kpi_total_revenue(spark, folder), [(revenue,)])
    assert_same_bag(dashboard.kpi_total_orders(spark, folder), [(orders,)])
    assert_same_bag(dashboard.kpi_avg_order_value(spark, folder), [(tally.truncated(revenue, orders),)])
    days = sorted((d[0], d[2]) for d in tallied["days"] if d[0])
    assert_same_bag(dashboard.revenue_trend(spark, folder), days, ordered=(0,))


def test_dashboard_charts(spark, shop):
    folder, tallied = shop
    revenue = falling([(c, r) for c, _, r in tallied["categories"]], 1, 0)
    lines = falling([(c, n) for c, n, _ in tallied["categories"]], 1, 0)
    assert_same_bag(dashboard.revenue_by_category(spark, folder), revenue, ordered=(1, 0))
    assert_same_bag(dashboard.orders_by_category(spark, folder), lines, ordered=(1, 0))
    table = falling(tallied["customers"], 4, 0)
    assert_same_bag(dashboard.customer_revenue_table(spark, folder), table, ordered=(4, 0))
    states = {}
    for _, _, state, orders, spent in tallied["customers"]:
        n, amounts = states.get(state, (0, []))
        states[state] = n + orders, amounts + [spent]
    expected = [(state, tally.total(amounts), n) for state, (n, amounts) in states.items()]
    assert_same_bag(dashboard.revenue_by_state(spark, folder), expected)


def test_mean_is_cut_off_not_rounded():
    assert tally.truncated(Decimal(2), 3) == Decimal("0.666666")
    assert tally.truncated(Decimal(-2), 3) == Decimal("-0.666666")


def test_facts_and_logged_rows(spark, sf001):
    clean = clean_tables(spark, sf001)
    products = {r.product_id: r.product_key for r in warehouse.dim_products(spark, sf001).collect()}
    customers = {r.customer_id: r.customer_key for r in warehouse.dim_customers(spark, sf001).collect()}
    sales = tally.sales_facts(clean.order_items.collect(), products)
    orders = tally.order_facts(clean.orders.collect(), customers)
    assert_same_bag(warehouse.fact_sales(spark, sf001), sales)
    assert_same_bag(warehouse.fact_orders(spark, sf001), orders)
    sizes = {"dim_customers": len(customers), "dim_products": len(products),
             "fact_sales": len(sales), "fact_orders": len(orders)}
    loaded = [(GOLD_TABLES[n].qualified, size) for n, size in sizes.items()]
    assert_same_bag(warehouse.load_gold_snapshot(spark, sf001).select("table_name", "rows_inserted"), loaded)
    logged = {r.pipeline_name: r for r in warehouse.run_snapshot(spark, sf001).collect()}
    assert logged["gold.usp_load_gold"].rows_processed == sum(sizes.values())
    assert {r.status for r in logged.values()} == {"success"} and len(logged) == 3


def test_sales_summary_schema(spark, tiny):
    df = q.sales_summary(spark, tiny)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("order_date", "date"),
        ("total_orders", "bigint"),
        ("total_revenue", "decimal(38,2)"),
        ("avg_order_value", "decimal(38,6)"),
    ]
