"""Every named query with a plain-SQL statement agrees with DuckDB on the same tables."""

import pytest

from strata.queries.catalog import QUERIES, duckdb_checks
from tests.oracle import assert_same_bag, duck_rows

CHECKS = duckdb_checks()

# Column positions that ordered queries sort on.
ORDER_KEYS = {
    "run_log_history": (0,),
}

# Queries that load silver tables cannot run where the feeds break a primary key.
NEEDS_VALID_KEYS = {
    "silver_customers", "silver_orders", "silver_products",
    "dim_customers", "dim_products", "load_silver_snapshot", "sales_cube",
}


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_matches_duckdb_sf001(spark, sf001, name):
    got = QUERIES[name](spark, sf001)
    assert_same_bag(got, duck_rows(sf001, CHECKS[name]), ordered=ORDER_KEYS.get(name, False))


@pytest.mark.parametrize("name", sorted(set(CHECKS) - NEEDS_VALID_KEYS))
def test_matches_duckdb_odd(spark, odd, name):
    got = QUERIES[name](spark, odd)
    assert_same_bag(got, duck_rows(odd, CHECKS[name]), ordered=ORDER_KEYS.get(name, False))
