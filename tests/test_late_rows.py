"""Late rows per delivery against a replay of the loads, one row at a time."""

import pytest

from strata.queries.shoppers import late_rows_by_load
from strata.schemas import BRONZE_TABLES
from strata.sources.feeds import read_feeds, read_later_feeds
from tests.oracle import assert_same_bag


def replay(first, later):
    bronze = {n: list(rows) for n, rows in first.items()}
    ordered = {o.order_id: None for o in first["orders"] if o.order_id is not None}
    result = []
    for day in sorted({r.delivered_on for rows in later.values() for r in rows}):
        earlier, new = set(ordered), {}
        for name, rows in later.items():
            keys = BRONZE_TABLES[name].load_key
            held = {tuple(r[k] for k in keys) for r in bronze[name]}
            batch = [r for r in rows if r.delivered_on == day]
            new[name] = [r for r in batch if None in (key := tuple(r[k] for k in keys)) or key not in held]
            bronze[name] += new[name]
        needs = {
            "customers": {(o.order_id, o.customer_id) for o in bronze["orders"] if o.order_id in earlier},
            "products": {(i.order_id, i.product_id) for i in bronze["order_items"] if i.order_id in earlier},
            "payments": {(o, o) for o in earlier},
        }
        for feed, column in (("customers", "customer_id"), ("products", "product_id"), ("payments", "order_id")):
            brought = {r[column] for r in new[feed]} - {None}
            needed = {key for _, key in needs[feed]}
            late = sum(r[column] is not None and r[column] in needed for r in new[feed])
            result.append((day, feed, len(new[feed]), late, len({o for o, key in needs[feed] if key in brought})))
        ordered |= {o.order_id: day for o in new["orders"] if o.order_id is not None}
    return result


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_late_rows_equal_a_replay_of_the_loads(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    first = {n: df.collect() for n, df in read_feeds(spark, data_dir).items()}
    later = {n: df.collect() for n, df in read_later_feeds(spark, data_dir).items()}
    expected = replay(first, later)
    assert sum(row[3] for row in expected) > 0
    assert_same_bag(late_rows_by_load(spark, data_dir), expected)
