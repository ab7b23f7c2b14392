"""Sales figures counted row by row in plain Python, to hold the Spark jobs against.

Every function takes clean rows already collected from a small data folder.
"""

import hashlib
from collections import defaultdict
from decimal import ROUND_DOWN, Decimal


def total(amounts):
    known = [a for a in amounts if a is not None]
    return sum(known, Decimal(0)) if known else None


def truncated(numerator, count):
    """The quotient cut off after six places; unknown without a divisor."""
    return (numerator / count).quantize(Decimal("0.000001"), ROUND_DOWN) if count else None


def by_key(rows, key):
    found = defaultdict(list)
    for row in rows:
        if row[key] is not None:
            found[row[key]].append(row)
    return found


def daily_sales(orders, payments):
    paid, ids, amounts = by_key(payments, "order_id"), defaultdict(set), defaultdict(list)
    for order in orders:
        at = order.order_purchase_timestamp
        day = at and at.date()
        for payment in paid.get(order.order_id, ()):
            ids[day].add(order.order_id)
            amounts[day].append(payment.payment_value)
    return [
        (day, len(ids[day]), total(a), truncated(total(a), sum(v is not None for v in a)))
        for day, a in amounts.items()
    ]


def category_sales(order_items, products):
    catalogue, prices = by_key(products, "product_id"), defaultdict(list)
    for line in order_items:
        for product in catalogue.get(line.product_id, ()):
            prices[product.product_category_name].append(line.price)
    return [(category, len(p), total(p)) for category, p in prices.items()]


def customer_sales(customers, orders, payments):
    placed, paid = by_key(orders, "customer_id"), by_key(payments, "order_id")
    ids, amounts = defaultdict(set), defaultdict(list)
    for customer in customers:
        who = (customer.customer_id, customer.customer_city, customer.customer_state)
        for order in placed.get(customer.customer_id, ()):
            for payment in paid.get(order.order_id, ()):
                ids[who].add(order.order_id)
                amounts[who].append(payment.payment_value)
    return [(*who, len(ids[who]), total(a)) for who, a in amounts.items()]


def _numbered(rows):
    """Rows behind their number, in the order of the id's hash bucket, then of the rows."""

    def place(row):
        return hashlib.md5(row[0].encode()).hexdigest()[:4], [(v is not None, v) for v in row[:4]]

    return [(n, *row) for n, row in enumerate(sorted(rows, key=place), 1)]


def sales_facts(order_items, product_keys):
    rows = []
    for line in order_items:
        if line.product_id in product_keys:
            known = None not in (line.price, line.freight_value)
            charge = line.price + line.freight_value if known else None
            rows.append((line.order_id, product_keys[line.product_id], line.price, line.freight_value, charge))
    return _numbered(rows)


def order_facts(orders, customer_keys):
    return _numbered(
        (o.order_id, customer_keys[o.customer_id], o.order_status, o.order_purchase_timestamp,
         o.order_delivered_customer_date)
        for o in orders
        if o.customer_id in customer_keys
    )
