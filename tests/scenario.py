"""A small hand-made marketplace used to drive the warehouse end to end.

All names, ids and amounts are made up for the tests.  The rows carry the
awkward cases on purpose: a customer repeated with different spacing and
case, a NULL customer id, an unparseable purchase time, a price with three
decimals, a non-numeric freight, two units of one product in one order, a
line with a NULL line number, a product repeated with a different photo
count, a split payment and orders whose customer or product only arrives in
a later batch.
"""

from strata.schemas import FEEDS

CUSTOMERS_1 = [
    ("c1", "u1", "01001", "  sao paulo ", "sp"),
    ("c1", "u1", "01001", "SAO PAULO", "SP"),
    ("c2", "u1", "20000", "rio", " rj"),
    ("c3", "u3", "30000", "belém", "pa"),
    (None, "u9", "99999", "x", "xx"),
]
ORDERS_1 = [
    ("o1", "c1", "delivered", "2018-01-01 10:00:00", None, None, None, None),
    ("o2", "c2", "canceled", "2018-01-01 23:59:59", None, None, None, None),
    ("o3", "c1", "shipped", "not-a-date", None, None, None, None),
    ("o4", "c4", "delivered", "2018-01-02 08:00:00", None, None, None, None),
    ("o5", "c2", "created", "2018-01-03 09:00:00", None, None, None, None),
]
ITEMS_1 = [
    ("o1", 1, "p1", None, None, "10.00", "1.00"),
    ("o1", 2, "p1", None, None, "10.00", "1.00"),
    ("o2", 1, "p2", None, None, "20.005", "n/a"),
    ("o3", 1, "p3", None, None, "5.00", "0.50"),
    ("o4", None, "p1", None, None, "7.00", "0.70"),
]
PRODUCTS_1 = [
    ("p1", "toys", None, None, 1, 500.0, None, None, None),
    ("p1", "toys", None, None, 2, 500.0, None, None, None),
    ("p2", None, None, None, 1, 200.0, None, None, None),
]
PAYMENTS_1 = [
    ("o1", 1, "credit_card", 1, "12.00"),
    ("o1", 2, "voucher", 1, "10.00"),
    ("o2", 1, "boleto", 1, "22.00"),
    ("o3", 1, "boleto", 1, "n/a"),
    ("o4", 1, "credit_card", 2, "7.70"),
]


def batch_one():
    return {
        "customers": list(CUSTOMERS_1),
        "orders": list(ORDERS_1),
        "order_items": list(ITEMS_1),
        "products": list(PRODUCTS_1),
        "payments": list(PAYMENTS_1),
    }


def batch_two():
    rows = batch_one()
    rows["customers"].append(("c4", "u4", "40000", "recife", "pe"))
    rows["products"].append(("p3", "books", None, None, 1, 300.0, None, None, None))
    rows["order_items"].append(("o1", 3, "p1", None, None, "10.00", "1.00"))
    rows["payments"].append(("o5", 1, "boleto", 1, "30.00"))
    rows["orders"] = [
        (r[0], r[1], "delivered", *r[3:]) if r[0] == "o3" else r for r in rows["orders"]
    ]
    return rows


def frames(spark, rows):
    return {name: spark.createDataFrame(rows[name], FEEDS[name].schema) for name in rows}
