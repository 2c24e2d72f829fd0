"""A hand-computed marketplace: six orders whose results are worked out by hand.

All ids, names and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from mercato.sources.marketplace import Marketplace
from mercato.sources.schema import TABLES


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


ORDERS = [
    # order, person, status, purchased, delivered, estimate, items (seller, price), scores
    ("o1", "u1", "delivered", "2017-01-01", "2017-01-08", "2017-01-15", [("s1", "100"), ("s1", "50")], [5]),
    ("o2", "u2", "delivered", "2017-01-10", "2017-01-27", "2017-01-20", [("s1", "10"), ("s1", "20")], [1, 2]),
    ("o3", "u2", "delivered", "2017-03-01", "2017-03-15 00:00:01", "2017-03-15", [("s2", "90")], []),
    ("o4", "u3", "delivered", "2017-03-05", None, "2017-03-20", [("s2", "30")], [4]),
    ("o5", "u4", "canceled", "2017-03-06", None, "2017-03-21", [("s2", "40")], []),
    ("o6", "u5", "delivered", "2018-08-31 12:00", "2018-09-30 12:00", None, [("s3", "60")], [3]),
]


def frame(spark, table: str, rows: list[tuple]):
    return spark.createDataFrame(rows, TABLES[table].schema)


def hand_marketplace(spark) -> Marketplace:
    orders, customers, items, reviews = [], [], [], []
    for k, (oid, person, status, bought, delivered, estimate, lines, scores) in enumerate(ORDERS):
        cid = f"c{k + 1}"
        orders.append((oid, cid, status, ts(bought), ts(bought), None,
                       ts(delivered) if delivered else None, ts(estimate) if estimate else None))
        customers.append((cid, person, 1000 + k, "sao paulo", "SP"))
        for n, (seller, price) in enumerate(lines, start=1):
            items.append((oid, n, f"p{seller}", seller, ts(bought), Decimal(price), Decimal("1.00")))
        for j, score in enumerate(scores):
            reviews.append((f"r{oid}{j}", oid, score, None, None, ts(estimate or bought), ts(estimate or bought)))
    sellers = [(s, 2000 + i, "campinas", "SP") for i, s in enumerate(["s1", "s2", "s3"])]
    products = [(f"p{s}", f"cat_{s}", 10, 100, 1, 500, 10, 10, 10) for s in ["s1", "s2", "s3"]]
    translation = [("cat_s1", "housewares"), ("cat_s2", "toys")]
    return Marketplace(
        customers=frame(spark, "customers", customers),
        orders=frame(spark, "orders", orders),
        order_items=frame(spark, "order_items", items),
        order_payments=frame(spark, "order_payments", []),
        order_reviews=frame(spark, "order_reviews", reviews),
        products=frame(spark, "products", products),
        sellers=frame(spark, "sellers", sellers),
        geolocation=frame(spark, "geolocation", []),
        product_category_translation=frame(spark, "product_category_translation", translation),
    )
