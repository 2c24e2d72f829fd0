"""Merging later exports into the stored order table. All orders are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from mercato.plans.order_store import merge_order_export
from mercato.sources.io import read_table_version
from tests.fixtures import frame, ts


def order(order_id, bought, status="shipped", arrived=None, customer="c"):
    return (order_id, customer, status, ts(bought), None, None, ts(arrived) if arrived else None, None)


def items(spark, prices):
    return frame(spark, "order_items", [(o, i, "p", "s", ts("2018-01-01"), Decimal(p), Decimal(0)) for i, (o, p) in enumerate(prices)])


def test_later_exports_replace_and_add_orders(spark, tmp_path):
    path = str(tmp_path / "orders")
    sold = items(spark, [("a", "10"), ("a", "5"), ("b", "7"), ("c", "1"), ("e", "100")])
    first = frame(spark, "orders", [order("a", "2018-01-05"), order("b", "2018-01-06", "delivered"), order("d", "2018-03-01")])
    jan, feb, mar = (dt.date(2018, m, 1) for m in (1, 2, 3))

    def merged(export):
        found = sorted(map(tuple, merge_order_export(export, sold, path).collect()))
        return found, {r.order_id: r.order_status for r in read_table_version(spark, path).collect()}

    assert merged(first) == ([(jan, 2, 0, 0, 7), (mar, 1, 0, 0, 0)], {"a": "shipped", "b": "delivered", "d": "shipped"})
    versions = len(list((tmp_path / "orders").iterdir()))
    assert merged(first)[0] == []
    assert len(list((tmp_path / "orders").iterdir())) == versions

    # a arrives, b stays as it is, c is new, d isn't in this export
    second = frame(spark, "orders", [order("a", "2018-01-05", "delivered", "2018-01-09"), order("b", "2018-01-06", "delivered"), order("c", "2018-02-01", "delivered")])
    after = {"a": "delivered", "b": "delivered", "c": "delivered", "d": "shipped"}
    assert merged(second) == ([(jan, 0, 1, 7, 22), (feb, 1, 0, 0, 1)], after)
    assert merged(second) == ([], after)

    # c was bought in March after all; its February is left without revenue but without an order that changed, too
    moved = second.where("order_id = 'c'").withColumn("order_purchase_timestamp", F.lit(ts("2018-03-02")).cast("timestamp_ntz"))
    assert merged(moved) == ([(mar, 0, 1, 0, 1)], after)
    assert merged(moved.where("false")) == ([], after)
