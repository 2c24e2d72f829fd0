"""Customer segments are fitted on persons that are worked out once."""

from mercato.plans.models import customer_segments
from mercato.sources.marketplace import read_marketplace


def test_orders_are_joined_once_for_all_passes(spark, sf0001):
    found = customer_segments(read_marketplace(spark, sf0001))
    assert found.count() > 0
    assert not [f for f in found.inputFiles() if "shop_orders" in f or "order_items" in f]
