"""Building blocks shared by the analyses: filtered orders, and per-order pre-aggregates.

Items and reviews are reduced to one row per order (or per seller and order) before they
are joined to orders. That shrinks the join inputs, and the aggregate is already hash
partitioned on `order_id`, so the following join on `order_id` needs no second shuffle of
the fact side. Review fan-out (an order with two reviews counts its items twice) is
reproduced arithmetically from the per-order counts instead of by expanding rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.expressions import category, is_arrived, is_delivered, is_late, month_of, seconds_between
from mercato.sources.marketplace import Marketplace


def delivered_orders(m: Marketplace) -> DataFrame:
    """Orders whose status is exactly 'delivered'."""
    return m.orders.where(is_delivered())


def arrived_orders(m: Marketplace) -> DataFrame:
    """Delivered orders that have a customer delivery date, with their delivery measures."""
    return m.orders.where(is_arrived()).select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        month_of("order_purchase_timestamp").alias("month"),
        seconds_between("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_sec"),
        seconds_between("order_purchase_timestamp", "order_estimated_delivery_date").alias("estimate_sec"),
        seconds_between("order_estimated_delivery_date", "order_delivered_customer_date").alias("delay_sec"),
        is_late().alias("late"),
        (F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date")).alias("on_time"),
    )


def by_order(rows: DataFrame) -> DataFrame:
    """`rows` dealt out by order: grouping by order and something else, and joining orders, then shuffle nothing more."""
    return rows.repartition("order_id")


def items_per_order(items: DataFrame) -> DataFrame:
    """One row per order_id: item rows `n_items`, price sum `price_sum`, freight sum `freight_sum`."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("price").alias("price_sum"),
        F.sum("freight_value").alias("freight_sum"),
    )


def items_per_seller_order(items: DataFrame) -> DataFrame:
    """One row per (order_id, seller_id): item rows and price sum."""
    return by_order(items).groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("price").alias("price_sum"),
    )


def review_stats_per_order(reviews: DataFrame) -> DataFrame:
    """One row per order_id with its review rows: count, score sum, non-NULL scores,
    five-star rows and negative (score <= 2) rows."""
    s = F.col("review_score")
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("r_rows"),
        F.sum(s).cast("long").alias("r_sum"),
        F.count(s).alias("r_scored"),
        F.count(F.when(s == 5, 1)).alias("r_five"),
        F.count(F.when(s <= 2, 1)).alias("r_negative"),
    )


def categorised_products(m: Marketplace) -> DataFrame:
    """product_id with its display category. The translation lookup is small, so the planner
    broadcasts it from its file size; should it grow past the broadcast threshold, the join
    falls back to a shuffle."""
    return m.products.join(
        m.product_category_translation, "product_category_name", "left"
    ).select("product_id", category().alias("category"))


def delivered_items(m: Marketplace) -> DataFrame:
    """Item rows of delivered orders (items without an order drop)."""
    return m.order_items.join(delivered_orders(m).select("order_id"), "order_id", "left_semi")
