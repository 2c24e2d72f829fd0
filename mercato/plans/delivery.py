"""Delivery analyses over arrived orders: speed, punctuality, and where delays happen.

Days are exact seconds over 86,400. Means are summed in seconds and divided once, so the
rounding to 2 places is exact. An order with a NULL estimate is neither on time nor late.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.expressions import (
    SECONDS_PER_DAY,
    col,
    count_when,
    first_match,
    is_arrived,
    is_delivered,
    is_late,
    mean_days,
    money,
    percent,
    ratio,
)
from mercato.operators.ranking import share_of_total, top_k
from mercato.plans.facts import arrived_orders, by_order, items_per_order, items_per_seller_order
from mercato.sources.marketplace import Marketplace


def _order_measures() -> list:
    return [
        F.count(F.lit(1)).alias("rows"),
        F.sum("delivery_sec").alias("delivery_sum"),
        F.count("delivery_sec").alias("delivery_n"),
        F.sum("estimate_sec").alias("estimate_sum"),
        F.count("estimate_sec").alias("estimate_n"),
        F.sum("delay_sec").alias("delay_sum"),
        F.count("delay_sec").alias("delay_n"),
        count_when(F.col("on_time")).alias("on_time"),
        count_when(F.col("late")).alias("late"),
    ]


def delivery_overview(m: Marketplace) -> DataFrame:
    """Mean delivery and promised days, on-time and late counts and on-time share of arrived orders."""
    agg = arrived_orders(m).agg(*_order_measures())
    return agg.select(
        mean_days("delivery_sum", "delivery_n").alias("avg_delivery_days"),
        mean_days("estimate_sum", "estimate_n").alias("avg_estimated_days"),
        F.col("rows").cast("long").alias("total_delivered"),
        F.col("on_time").cast("long").alias("on_time"),
        F.col("late").cast("long").alias("late"),
        percent("on_time", "rows").alias("on_time_pct"),
    )


def delivery_by_state(m: Marketplace, n: int = 10) -> DataFrame:
    """The `n` customer states with the longest mean delivery time.

    Sorted by total delivery time, not by delay against the estimate, as the source does.
    """
    orders = arrived_orders(m).join(
        m.customers.select("customer_id", F.col("customer_state").alias("state")), "customer_id"
    )
    # order_id is the key of orders and customer_id that of customers, so rows are distinct orders.
    per_state = orders.groupBy("state").agg(*_order_measures())
    out = per_state.select(
        "state",
        F.col("rows").cast("long").alias("total_orders"),
        mean_days("delivery_sum", "delivery_n").alias("avg_delivery_days"),
        mean_days("estimate_sum", "estimate_n").alias("avg_estimated_days"),
        mean_days("delay_sum", "delay_n").alias("avg_days_vs_estimate"),
        percent("late", "rows").alias("late_pct"),
    )
    return top_k(out, n, [F.col("avg_delivery_days").desc(), F.col("state").asc_nulls_first()])


def freight_share_by_state(m: Marketplace) -> DataFrame:
    """Per customer state, freight as a share of what customers paid for items plus freight,
    next to mean delivery days and late share, to tell price complaints from speed complaints.

    Over arrived orders with at least one item; items are summed per order before the join,
    so each order row counts once. Every state is returned, highest freight share first.
    """
    orders = (
        arrived_orders(m).select("order_id", "customer_id", "delivery_sec", "late")
        .join(items_per_order(m.order_items), "order_id")
        .join(m.customers.select("customer_id", F.col("customer_state").alias("state")), "customer_id")
    )
    per_state = orders.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("price_sum").alias("price"),
        F.sum("freight_sum").alias("freight"),
        F.sum("delivery_sec").alias("delivery_sum"),
        F.count("delivery_sec").alias("delivery_n"),
        count_when(F.col("late")).alias("late"),
    )
    out = per_state.select(
        "state",
        F.col("rows").cast("long").alias("total_orders"),
        money("price").alias("items_value"),
        money("freight").alias("freight_value"),
        percent("freight", F.col("price") + F.col("freight")).alias("freight_share_pct"),
        ratio("freight", "rows").alias("avg_freight_per_order"),
        mean_days("delivery_sum", "delivery_n").alias("avg_delivery_days"),
        percent("late", "rows").alias("late_pct"),
    )
    return out.orderBy(F.col("freight_share_pct").desc_nulls_last(), F.col("state").asc_nulls_first())


def seller_order_delivery(m: Marketplace) -> DataFrame:
    """One row per (seller_id, order_id) of arrived orders with item rows and delivery measures."""
    return items_per_seller_order(m.order_items).join(arrived_orders(m), "order_id")


def worst_delivery_sellers(m: Marketplace, min_orders: int = 50, n: int = 10, grain: str = "item") -> DataFrame:
    """Sellers with at least `min_orders` arrived orders and the highest late share.

    With `grain="item"` (the source's definition) late_orders counts item rows, so it can
    exceed total_orders, and the share and mean are weighted by item rows. With
    `grain="order"` each (seller, order) pair counts once.
    """
    pairs = seller_order_delivery(m)
    w = F.col("n_items") if grain == "item" else F.lit(1)
    late = F.when(F.col("late"), w).otherwise(0)
    per_seller = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(late).alias("late_rows"),
        F.sum(w).alias("rows"),
        F.sum(F.col("delivery_sec") * w).alias("delivery_sum"),
    )
    out = per_seller.where(F.col("orders") >= min_orders).select(
        "seller_id",
        F.col("orders").cast("long").alias("total_orders"),
        F.col("late_rows").cast("long").alias("late_orders"),
        percent("late_rows", "rows").alias("late_pct"),
        mean_days("delivery_sum", "rows").alias("avg_delivery_days"),
    )
    return top_k(out, n, [F.col("late_pct").desc(), F.col("seller_id").asc_nulls_first()])


DELIVERY_BUCKETS = (
    (7, "1. Within 1 week"),
    (14, "2. 1-2 weeks"),
    (21, "3. 2-3 weeks"),
    (30, "4. 3-4 weeks"),
)
DELIVERY_OVERFLOW = "5. Over 1 month"


def delivery_time_buckets(m: Marketplace, buckets: Sequence[tuple[float, str]] = DELIVERY_BUCKETS, beyond: str = DELIVERY_OVERFLOW) -> DataFrame:
    """Histogram of days from purchase to delivery, with shares.

    `buckets` are the most days (inclusive, ascending) and the label of each; `beyond` labels the rest.
    """
    sec = F.col("delivery_sec")
    bucket = first_match([(sec <= days * SECONDS_PER_DAY, label) for days, label in buckets], beyond)
    counts = arrived_orders(m).groupBy(bucket.alias("delivery_bucket")).agg(F.count(F.lit(1)).alias("orders"))
    return counts.select(
        "delivery_bucket",
        F.col("orders").cast("long").alias("orders"),
        percent("orders", share_of_total("orders")).alias("pct"),
    ).orderBy("delivery_bucket")


def delivery_performance_by_month(m: Marketplace) -> DataFrame:
    """Arrived orders per purchase month with on-time and late counts, on-time share and mean days."""
    per_month = arrived_orders(m).groupBy("month").agg(*_order_measures())
    return per_month.select(
        "month",
        F.col("rows").cast("long").alias("orders"),
        F.col("on_time").cast("long").alias("on_time"),
        F.col("late").cast("long").alias("late"),
        percent("on_time", "rows").alias("on_time_pct"),
        mean_days("delivery_sum", "delivery_n").alias("avg_delivery_days"),
    ).orderBy("month")


def state_flow_matrix(m: Marketplace) -> DataFrame:
    """Delivery time and late share for each (seller state, customer state) pair.

    The unit is a distinct (order, seller state, customer state) triple, so an order served
    from two states counts once in each.
    """
    served = m.order_items.select("order_id", "seller_id").join(m.sellers.select("seller_id", "seller_state"), "seller_id")
    seller_states = by_order(served.select("order_id", "seller_state")).distinct()
    orders = arrived_orders(m).join(m.customers.select("customer_id", "customer_state"), "customer_id")
    triples = seller_states.join(orders, "order_id")
    per_pair = triples.groupBy("seller_state", "customer_state").agg(*_order_measures())
    return per_pair.select(
        "seller_state",
        "customer_state",
        F.col("rows").cast("long").alias("orders"),
        mean_days("delivery_sum", "delivery_n").alias("avg_delivery_days"),
        percent("late", "rows").alias("late_pct"),
    )


def delivery_days_percentiles(m: Marketplace, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state.

    `percentile_approx` keeps a bounded sketch per state and merges partial sketches, so a
    hot state costs no more memory than a small one; rank error is at most 1/accuracy.
    """
    orders = arrived_orders(m).join(
        m.customers.select("customer_id", F.col("customer_state").alias("state")), "customer_id"
    )
    days = (F.col("delivery_sec") / F.lit(SECONDS_PER_DAY)).cast("double")
    per_state = orders.groupBy("state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(days, [0.5, 0.9], accuracy).alias("q"),
    )
    return per_state.select(
        "state",
        F.col("orders").cast("long").alias("orders"),
        F.col("q")[0].alias("p50_days"),
        F.col("q")[1].alias("p90_days"),
    )


def order_backlog_by_day(m: Marketplace, start: str = "2017-01-01", end: str = "2018-08-31") -> DataFrame:
    """Orders that are open at the end of each day, per customer state: how far they are, and how many are overdue.

    Cancelled and unavailable orders never count, nor do delivered ones without a delivery date.
    An order waits for approval, then for hand-over to the carrier, then for delivery; a later
    step that has happened counts even if an earlier one has no date. Days on which a state has no open order have no row.

    An order enters a count on one day and leaves it on another, so it adds one row for each such event,
    not one for each day it waits. Events are summed per state and day, and running totals
    over those few sums (at most one per state and day) give the counts.
    """
    first, last = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    never = F.date_add(last, 1)

    def day(moment: str) -> Column:
        """The first day at whose end `moment` has passed."""
        return F.coalesce(F.col(moment).cast("date"), never)

    never_open = F.col("order_status").isin("canceled", "unavailable") | (is_delivered() & F.col("order_delivered_customer_date").isNull())
    orders = m.orders.where(~never_open).join(m.customers.select("customer_id", "customer_state"), "customer_id").select(
        F.col("customer_state").alias("state"),
        F.greatest(day("order_purchase_timestamp"), first).alias("bought"),
        day("order_approved_at").alias("approved"),
        day("order_delivered_carrier_date").alias("sent"),
        F.least(day("order_delivered_customer_date"), never).alias("arrived"),
        day("order_estimated_delivery_date").alias("due"),
    )
    counts = {
        "to_approve": ("bought", F.least("approved", "sent", "arrived")),
        "to_hand_over": (F.greatest("bought", "approved"), F.least("sent", "arrived")),
        "to_deliver": (F.greatest("bought", "sent"), "arrived"),
        "overdue": (F.greatest("bought", "due"), "arrived"),
    }
    events = []
    for i, (since, until) in enumerate(counts.values()):
        since, until = col(since), col(until)
        for moment, step in ((since, 1), (until, -1)):
            steps = [F.lit(step if i == k else 0).cast("long").alias(name) for k, name in enumerate(counts)]
            events.append(F.when(since < until, F.struct(moment.alias("day"), *steps)))
    per_day = orders.select("state", F.inline(F.array_compact(F.array(*events)))).groupBy("state", "day").agg(
        *[F.sum(name).alias(name) for name in counts])
    days = Window.partitionBy("state").orderBy("day")
    totals = per_day.select(
        "state", F.col("day").alias("since"), F.coalesce(F.lead("day").over(days), F.date_add("day", 1)).alias("until"),
        *[F.sum(name).over(days).alias(name) for name in counts],
    ).withColumn("day", F.explode(F.sequence("since", F.date_sub("until", 1))))
    open_orders = F.col("to_approve") + F.col("to_hand_over") + F.col("to_deliver")
    return totals.where((open_orders > 0) & (F.col("day") <= last)).select(
        "day", "state", open_orders.alias("open_orders"), "to_approve", "to_hand_over", "to_deliver", "overdue")


def late_order_causes(m: Marketplace) -> DataFrame:
    """Per seller, late orders by who was late: the seller, handing over after the deadline, or the carrier.

    A seller's deadline for an order is the latest limit date of its items there. A late order
    without a hand-over date is `late_unknown`. Sellers count whether or not the seller table knows them.
    """
    deadlines = by_order(m.order_items).groupBy("order_id", "seller_id").agg(F.max("shipping_limit_date").alias("deadline"))
    orders = m.orders.where(is_arrived()).select("order_id", F.col("order_delivered_carrier_date").alias("sent"), is_late().alias("late"))
    late, sent = F.col("late"), F.col("sent")
    per_seller = deadlines.join(orders, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(late).alias("late_orders"),
        F.count_if(late & (sent > F.col("deadline"))).alias("late_by_seller"),
        F.count_if(late & (sent <= F.col("deadline"))).alias("late_by_carrier"),
        F.count_if(late & sent.isNull()).alias("late_unknown"),
    )
    return per_seller.withColumn("seller_fault_pct", percent("late_by_seller", "orders"))
