"""Seller analyses: revenue ranking and Green / Yellow / Red health tiers.

Items are reduced to one row per (seller, order) and reviews to one row per order before
joining. The source joins every review row to every item row; with w = max(review rows, 1)
the same totals follow from the reduced rows: revenue is sum(price sum * w), late rows are
sum(items * w * late) and the mean score is sum(items * score sum) / sum(items * scored).
The hot seller that holds a tenth of all items is thus aggregated map-side and never forms
one oversized group of joined rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.expressions import money, percent, ratio
from mercato.operators.ranking import rank_and_position, share_of_total, tile_of_position, top_k
from mercato.plans.facts import (
    arrived_orders,
    by_order,
    categorised_products,
    delivered_orders,
    items_per_seller_order,
    review_stats_per_order,
)
from mercato.plans.reviews import dedupe_reviews
from mercato.sources.marketplace import Marketplace

TIERS = ("Green", "Yellow", "Red")


def classify_sellers(metrics: DataFrame, green: tuple[float, float] = (4.0, 10), yellow: tuple[float, float] = (3.0, 20)) -> DataFrame:
    """Add `health_status` from the rounded score and late rate: Green if score >= 4.00 and
    late <= 10, else Yellow if score >= 3.00 and late <= 20, else Red (a NULL score is Red)."""
    s, late = F.col("avg_review_score"), F.col("late_delivery_pct")
    status = (
        F.when((s >= F.lit(green[0])) & (late <= F.lit(green[1])), F.lit(TIERS[0]))
        .when((s >= F.lit(yellow[0])) & (late <= F.lit(yellow[1])), F.lit(TIERS[1]))
        .otherwise(F.lit(TIERS[2]))
    )
    return metrics.withColumn("health_status", status)


def tier_order() -> Column:
    return F.when(F.col("health_status") == TIERS[0], 1).when(F.col("health_status") == TIERS[1], 2).otherwise(3)


def _seller_order_reviews(orders: DataFrame, m: Marketplace) -> DataFrame:
    """(seller, order) pairs of the given orders with item rows, price sum and review stats."""
    return (
        items_per_seller_order(m.order_items)
        .join(orders, "order_id")
        .join(review_stats_per_order(m.order_reviews), "order_id", "left")
        .withColumn("w", F.coalesce(F.col("r_rows"), F.lit(1)))
    )


def _fan_out_measures() -> list[Column]:
    n, w = F.col("n_items"), F.col("w")
    return [
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("price_sum") * w).alias("revenue"),
        F.sum(n * w).alias("rows"),
        F.sum(n * F.col("r_sum")).alias("score_sum"),
        F.sum(n * F.col("r_scored")).alias("scored"),
        F.sum(F.when(F.col("late"), n * w).otherwise(0)).alias("late_rows"),
    ]


def _health_columns() -> list[Column]:
    return [
        F.col("orders").cast("long").alias("total_orders"),
        money("revenue").alias("total_revenue"),
        ratio("score_sum", "scored").alias("avg_review_score"),
        percent("late_rows", "orders").alias("late_delivery_pct"),
    ]


def seller_metrics(m: Marketplace, min_orders: int = 10) -> DataFrame:
    """Per seller with at least `min_orders` arrived orders: orders, revenue, mean review score
    and late rate, with the source's review fan-out.

    Revenue counts an item once per review row of its order, and the late rate divides late
    item x review rows by distinct orders, so it can exceed 100.
    """
    pairs = _seller_order_reviews(arrived_orders(m).select("order_id", "late"), m)
    per_seller = pairs.groupBy("seller_id").agg(*_fan_out_measures()).where(F.col("orders") >= min_orders)
    return per_seller.join(m.sellers.select("seller_id", "seller_state"), "seller_id").select(
        "seller_id", "seller_state", *_health_columns()
    )


def seller_health_detail(m: Marketplace, min_orders: int = 10) -> DataFrame:
    """Every qualifying seller with tier and revenue rank (ties share a rank, gaps follow)."""
    ranked = rank_and_position(classify_sellers(seller_metrics(m, min_orders)), "total_revenue", ["seller_id"])
    return ranked.select(
        "seller_id",
        "seller_state",
        "total_orders",
        "total_revenue",
        "avg_review_score",
        "late_delivery_pct",
        "health_status",
        F.col("_rank").alias("revenue_rank"),
    )


def seller_health_summary_of(detail: DataFrame) -> DataFrame:
    """Per tier of a detail table: seller count, unweighted means of the rounded values, and tier revenue."""
    per_tier = detail.groupBy("health_status").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_orders").alias("orders"),
        F.sum("total_revenue").alias("revenue"),
        F.sum("avg_review_score").alias("score_sum"),
        F.count("avg_review_score").alias("scored"),
        F.sum("late_delivery_pct").alias("late_sum"),
    )
    return per_tier.select(
        "health_status",
        F.col("n").cast("long").alias("seller_count"),
        ratio("orders", "n", 1).alias("avg_orders"),
        ratio("revenue", "n").alias("avg_revenue"),
        ratio("score_sum", "scored").alias("avg_review"),
        ratio("late_sum", "n").alias("avg_late_pct"),
        money("revenue").alias("total_group_revenue"),
    ).orderBy(tier_order())


def seller_health_summary(m: Marketplace, min_orders: int = 10, scored: DataFrame | None = None) -> DataFrame:
    """Per health tier, ordered Green, Yellow, Red. `scored` is the `seller_health_detail` of the same tables, if at hand."""
    return seller_health_summary_of(classify_sellers(seller_metrics(m, min_orders)) if scored is None else scored)


def health_tier_revenue_share(m: Marketplace, min_orders: int = 10) -> DataFrame:
    """Each tier's share of the revenue of all scored sellers."""
    per_tier = classify_sellers(seller_metrics(m, min_orders)).groupBy("health_status").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_revenue").alias("revenue")
    )
    return per_tier.select(
        "health_status",
        F.col("n").cast("long").alias("seller_count"),
        money("revenue").alias("tier_revenue"),
        percent("revenue", share_of_total("revenue")).alias("revenue_share_pct"),
    ).orderBy(tier_order())


def seller_action_list(m: Marketplace, min_orders: int = 10, tiles: int = 10) -> DataFrame:
    """Scored sellers with independent flags: investigate (Red), monitor (Yellow) and protect
    (first of `tiles` revenue groups, ties by seller_id)."""
    scored = classify_sellers(seller_metrics(m, min_orders))
    ranked = rank_and_position(scored, "total_revenue", ["seller_id"])
    return ranked.select(
        "seller_id",
        "seller_state",
        "total_orders",
        "total_revenue",
        "avg_review_score",
        "late_delivery_pct",
        "health_status",
        F.col("_rank").alias("revenue_rank"),
        (F.col("health_status") == TIERS[2]).alias("investigate"),
        (F.col("health_status") == TIERS[1]).alias("monitor"),
        (tile_of_position("_position", "_total", tiles) == 1).alias("protect"),
    )


def seller_health_by_month(m: Marketplace, min_orders: int = 10) -> DataFrame:
    """Seller health per seller and purchase month, with the same rules as seller_metrics."""
    pairs = _seller_order_reviews(arrived_orders(m).select("order_id", "month", "late"), m)
    per_cell = (
        pairs.groupBy("seller_id", "month")
        .agg(*_fan_out_measures())
        .where(F.col("orders") >= min_orders)
        .join(m.sellers.select("seller_id"), "seller_id", "left_semi")
    )
    return classify_sellers(per_cell.select("seller_id", "month", *_health_columns()))


def seller_health_transitions(m: Marketplace, min_orders: int = 10) -> DataFrame:
    """Each seller's change of health tier from one rated month to its next rated month.

    A month is rated when the seller had at least `min_orders` arrived orders in it (see
    `seller_health_by_month`); orders without a purchase month cannot be placed in time. `direction` is 'worse' (towards Red), 'better' or 'same', so
    sellers sliding from Green to Yellow can be flagged before they turn Red. The window is
    partitioned by seller over that seller's rated months, a set bounded by the calendar.
    """
    monthly = seller_health_by_month(m, min_orders).where(F.col("month").isNotNull()).select(
        "seller_id", "month", "health_status"
    )
    w = Window.partitionBy("seller_id").orderBy("month")
    rank = tier_order()
    steps = monthly.select(
        "seller_id",
        F.lag("month").over(w).alias("prev_month"),
        "month",
        F.lag("health_status").over(w).alias("prev_health_status"),
        "health_status",
        (rank - F.lag(rank).over(w)).alias("_step"),
    ).where(F.col("prev_month").isNotNull())
    direction = F.when(F.col("_step") > 0, "worse").when(F.col("_step") < 0, "better").otherwise("same")
    return steps.select("seller_id", "prev_month", "month", "prev_health_status", "health_status",
                        direction.alias("direction"))


def seller_metrics_order_grain(m: Marketplace, min_orders: int = 10) -> DataFrame:
    """Seller health without review fan-out: each item counts once, each order keeps one review."""
    kept = dedupe_reviews(m.order_reviews, "order_id").select("order_id", "review_score")
    pairs = (
        items_per_seller_order(m.order_items)
        .join(arrived_orders(m).select("order_id", "late"), "order_id")
        .join(kept, "order_id", "left")
    )
    per_seller = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("price_sum").alias("revenue"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("scored"),
        F.count(F.when(F.col("late"), 1)).alias("late_orders"),
    ).where(F.col("orders") >= min_orders)
    metrics = per_seller.join(m.sellers.select("seller_id", "seller_state"), "seller_id").select(
        "seller_id",
        "seller_state",
        F.col("orders").cast("long").alias("total_orders"),
        money("revenue").alias("total_revenue"),
        ratio("score_sum", "scored").alias("avg_review_score"),
        percent("late_orders", "orders").alias("late_delivery_pct"),
    )
    return classify_sellers(metrics)


def seller_ranking(m: Marketplace, min_orders: int = 10, n: int = 20, grain: str = "item") -> DataFrame:
    """The first `n` sellers by delivered revenue, with revenue rank and quartile over all
    sellers having at least `min_orders` delivered orders.

    With `grain="item"` every review row of an order repeats its items (the source's
    definition) and avg_order_value is a mean item price. With `grain="order"` each order
    keeps one review, items count once and avg_order_value is revenue per order.

    Only the top `n` rows are ranked: every seller ranked above one of them is itself among
    them, so ranks within that prefix equal global ranks, and the quartile needs only the
    number of qualifying sellers.
    """
    orders = delivered_orders(m).select("order_id", F.lit(None).cast("boolean").alias("late"))
    if grain == "item":
        pairs = _seller_order_reviews(orders, m)
        per_seller = pairs.groupBy("seller_id").agg(*_fan_out_measures())
        avg_value = ratio("revenue", "rows")
    else:
        kept = review_stats_per_order(dedupe_reviews(m.order_reviews, "order_id"))
        pairs = items_per_seller_order(m.order_items).join(orders, "order_id").join(kept, "order_id", "left")
        per_seller = pairs.groupBy("seller_id").agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("price_sum").alias("revenue"),
            F.sum(F.col("n_items") * F.col("r_sum")).alias("score_sum"),
            F.sum(F.col("n_items") * F.col("r_scored")).alias("scored"),
        )
        avg_value = ratio("revenue", "orders")
    kept_sellers = (
        per_seller.where(F.col("orders") >= min_orders)
        .join(m.sellers.select("seller_id", "seller_state"), "seller_id")
        .select(
            "seller_id",
            "seller_state",
            money("revenue").alias("total_revenue"),
            F.col("orders").cast("long").alias("total_orders"),
            avg_value.alias("avg_order_value"),
            ratio("score_sum", "scored").alias("avg_review_score"),
        )
    )
    # Written once: both the count and the top rows read it.
    kept_sellers = kept_sellers.checkpoint()
    total = kept_sellers.agg(F.count(F.lit(1))).scalar()
    head = top_k(kept_sellers, n, [F.col("total_revenue").desc(), F.col("seller_id").asc()]).withColumn(
        "_total", total)
    by_value = Window.orderBy(F.col("total_revenue").desc())
    by_position = Window.orderBy(F.col("total_revenue").desc(), F.col("seller_id").asc())
    return head.select(
        "seller_id",
        "seller_state",
        "total_revenue",
        "total_orders",
        "avg_order_value",
        "avg_review_score",
        F.rank().over(by_value).cast("long").alias("revenue_rank"),
        tile_of_position(F.row_number().over(by_position), "_total", 4).alias("revenue_quartile"),
    ).orderBy("revenue_rank", "seller_id")


def red_seller_removal_impact(m: Marketplace, min_orders: int = 10) -> DataFrame:
    """Per product category, what removing all Red sellers would change: revenue, products on offer, late orders and review scores.

    Over items of arrived orders. `products_lost` are those that only Red sellers sold. Late
    share and mean score are over distinct orders, each with the one review kept for it, and
    `_after` leaves out the items of Red sellers. What counts distinct orders and what counts
    distinct products are grouped together, so the items are read and shuffled once for both.
    """
    red = classify_sellers(seller_metrics(m, min_orders)).where(F.col("health_status") == TIERS[2]).select("seller_id", F.lit(True).alias("red"))
    scores = dedupe_reviews(m.order_reviews, "order_id").select("order_id", "review_score")
    orders = arrived_orders(m).select("order_id", F.coalesce("late", F.lit(False)).alias("late")).join(scores, "order_id", "left")
    sold = m.order_items.select("order_id", "product_id", "seller_id", "price").join(categorised_products(m), "product_id").join(red, "seller_id", "left")
    items = by_order(sold.select("order_id", "product_id", "category", "price", F.coalesce("red", F.lit(False)).alias("red"))).join(orders, "order_id")
    grains = F.array(
        F.struct(F.lit(True).alias("is_order"), F.col("order_id").alias("id"), "price", "late", "review_score"),
        F.struct(F.lit(False).alias("is_order"), F.col("product_id").alias("id"), F.lit(None).alias("price"), F.lit(None).alias("late"), F.lit(None).alias("review_score")),
    )
    each = items.select("category", "red", F.inline(grains)).groupBy("category", "is_order", "id").agg(
        F.sum("price").alias("revenue"), F.sum(F.when(F.col("red"), F.col("price"))).alias("red_revenue"),
        F.bool_and("red").alias("lost"), F.max("late").alias("late"), F.max("review_score").alias("score"))
    order, stays = F.col("is_order"), F.col("is_order") & ~F.col("lost")
    per_category = each.groupBy("category").agg(
        F.sum("revenue").alias("revenue"), F.coalesce(F.sum("red_revenue"), F.lit(0)).alias("red_revenue"),
        F.count_if(~order).alias("products"), F.count_if(~order & F.col("lost")).alias("products_lost"),
        F.count_if(order).alias("orders"), F.count_if(order & F.col("late")).alias("late"),
        F.count_if(stays).alias("orders_after"), F.count_if(stays & F.col("late")).alias("late_after"),
        F.sum("score").alias("score"), F.count("score").alias("scored"),
        F.sum(F.when(stays, F.col("score"))).alias("score_after"), F.count(F.when(stays, F.col("score"))).alias("scored_after"))
    return per_category.select(
        "category", money("revenue").alias("revenue"), money("red_revenue").alias("red_revenue"),
        percent("red_revenue", "revenue").alias("red_revenue_pct"), "products", "products_lost",
        percent("late", "orders").alias("late_pct"), percent("late_after", "orders_after").alias("late_pct_after"),
        ratio("score", "scored").alias("avg_review_score"), ratio("score_after", "scored_after").alias("avg_review_after"))
