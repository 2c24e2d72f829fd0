"""Revenue analyses: headline totals, monthly trend and growth, categories, sellers, states.

Revenue is always the sum of item `price`; freight is reported separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.expressions import (
    month_of,
    money,
    percent,
    ratio,
    to_month,
)
from mercato.operators.ranking import rank_and_position, share_of_total, tile_of_position, top_k
from mercato.plans.facts import (
    by_order,
    categorised_products,
    delivered_items,
    delivered_orders,
    items_per_order,
)
from mercato.sources.marketplace import Marketplace


def revenue_overview(m: Marketplace, grain: str = "item") -> DataFrame:
    """Revenue, freight, orders and active sellers over every item row, whatever the status.

    With the default `grain="item"`, `avg_order_value` is the order total averaged once per
    item row, sum(n*T)/sum(n), as the source query computes it. With `grain="order"` it is
    revenue per order.
    """
    per_order = items_per_order(m.order_items)
    orders = per_order.agg(
        F.sum("price_sum").alias("total"),
        F.sum("freight_sum").alias("total_freight"),
        F.sum(F.col("n_items") * F.col("price_sum")).alias("weighted"),
        F.sum("n_items").alias("n_items"),
        F.count(F.lit(1)).alias("total_orders"),
    )
    active_sellers = m.order_items.agg(F.count_distinct("seller_id")).scalar()
    avg = ratio("weighted", "n_items") if grain == "item" else ratio("total", "total_orders")
    return orders.withColumn("active_sellers", active_sellers).select(
        money("total").alias("total"),
        money("total_freight").alias("total_freight"),
        avg.alias("avg_order_value"),
        F.col("total_orders").cast("long").alias("total_orders"),
        F.col("active_sellers").cast("long").alias("active_sellers"),
    )


def delivered_order_revenue(m: Marketplace, start: str | None = None, end: str | None = None) -> DataFrame:
    """One row per delivered order that has items: customer, month, price sum and item rows.

    `start`/`end` restrict to whole purchase months; the bound is written on the raw
    timestamp so that Parquet row groups outside the range are skipped.
    """
    orders = delivered_orders(m)
    ts = F.col("order_purchase_timestamp")
    if start is not None:
        orders = orders.where(ts >= to_month(start).cast("timestamp_ntz"))
    if end is not None:
        orders = orders.where(ts < F.add_months(to_month(end), 1).cast("timestamp_ntz"))
    orders = orders.select("order_id", "customer_id", month_of("order_purchase_timestamp").alias("month"))
    return items_per_order(m.order_items).join(orders, "order_id")


def monthly_revenue(m: Marketplace) -> DataFrame:
    """Revenue, orders and mean item price of delivered orders per purchase month."""
    return (
        delivered_order_revenue(m)
        .groupBy("month")
        .agg(F.sum("price_sum").alias("rev"), F.count(F.lit(1)).alias("orders"), F.sum("n_items").alias("n"))
        .select(
            "month",
            money("rev").alias("monthly_revenue"),
            F.col("orders").cast("long").alias("orders"),
            ratio("rev", "n").alias("avg_item_price"),
        )
        .orderBy("month")
    )


def revenue_growth(m: Marketplace, start: str = "2017-01-01", end: str = "2018-08-01", monthly: DataFrame | None = None) -> DataFrame:
    """Monthly delivered revenue in [start, end] (whole months) with the previous row's revenue,
    month-on-month growth and running total. Months without revenue are skipped, so the lag
    is by row; growth is NULL on the first row and when the previous revenue is zero. `monthly`
    is the `monthly_revenue` of the same tables, if at hand."""
    if monthly is not None:
        in_range = F.col("month").between(to_month(start), to_month(end))
        return growth_of(monthly.where(in_range).select("month", F.col("monthly_revenue").alias("revenue")))
    months = delivered_order_revenue(m, start, end).groupBy("month").agg(money(F.sum("price_sum")).alias("revenue"))
    return growth_of(months)


def growth_of(months: DataFrame) -> DataFrame:
    """`revenue_growth` of a table of months and their revenue."""
    w = Window.orderBy("month")
    prev = F.lag("revenue").over(w)
    return months.select(
        "month",
        "revenue",
        prev.cast("decimal(38,2)").alias("prev_month_revenue"),
        percent(F.col("revenue") - prev, prev).alias("mom_growth_pct"),
        money(F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias(
            "running_total"
        ),
    ).orderBy("month")


def revenue_growth_multiple(m: Marketplace, base: str = "2017-01-01", target: str = "2018-04-01") -> DataFrame:
    """Delivered revenue of the target month over that of the base month (0 when a month has none).

    The two months are ranges of the raw timestamp, so only row groups with orders of them are read.
    """
    b, t = to_month(base), to_month(target)
    bought = F.col("order_purchase_timestamp")
    first, second = ((bought >= x.cast("timestamp_ntz")) & (bought < F.add_months(x, 1).cast("timestamp_ntz")) for x in (b, t))
    per_order = delivered_order_revenue(m.replace(orders=m.orders.where(first | second)))
    sums = per_order.agg(
        F.sum(F.when(F.col("month") == b, F.col("price_sum"))).alias("b"),
        F.sum(F.when(F.col("month") == t, F.col("price_sum"))).alias("t"),
    )
    base_rev = money(F.coalesce(F.col("b"), F.lit(0)))
    target_rev = money(F.coalesce(F.col("t"), F.lit(0)))
    return sums.select(
        b.alias("base_month"),
        t.alias("target_month"),
        base_rev.alias("base_revenue"),
        target_rev.alias("target_revenue"),
        ratio(target_rev, base_rev).alias("multiple"),
    )


def peak_growth_months(m: Marketplace, start: str = "2017-01-01", end: str = "2018-08-01", n: int = 3) -> DataFrame:
    """The `n` months of the range with the largest month-on-month revenue growth."""
    growth = revenue_growth(m, start, end).where(F.col("mom_growth_pct").isNotNull())
    return top_k(
        growth.select("month", "revenue", "prev_month_revenue", "mom_growth_pct"),
        n,
        [F.col("mom_growth_pct").desc(), F.col("month").asc()],
    )


def top_categories(m: Marketplace, n: int = 10) -> DataFrame:
    """The `n` categories with most delivered revenue, with orders, mean item price and sellers.

    Items become one row per category and order, then one per category and seller, so orders
    and sellers are counted without a copy of every item for each count.
    """
    items = m.order_items.select("order_id", "product_id", "seller_id", "price").join(categorised_products(m), "product_id")
    per_order = by_order(items.drop("product_id")).join(delivered_orders(m).select("order_id"), "order_id", "left_semi").groupBy("category", "order_id").agg(
        F.sum("price").alias("rev"), F.count(F.lit(1)).alias("n"), F.collect_set("seller_id").alias("sellers"))
    once = F.coalesce(F.col("place") == 0, F.lit(True))  # an order's sums go with the first of its sellers
    per_seller = per_order.select("category", "rev", "n", F.posexplode_outer("sellers").alias("place", "seller_id")).groupBy("category", "seller_id").agg(
        F.sum(F.when(once, F.col("rev"))).alias("rev"), F.sum(F.when(once, F.col("n"))).alias("n"), F.count_if(once).alias("orders"))
    per_category = per_seller.groupBy("category").agg(
        F.sum("rev").alias("rev"), F.sum("n").alias("n"), F.sum("orders").alias("orders"), F.count("seller_id").alias("sellers"))
    out = per_category.select(
        "category",
        money("rev").alias("revenue"),
        F.col("orders").cast("long").alias("orders"),
        ratio("rev", "n").alias("avg_price"),
        F.col("sellers").cast("long").alias("sellers"),
    )
    return top_k(out, n, [F.col("revenue").desc(), F.col("category").asc()])


def category_monthly_revenue(m: Marketplace) -> DataFrame:
    """Delivered revenue per purchase month and category, with the category's share of the month."""
    orders = delivered_orders(m).select("order_id", month_of("order_purchase_timestamp").alias("month"))
    items = m.order_items.join(orders, "order_id").join(categorised_products(m), "product_id")
    per_cell = items.groupBy("month", "category").agg(
        F.sum("price").alias("rev"),
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
    )
    month_total = F.sum("rev").over(Window.partitionBy("month"))
    return per_cell.select(
        "month",
        "category",
        money("rev").alias("revenue"),
        F.col("items").cast("long").alias("items"),
        F.col("orders").cast("long").alias("orders"),
        percent("rev", month_total).alias("month_share_pct"),
    )


def seller_revenue(m: Marketplace) -> DataFrame:
    """Delivered revenue per seller_id (a NULL seller is one seller)."""
    return delivered_items(m).groupBy("seller_id").agg(F.sum("price").alias("revenue"))


def seller_concentration(m: Marketplace, tiles: int = 10) -> DataFrame:
    """Share of delivered revenue earned by the first of `tiles` seller groups versus the rest.

    Sellers are ordered by revenue descending, ties by seller_id, and cut into equal tiles
    (the first ones one larger); there is no order minimum.
    """
    return concentration_of(seller_revenue(m), tiles)


def concentration_of(per_seller: DataFrame, tiles: int = 10) -> DataFrame:
    """`seller_concentration` of a table of sellers and their revenue."""
    ranked = rank_and_position(per_seller, "revenue", ["seller_id"])
    grouped = ranked.withColumn(
        "seller_group",
        F.when(tile_of_position("_position", "_total", tiles) == 1, F.lit("Top 10%")).otherwise(F.lit("Bottom 90%")),
    )
    per_group = grouped.groupBy("seller_group").agg(
        F.count(F.lit(1)).alias("seller_count"),
        F.sum(money("revenue")).alias("group_rev"),
    )
    return per_group.select(
        "seller_group",
        F.col("seller_count").cast("long").alias("seller_count"),
        money("group_rev").alias("group_revenue"),
        percent("group_rev", share_of_total("group_rev")).alias("revenue_pct"),
    ).orderBy(F.col("revenue_pct").desc(), F.col("seller_group").asc())


def revenue_by_state(m: Marketplace, n: int = 10, grain: str = "item") -> DataFrame:
    """The `n` customer states with most delivered revenue.

    `avg_order_value` is the mean item price (`grain="item"`, as the source computes it) or
    revenue per order (`grain="order"`). States are grouped exactly as stored.
    """
    per_order = delivered_order_revenue(m).join(
        m.customers.select("customer_id", F.col("customer_state").alias("state")), "customer_id"
    )
    per_state = per_order.groupBy("state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("price_sum").alias("rev"),
        F.sum("n_items").alias("n"),
    )
    avg = ratio("rev", "n") if grain == "item" else ratio("rev", "orders")
    out = per_state.select(
        "state",
        F.col("orders").cast("long").alias("orders"),
        money("rev").alias("revenue"),
        avg.alias("avg_order_value"),
    )
    return top_k(out, n, [F.col("revenue").desc(), F.col("state").asc_nulls_first()])


def top_products(m: Marketplace, n: int = 20) -> DataFrame:
    """The `n` products with most item rows among delivered orders, with their item count.

    Counts are exact (partial counts per task, merged per product), which is within any
    error bound an approximate heavy-hitter sketch would give; the top `n` are taken with
    a distributed partial top-k.
    """
    counts = (
        delivered_items(m)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).cast("long").alias("items_estimate"))
    )
    return top_k(counts, n, [F.col("items_estimate").desc(), F.col("product_id").asc()])
