"""Payments: orders whose recorded payments differ from what their items cost, and how
customers pay month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from mercato.functions.expressions import money, month_of, percent, ratio
from mercato.plans.facts import by_order, categorised_products

from mercato.sources.marketplace import Marketplace


def payment_reconciliation(m: Marketplace) -> DataFrame:
    """Orders (in items or payments, any status) where payments differ from price plus freight.

    Exact repeated payment rows count once. Both sides are reduced to one row per order
    before the full outer join, so the join is between two order-keyed aggregates.
    """
    due = m.order_items.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("due"))
    paid = by_order(m.order_payments).distinct().groupBy("order_id").agg(
        F.sum("payment_value").alias("paid"), F.count(F.lit(1)).alias("payment_rows")
    )
    known = m.orders.select("order_id", F.lit(True).alias("has_order"))
    both = due.join(paid, "order_id", "full_outer").join(known, "order_id", "left")
    due_c = F.coalesce(F.col("due"), F.lit(0)).cast("decimal(38,2)")
    paid_c = F.coalesce(F.col("paid"), F.lit(0)).cast("decimal(38,2)")
    return both.where(due_c != paid_c).select(
        "order_id",
        due_c.alias("due"),
        paid_c.alias("paid"),
        (paid_c - due_c).cast("decimal(38,2)").alias("difference"),
        F.coalesce(F.col("payment_rows"), F.lit(0)).cast("long").alias("payment_rows"),
        F.coalesce(F.col("has_order"), F.lit(False)).alias("has_order"),
    )


def payment_mix_by_month(m: Marketplace) -> DataFrame:
    """Orders, payment rows and value per purchase month, payment type and instalment count,
    with each combination's share of the month's paid value.

    Exact repeated payment rows count once, as in `payment_reconciliation`. Payments are
    reduced to one row per (order, type, instalments) before the join with orders, and an
    order counts once per month even if its row is repeated. The share is a window over one
    month's combinations, a set bounded by the payment types and instalment counts.
    """
    per_order = by_order(m.order_payments).distinct().groupBy("order_id", "payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("payment_value").alias("value")
    )
    months = m.orders.select("order_id", month_of("order_purchase_timestamp").alias("month")).distinct()
    cells = per_order.join(months, "order_id").groupBy("month", "payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("rows").alias("rows"), F.sum("value").alias("value")
    )
    month_total = F.sum("value").over(Window.partitionBy("month"))
    return cells.select(
        "month",
        "payment_type",
        "payment_installments",
        F.col("orders").cast("long").alias("orders"),
        F.col("rows").cast("long").alias("payment_rows"),
        money("value").alias("payment_value"),
        percent("value", month_total).alias("value_share_pct"),
    ).orderBy(F.col("month").asc_nulls_first(), F.col("payment_type").asc_nulls_first(),
              F.col("payment_installments").asc_nulls_first())


def instalments_by_category(m: Marketplace) -> DataFrame:
    """Per product category, how much its orders are paid in instalments: orders, mean of each
    order's largest instalment count, share of orders paid in more than one instalment, paid
    value and mean paid value per order.

    Each (category, order) pair counts once; an order with items in two categories counts in
    both, with its whole payment. Exact repeated payment rows count once. Payments are reduced
    to one row per order before the join, so the join is between order-keyed rows.
    """
    items = m.order_items.select("order_id", "product_id").join(categorised_products(m), "product_id")
    pairs = by_order(items.select("category", "order_id")).distinct()
    per_order = by_order(m.order_payments).distinct().groupBy("order_id").agg(
        F.max("payment_installments").alias("instalments"), F.sum("payment_value").alias("paid")
    )
    per_category = pairs.join(per_order, "order_id").groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("instalments").alias("inst_sum"),
        F.count("instalments").alias("inst_n"),
        F.sum(F.when(F.col("instalments") > 1, 1).otherwise(0)).alias("multi"),
        F.sum("paid").alias("paid"),
    )
    return per_category.select(
        "category",
        F.col("orders").cast("long").alias("orders"),
        ratio("inst_sum", "inst_n").alias("avg_instalments"),
        percent("multi", "orders").alias("multi_instalment_pct"),
        money("paid").alias("paid_value"),
        ratio("paid", "orders").alias("avg_paid_per_order"),
    ).orderBy(F.col("orders").desc(), "category")
