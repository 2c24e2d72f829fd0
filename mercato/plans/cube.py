"""Every total of the dashboard's measures by month, product category and customer state."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.expressions import is_late, money, month_of, ratio
from mercato.plans.facts import by_order, categorised_products, delivered_orders
from mercato.sources.marketplace import Marketplace

DIMENSIONS = ("month", "category", "state")


def _at_every_level(cells: DataFrame) -> DataFrame:
    """Each row once for every subset of the dimensions, named in `level`; the columns outside it are NULL."""
    subsets = [s for n in range(len(DIMENSIONS) + 1) for s in combinations(DIMENSIONS, n)]
    types = {d: cells.schema[d].dataType for d in DIMENSIONS}
    levels = [
        F.struct(F.lit(",".join(s) or "all").alias("level"), *[(F.col(d) if d in s else F.lit(None).cast(types[d])).alias(d) for d in DIMENSIONS])
        for s in subsets
    ]
    return cells.select(*[c for c in cells.columns if c not in DIMENSIONS], F.inline(F.array(*levels)))


def sales_cube(m: Marketplace) -> DataFrame:
    """Revenue, orders, persons, sellers and late orders of delivered items for all eight subsets of month, category and state.

    Distinct persons and sellers of a total can't be added up from its parts, so each level counts
    its own. Orders can: an order has one month and one state, so it counts once for each of its
    categories where the category matters, and once where it doesn't. A NULL state is a state like any other.

    Items are first reduced to one row per person or seller and finest cell; only those rows
    are repeated for the levels.
    """
    sold = m.order_items.select("order_id", "product_id", "seller_id", "price").join(categorised_products(m), "product_id")
    orders = delivered_orders(m).select(
        "order_id", "customer_id", month_of("order_purchase_timestamp").alias("month"), F.coalesce(is_late(), F.lit(False)).cast("long").alias("late")
    ).join(m.customers.select("customer_id", "customer_unique_id", F.col("customer_state").alias("state")), "customer_id")
    per_seller = by_order(sold.drop("product_id")).groupBy("order_id", "category", "seller_id").agg(F.sum("price").alias("revenue"))
    in_order, in_category = (Window.partitionBy(*keys).orderBy("category", "seller_id") for keys in (["order_id"], ["order_id", "category"]))
    marked = per_seller.select(
        "*", (F.row_number().over(in_order) == 1).cast("long").alias("order_once"),
        (F.row_number().over(in_category) == 1).cast("long").alias("category_once"))
    late = F.col("late")
    nothing = [F.lit(0).alias(c) for c in ("orders", "late_orders", "category_orders", "late_category_orders")]
    members = marked.join(orders, "order_id").select(*DIMENSIONS, F.inline(F.array(
        F.struct(F.lit("seller").alias("kind"), F.col("seller_id").alias("id"), "revenue",
                 F.col("order_once").alias("orders"), (F.col("order_once") * late).alias("late_orders"),
                 F.col("category_once").alias("category_orders"), (F.col("category_once") * late).alias("late_category_orders")),
        F.struct(F.lit("person").alias("kind"), F.col("customer_unique_id").alias("id"), F.lit(0).cast(per_seller.schema["revenue"].dataType).alias("revenue"), *nothing),
    )))
    sums = [F.sum(c).alias(c) for c in ("revenue", "orders", "late_orders", "category_orders", "late_category_orders")]
    finest = members.groupBy(*DIMENSIONS, "kind", "id").agg(*sums)
    per_member = _at_every_level(finest).groupBy("level", *DIMENSIONS, "kind", "id").agg(*sums)
    totals = per_member.groupBy("level", *DIMENSIONS).agg(
        *sums, F.count_if(F.col("kind") == "person").alias("persons"), F.count_if(F.col("kind") == "seller").alias("sellers"))
    by_category = F.col("level").contains("category")
    return totals.select(
        "level", *DIMENSIONS, money("revenue").alias("revenue"),
        F.when(by_category, F.col("category_orders")).otherwise(F.col("orders")).alias("orders"), "persons", "sellers",
        F.when(by_category, F.col("late_category_orders")).otherwise(F.col("late_orders")).alias("late_orders"),
    ).withColumn("avg_order_value", ratio("revenue", "orders"))
