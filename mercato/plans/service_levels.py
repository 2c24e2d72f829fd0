"""When a seller's deliveries fall short of the service level, and for how long."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from mercato.functions.expressions import is_arrived, is_late, percent
from mercato.plans.facts import by_order
from mercato.sources.marketplace import Marketplace


def seller_sla_breaches(m: Marketplace, days: int = 90, min_orders: int = 10, max_late_pct: int = 20) -> DataFrame:
    """Periods in which more than `max_late_pct` percent of a seller's orders of the last `days` days came late.

    The share is taken at each time at which the seller has a delivery, over the orders delivered
    in the `days` days up to then, if there are `min_orders` or more. A breach lasts from the first such time above the
    limit to the next delivery time that isn't; `ended` is NULL while it goes on. `orders` and
    `late_orders` are those delivered during it. An order without an estimate is never late.

    Each order enters the moving total at its delivery and leaves it `days` days later. Running totals
    and runs are worked out within each seller's day first, and then over the days, so no task has
    to sort all orders of a large seller.
    """
    arrived = m.orders.where(is_arrived()).select(
        "order_id", F.col("order_delivered_customer_date").alias("at"), F.coalesce(is_late(), F.lit(False)).cast("long").alias("late"))
    served = by_order(m.order_items.select("order_id", "seller_id")).distinct().join(arrived, "order_id")

    def step(at: Column, sign: int, delivered: int) -> Column:
        """An order entering or leaving the moving total; it is `delivered` as it enters."""
        return F.struct(at.alias("at"), F.lit(sign).alias("units"), (F.col("late") * sign).alias("late_units"),
                        F.lit(delivered).alias("orders"), (F.col("late") * delivered).alias("late_orders"))

    at = F.col("at")
    steps = served.select("seller_id", F.inline(F.array(step(at, 1, 1), step(at + F.make_dt_interval(F.lit(days)), -1, 0)))).groupBy(
        "seller_id", at.cast("date").alias("day"), "at").agg(*[F.sum(c).alias(c) for c in ("units", "late_units", "orders", "late_orders")])

    earlier_days = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = steps.groupBy("seller_id", "day").agg(F.sum("units").alias("units"), F.sum("late_units").alias("late_units")).select(
        "seller_id", "day", *[F.coalesce(F.sum(c).over(earlier_days), F.lit(0)).alias(f"{c}_before") for c in ("units", "late_units")])
    in_day = Window.partitionBy("seller_id", "day").orderBy("at")
    units, late = (F.col(f"{c}_before") + F.sum(c).over(in_day) for c in ("units", "late_units"))
    judged = steps.join(carried, ["seller_id", "day"]).select(
        "seller_id", "day", "at", "orders", "late_orders", units.alias("units"), late.alias("late_units")
    ).where("orders > 0").withColumn("breach", (F.col("units") >= min_orders) & (F.col("late_units") * 100 > F.col("units") * max_late_pct)
    ).withColumn("late_pct", percent("late_units", "units"))

    def in_runs(rows: DataFrame, window: WindowSpec, *keys: str) -> DataFrame:
        """Each longest run of rows alike in `breach` as one row, with its totals."""
        begins = F.coalesce(F.lag("breach").over(window) != F.col("breach"), F.lit(True))
        return rows.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(window)).groupBy(*keys, "run").agg(
            F.first("breach").alias("breach"), F.min("at").alias("at"), F.sum("orders").alias("orders"),
            F.sum("late_orders").alias("late_orders"), F.max("late_pct").alias("late_pct"))

    by_time = Window.partitionBy("seller_id").orderBy("at")
    runs = in_runs(in_runs(judged, in_day, "seller_id", "day"), by_time, "seller_id")
    return runs.withColumn("ended", F.lead("at").over(by_time)).where("breach").select(
        "seller_id", F.col("at").alias("started"), "ended", "orders", "late_orders", F.col("late_pct").alias("peak_late_pct"))
