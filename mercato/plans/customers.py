"""Customer analyses: repeat purchases, frequency cohorts, lifetime value and retention.

A person is `customer_unique_id`; `customer_id` is only the customer record of one order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.expressions import SECONDS_PER_DAY, count_when, first_match, money, month_index, month_of, percent, ratio, seconds_between
from mercato.operators.ranking import share_of_total
from mercato.plans.facts import delivered_orders, items_per_order
from mercato.plans.reviews import delay_status
from mercato.sources.marketplace import Marketplace

SINGLE = "1 order"


def _person_orders(m: Marketplace) -> DataFrame:
    """Delivered orders with their person."""
    return delivered_orders(m).select("order_id", "customer_id", "order_purchase_timestamp").join(
        m.customers.select("customer_id", "customer_unique_id"), "customer_id"
    )


def repeat_customer_rate(m: Marketplace) -> DataFrame:
    """Persons with more than one delivered order and with exactly one.

    A NULL person forms one group that counts as repeat or single but not in total_customers.
    """
    per_person = _person_orders(m).groupBy("customer_unique_id").agg(F.count("order_id").alias("n"))
    summary = per_person.agg(
        F.count("customer_unique_id").alias("total"),
        count_when(F.col("n") > 1).alias("repeat"),
        count_when(F.col("n") == 1).alias("single"),
    )
    return summary.select(
        F.col("total").cast("long").alias("total_customers"),
        F.col("repeat").cast("long").alias("repeat_customers"),
        percent("repeat", "total").alias("repeat_rate_pct"),
        F.col("single").cast("long").alias("single_customers"),
        percent("single", "total").alias("single_rate_pct"),
    )


def person_spend(m: Marketplace, grain: str = "item") -> DataFrame:
    """Per person (NULL is one group) over delivered orders with items: the count `n` that
    decides the segment, `total_spent` and `person_avg`, both rounded to 2 places.

    With `grain="item"` (the source's definition) n counts item rows, so one two-item order
    counts 2 and person_avg is the mean item price. With `grain="order"` n counts orders.
    """
    per_order = items_per_order(m.order_items).join(_person_orders(m), "order_id")
    per_person = per_order.groupBy("customer_unique_id").agg(
        F.sum("n_items").alias("items"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("price_sum").alias("spent"),
    )
    n = F.col("items") if grain == "item" else F.col("orders")
    return per_person.select(
        "customer_unique_id",
        n.alias("n"),
        money("spent").alias("total_spent"),
        ratio("spent", n).alias("person_avg"),
    )


def customer_frequency_cohorts(m: Marketplace, grain: str = "item", cap: int = 4) -> DataFrame:
    """Persons segmented by purchase count: size, share, mean lifetime spend and mean price.

    Persons with `cap` purchases or more are one segment.
    """
    segment = first_match([(F.col("n") == 1, SINGLE), *((F.col("n") == k, f"{k} orders") for k in range(2, cap))], f"{cap}+ orders")
    per_segment = person_spend(m, grain).groupBy(segment.alias("frequency_segment")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_spent").alias("spent"),
        F.sum("person_avg").alias("avg_sum"),
    )
    return per_segment.select(
        "frequency_segment",
        F.col("customers").cast("long").alias("customers"),
        percent("customers", share_of_total("customers")).alias("pct_of_customers"),
        ratio("spent", "customers").alias("avg_lifetime_value"),
        ratio("avg_sum", "customers").alias("avg_order_value"),
    ).orderBy("frequency_segment")


def loyalty_value_multiple(m: Marketplace) -> DataFrame:
    """Each frequency segment's lifetime value and mean price relative to the '1 order' segment."""
    cohorts = customer_frequency_cohorts(m)
    w = Window.partitionBy()
    one = F.col("frequency_segment") == F.lit(SINGLE)
    base_ltv = F.max(F.when(one, F.col("avg_lifetime_value"))).over(w)
    base_price = F.max(F.when(one, F.col("avg_order_value"))).over(w)
    return cohorts.select(
        "*",
        ratio("avg_lifetime_value", base_ltv).alias("ltv_multiple"),
        ratio("avg_order_value", base_price).alias("price_multiple"),
    ).orderBy("frequency_segment")


def loyal_ltv_multiple(m: Marketplace) -> DataFrame:
    """One value: mean total spend of persons with two or more delivered item rows over that of
    persons with one, from the rounded per-person spend."""
    return loyal_multiple_of(person_spend(m))


def loyal_multiple_of(spend: DataFrame) -> DataFrame:
    """`loyal_ltv_multiple` of a table of persons with their item rows `n` and `total_spent`."""
    agg = spend.agg(
        F.sum(F.when(F.col("n") >= 2, F.col("total_spent"))).alias("loyal_sum"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("loyal_n"),
        F.sum(F.when(F.col("n") == 1, F.col("total_spent"))).alias("single_sum"),
        F.count(F.when(F.col("n") == 1, 1)).alias("single_n"),
    )
    loyal = F.try_divide(F.col("loyal_sum").cast("decimal(24,2)"), F.col("loyal_n").cast("decimal(20,0)"))
    single = F.try_divide(F.col("single_sum").cast("decimal(24,2)"), F.col("single_n").cast("decimal(20,0)"))
    # Both means keep ten places, so the quotient is rounded once.
    loyal, single = loyal.cast("decimal(24,10)"), single.cast("decimal(24,10)")
    return agg.select(F.round(F.try_divide(loyal, single), 2).cast("decimal(38,2)").alias("value"))


def person_lifetime_value(m: Marketplace) -> DataFrame:
    """One row per (non-NULL) person with delivered orders: orders, customer records, items,
    spend, freight, and first and last purchase time."""
    orders = _person_orders(m).where(F.col("customer_unique_id").isNotNull())
    per_order = orders.join(items_per_order(m.order_items), "order_id", "left")
    return per_order.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.count_distinct("customer_id").cast("long").alias("customer_records"),
        F.coalesce(F.sum("n_items"), F.lit(0)).cast("long").alias("items"),
        F.coalesce(F.sum("price_sum"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.coalesce(F.sum("freight_sum"), F.lit(0)).cast("decimal(38,2)").alias("freight"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )


def monthly_cohort_retention(m: Marketplace) -> DataFrame:
    """Persons grouped by the month of their first delivered purchase, and the share of each
    cohort that buys again in each later month."""
    activity = (
        _person_orders(m)
        .where(F.col("customer_unique_id").isNotNull())
        .select("customer_unique_id", month_of("order_purchase_timestamp").alias("month"))
        .distinct()
    )
    person = Window.partitionBy("customer_unique_id")
    with_cohort = activity.withColumn("cohort_month", F.min("month").over(person))
    cells = with_cohort.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active"))
    sizes = cells.where(F.col("cohort_month") == F.col("month")).select(
        "cohort_month", F.col("active").alias("size")
    )
    return cells.join(sizes, "cohort_month").select(
        "cohort_month",
        (month_index("month") - month_index("cohort_month")).cast("int").alias("month_offset"),
        F.col("size").cast("long").alias("cohort_size"),
        F.col("active").cast("long").alias("active_persons"),
        percent("active", "size").alias("retention_pct"),
    )


def approx_monthly_distinct_persons(m: Marketplace, rsd: float = 0.01) -> DataFrame:
    """Exact delivered orders and approximate distinct persons per purchase month.

    HyperLogLog++ sketches merge across partitions in constant memory per month.
    """
    orders = _person_orders(m).withColumn("month", month_of("order_purchase_timestamp"))
    return orders.groupBy("month").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.approx_count_distinct("customer_unique_id", rsd).cast("long").alias("persons"),
    ).orderBy("month")


def return_by_delay(m: Marketplace) -> DataFrame:
    """How many persons have bought again within so many days, by how late their first order came.

    Days run from the first order's delivery to the next purchase after it. Persons who haven't
    returned count for as long as they have been observed, up to the latest purchase of all orders:
    `at_risk` persons were observed to this day without returning earlier, and `return_pct` is the share that will have
    returned by then, estimated from every day's returns among those at risk (Kaplan-Meier).
    Only days with a return have a row.
    """
    bought, delivered = "order_purchase_timestamp", "order_delivered_customer_date"
    orders = delivered_orders(m).select("order_id", "customer_id", bought, delivered, "order_estimated_delivery_date").join(
        m.customers.select("customer_id", "customer_unique_id"), "customer_id")
    first = orders.where(F.col(delivered).isNotNull()).groupBy("customer_unique_id").agg(
        F.min(F.struct(bought, "order_id", F.col(delivered).alias("arrived"), F.col("order_estimated_delivery_date").alias("due"))).alias("first")
    ).select("customer_unique_id", "first.arrived", seconds_between("first.due", "first.arrived").alias("delay_sec"))
    persons = orders.select("customer_unique_id", bought).join(first, "customer_unique_id").groupBy("customer_unique_id").agg(
        F.first("arrived").alias("arrived"), F.first(delay_status()).alias("delivery_status"),
        F.min(F.when(F.col(bought) > F.col("arrived"), F.col(bought))).alias("again"))
    until = F.coalesce("again", m.orders.agg(F.max(bought)).scalar())
    per_day = persons.withColumn("until", until).where("arrived <= until").groupBy(
        "delivery_status", F.floor(seconds_between("arrived", "until") / SECONDS_PER_DAY).cast("int").alias("day")
    ).agg(F.count(F.lit(1)).alias("persons"), F.count("again").alias("returned"))
    # One row for each bucket and day from here on.
    days = Window.partitionBy("delivery_status").orderBy("day")
    at_risk = per_day.withColumn("at_risk", F.sum("persons").over(days.rowsBetween(0, Window.unboundedFollowing)))
    stayed = F.product(1 - F.col("returned") / F.col("at_risk")).over(days)
    return at_risk.withColumn("return_pct", 100 * (1 - stayed)).where("returned > 0").select(
        "delivery_status", "day", "at_risk", "returned", "return_pct")
