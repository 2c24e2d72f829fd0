"""The nine headline dashboard figures as (metric, value) rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.expressions import count_when, is_arrived, is_delivered, money, month_of, percent, ratio, to_month
from mercato.plans.customers import loyal_multiple_of
from mercato.plans.facts import by_order
from mercato.plans.revenue import concentration_of, growth_of
from mercato.sources.marketplace import Marketplace

KPI_METRICS = (
    "total_gmv",
    "avg_order_value",
    "delivered_orders",
    "on_time_rate_pct",
    "top_decile_revenue_pct",
    "peak_mom_growth_pct",
    "revenue_multiple",
    "repeat_rate_pct",
    "loyal_ltv_multiple",
)


def order_facts(m: Marketplace) -> DataFrame:
    """One row per order, also where only its items or only the order itself are known.

    `n_items`, `price_sum` and the revenue of each of its sellers come from its items; `known`
    tells whether the order's customer record exists.
    """
    baskets = by_order(m.order_items).groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("revenue")
    ).groupBy("order_id").agg(
        F.sum("n").alias("n_items"), F.sum("revenue").alias("price_sum"), F.collect_list(F.struct("seller_id", "revenue")).alias("sellers"))
    orders = m.orders.select(
        "order_id", "customer_id", month_of("order_purchase_timestamp").alias("month"), is_delivered().alias("delivered"), is_arrived().alias("arrived"),
        (F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date")).alias("on_time"),
    ).join(m.customers.select("customer_id", "customer_unique_id", F.lit(True).alias("known")), "customer_id", "left").drop("customer_id")
    return baskets.join(orders, "order_id", "full_outer")


def kpi_scorecard(m: Marketplace, start: str = "2017-01-01", end: str = "2018-08-01",
                  base: str = "2017-01-01", target: str = "2018-04-01") -> DataFrame:
    """Headline figures, equal to those of the revenue, delivery, seller and customer analyses.

    The tables are read once and reduced to a row per order, which is stored; all figures come from that.
    """
    facts = order_facts(m).checkpoint()
    delivered = facts.where("delivered")
    sold = delivered.where(F.col("n_items") > 0)

    def revenue_in(month: str) -> Column:
        return money(F.coalesce(F.sum(F.when(F.col("delivered") & (F.col("month") == to_month(month)), F.col("price_sum"))), F.lit(0)))

    totals = facts.agg(
        F.sum("price_sum").alias("total_gmv"),
        ratio(F.sum(F.col("n_items") * F.col("price_sum")), F.sum("n_items")).alias("avg_order_value"),
        F.count_if("delivered").alias("delivered_orders"),
        percent(count_when(F.col("arrived") & F.col("on_time")), F.count_if("arrived")).alias("on_time_rate_pct"),
        ratio(revenue_in(target), revenue_in(base)).alias("revenue_multiple"),
    )
    per_seller = sold.select(F.inline("sellers")).groupBy("seller_id").agg(F.sum("revenue").alias("revenue"))
    months = sold.where(F.col("month").between(to_month(start), to_month(end))).groupBy("month").agg(money(F.sum("price_sum")).alias("revenue"))
    persons = delivered.where("known").groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("n_items").alias("n"), money(F.sum("price_sum")).alias("total_spent"))
    repeat = persons.agg(percent(F.count_if(F.col("orders") > 1), F.count("customer_unique_id")).alias("value"))
    figures = {
        "top_decile_revenue_pct": concentration_of(per_seller).where(F.col("seller_group") == "Top 10%").agg(F.max("revenue_pct")),
        "peak_mom_growth_pct": growth_of(months).agg(F.max("mom_growth_pct")),
        "repeat_rate_pct": repeat,
        "loyal_ltv_multiple": loyal_multiple_of(persons.where(F.col("n") > 0)),
    }
    kind = "decimal(38,2)"
    rows = [totals.select(F.inline(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast(kind).alias("value")) for c in totals.columns])))]
    rows += [df.toDF("value").select(F.lit(name).alias("metric"), F.col("value").cast(kind)) for name, df in figures.items()]
    place = F.array_position(F.lit(list(KPI_METRICS)), F.col("metric"))
    return reduce(DataFrame.unionByName, rows).orderBy(place)
