"""A stored order table that later exports are merged into, and what each merge changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.expressions import is_delivered, month_of
from mercato.plans.facts import items_per_order
from mercato.sources.io import read_table_version, write_table
from mercato.sources.tables import latest_version


def order_changes(stored: DataFrame, export: DataFrame, items: DataFrame) -> DataFrame:
    """Per purchase month, what merging `export` into `stored` does. Both have one row per order_id.

    An order is inserted if `stored` lacks it, and changed if any column differs; NULL equals
    NULL. Only months with such an order are returned, with the price of all items of the month's delivered
    orders before and after. An order whose purchase moves to another month leaves the one and joins the other.
    """
    columns = [c for c in export.columns if c != "order_id"]
    both = stored.select("order_id", F.struct(*columns).alias("old")).join(
        export.select("order_id", F.struct(*columns).alias("new")), "order_id", "full_outer"
    ).join(items_per_order(items).select("order_id", "price_sum"), "order_id", "left")
    old, merged = F.col("old"), F.coalesce("new", "old")
    inserted = old.isNull()
    changed = F.col("new").isNotNull() & old.isNotNull() & ~F.col("new").eqNullSafe(old)

    def revenue(order: Column) -> Column:
        return F.when(is_delivered(order["order_status"]), F.col("price_sum"))

    def side(order: Column, **values: Column) -> Column:
        kinds = {"inserted": "long", "changed": "long", "before": "decimal(38,2)", "after": "decimal(38,2)"}
        given = [values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in kinds.items()]
        return F.struct(month_of(order["order_purchase_timestamp"]).alias("month"), *given)

    sides = F.array(side(old, before=revenue(old)), side(merged, inserted=inserted, changed=changed, after=revenue(merged)))
    none = F.lit(0).cast("decimal(38,2)")
    return both.select(F.inline(sides)).groupBy("month").agg(
        F.sum("inserted").alias("inserted"),
        F.sum("changed").alias("changed"),
        F.coalesce(F.sum("before"), none).cast("decimal(38,2)").alias("revenue_before"),
        F.coalesce(F.sum("after"), none).cast("decimal(38,2)").alias("revenue_after"),
    ).where((F.col("inserted") > 0) | (F.col("changed") > 0))


def merge_order_export(export: DataFrame, items: DataFrame, path: str) -> DataFrame:
    """Merge a later export of the orders into the order table at `path`, and return `order_changes`.

    Orders of the export replace those stored under the same id; all others stay. The merged
    table is a new version, so readers see either the one before or all of this one. An export
    that changes nothing writes nothing.
    """
    spark = export.sparkSession
    found = latest_version(spark, path) is not None
    stored = read_table_version(spark, path, export.schema) if found else spark.createDataFrame([], export.schema)
    report = order_changes(stored, export, items).checkpoint()  # one row per month
    if not report.isEmpty():
        write_table(export.unionByName(stored.join(export.select("order_id"), "order_id", "left_anti")), path)
    return report
