"""Data audits: key and relationship checks the storage does not enforce, orphan counts,
row counts, and profiles of order status and lifecycle dates.

Table names in the output are the names the tables are stored under (`shop_orders` for
orders). Every check is one aggregation or anti join per table; the per-table results are
single rows combined with `unionByName`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.expressions import is_delivered, month_of, percent
from mercato.operators.ranking import share_of_total
from mercato.sources.marketplace import Marketplace
from mercato.sources.schema import FOREIGN_KEYS, TABLES


def stored_name(table: str) -> str:
    return TABLES[table].stem


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_violations(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row: rows with any key column NULL, and surplus rows among complete keys
    (rows minus distinct keys, so exact repeats count too)."""
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("c"))
    return per_key.agg(
        F.sum(F.when(~complete, F.col("c")).otherwise(0)).alias("null_keys"),
        F.sum(F.when(complete, F.col("c") - 1).otherwise(0)).alias("duplicate_keys"),
    ).select(
        F.coalesce("null_keys", F.lit(0)).cast("long").alias("null_keys"),
        F.coalesce("duplicate_keys", F.lit(0)).cast("long").alias("duplicate_keys"),
    )


def primary_key_audit(m: Marketplace) -> DataFrame:
    """NULL and duplicated primary keys of the seven keyed tables."""
    rows = [
        key_violations(m.table(name), spec.key).select(F.lit(spec.stem).alias("table_name"), "*")
        for name, spec in TABLES.items()
        if spec.key
    ]
    return _union(rows)


def foreign_key_violations(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL `key` matches no parent key."""
    parent_key = parent_key or key
    parents = parent.select(F.col(parent_key).alias(key))
    return child.join(parents, key, "left_anti").where(F.col(key).isNotNull())


def relationship_report(m: Marketplace) -> DataFrame:
    """The six declared foreign keys, with the number of child rows that break each."""
    rows = []
    for name, child, column, parent in FOREIGN_KEYS:
        bad = foreign_key_violations(m.table(child).select(column), m.table(parent), column, TABLES[parent].key[0])
        rows.append(
            bad.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
                F.lit(name).alias("constraint_name"),
                F.lit(stored_name(child)).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(stored_name(parent)).alias("referenced_table"),
                "violations",
            )
        )
    return _union(rows)


def _orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows of `child` whose key matches no parent; a NULL key matches nothing, so it counts."""
    return child.select(key).join(parent.select(F.col(parent_key).alias(key)), key, "left_anti")


def relationship_orphans(m: Marketplace) -> list[DataFrame]:
    """For each declared foreign key, the keys of rows without a parent: the step that `relationship_report` and `integrity_checks` share."""
    return [_orphans(m.table(child), column, m.table(parent), TABLES[parent].key[0]) for _, child, column, parent in FOREIGN_KEYS]


def integrity_checks(m: Marketplace) -> DataFrame:
    """Seven orphan counts. Unlike the relationship report, a NULL child key is an orphan here."""
    checks = [
        ("items_without_order", _orphans(m.order_items, "order_id", m.orders, "order_id")),
        ("items_without_product", _orphans(m.order_items, "product_id", m.products, "product_id")),
        ("items_without_seller", _orphans(m.order_items, "seller_id", m.sellers, "seller_id")),
        ("payments_without_order", _orphans(m.order_payments, "order_id", m.orders, "order_id")),
        ("reviews_without_order", _orphans(m.order_reviews, "order_id", m.orders, "order_id")),
        ("orders_without_customer", _orphans(m.orders, "customer_id", m.customers, "customer_id")),
        (
            "untranslated_products",
            m.products.where(F.col("product_category_name").isNotNull())
            .select("product_category_name")
            .join(m.product_category_translation.select("product_category_name"), "product_category_name",
                  "left_anti"),
        ),
    ]
    return _union([
        df.agg(F.count(F.lit(1)).cast("long").alias("count")).select(F.lit(name).alias("check_name"), "count")
        for name, df in checks
    ])


# Labels of the row count report, in report order.
ROW_COUNT_LABELS = (
    ("customers", "customers"),
    ("orders", "orders"),
    ("order_items", "order_items"),
    ("order_payments", "order_payments"),
    ("order_reviews", "order_reviews"),
    ("products", "products"),
    ("sellers", "sellers"),
    ("product_category_translation", "category_translation"),
)


def table_row_counts(m: Marketplace) -> DataFrame:
    """Row counts of eight tables (geolocation is not listed)."""
    return _union([
        m.table(name).agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(label).alias("table_name"), "rows")
        for name, label in ROW_COUNT_LABELS
    ])


def order_status_breakdown(m: Marketplace) -> DataFrame:
    """Orders and share per status as stored, largest first."""
    counts = m.orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "order_status",
        F.col("n").cast("long").alias("total_orders"),
        percent("n", share_of_total("n")).alias("pct"),
    ).orderBy(F.col("total_orders").desc(), F.col("order_status").asc_nulls_first())


def order_date_coverage(m: Marketplace) -> DataFrame:
    """First and last purchase time and the number of calendar months with an order."""
    ts = F.col("order_purchase_timestamp")
    return m.orders.agg(
        F.min(ts).alias("first_order"),
        F.max(ts).alias("last_order"),
        F.count_distinct(month_of(ts)).cast("long").alias("months_covered"),
    )


def missing_dates_by_status(m: Marketplace) -> DataFrame:
    """Per status, orders lacking each lifecycle timestamp."""
    def missing(c: str):
        return F.count(F.when(F.col(c).isNull(), 1)).cast("long")

    return m.orders.groupBy("order_status").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        missing("order_approved_at").alias("missing_approved"),
        missing("order_delivered_carrier_date").alias("missing_carrier"),
        missing("order_delivered_customer_date").alias("missing_delivered"),
        missing("order_estimated_delivery_date").alias("missing_estimate"),
    ).orderBy(F.col("order_status").asc_nulls_first())


def order_lifecycle_anomalies(m: Marketplace) -> DataFrame:
    """One row per order and contradiction among its lifecycle timestamps and status.

    A comparison with a NULL side is no anomaly. Runs as a single map over orders.
    """
    p, a = F.col("order_purchase_timestamp"), F.col("order_approved_at")
    c, d = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    checks = [
        ("approved_before_purchase", a < p),
        ("carrier_before_approval", c < a),
        ("delivered_before_carrier", d < c),
        ("delivered_before_purchase", d < p),
        ("delivered_date_not_delivered", d.isNotNull() & ~F.coalesce(is_delivered(), F.lit(False))),
        ("delivered_without_date", F.coalesce(is_delivered(), F.lit(False)) & d.isNull()),
    ]
    found = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return m.orders.select("order_id", F.explode(found).alias("anomaly"), "order_status")
