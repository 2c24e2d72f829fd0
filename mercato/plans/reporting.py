"""Reporting outputs: the denormalised sales fact, seller health exports, and the full refresh.

Every written result is replaced as a whole, by writing a new version folder. The refresh
writes all results of one run under a new run folder and marks it complete only at the
end, so readers never see a half written run and a failed run leaves the previous results
readable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.expressions import category, is_late, ratio
from mercato.plans import customers, delivery, quality, revenue, reviews, scorecard, sellers
from mercato.sources.io import export_report, read_report, write_report, write_table
from mercato.sources.loading import load_marketplace_tables
from mercato.sources.marketplace import Marketplace, read_marketplace
from mercato.sources.tables import latest_version, mark_complete, new_version


def sales_fact(m: Marketplace) -> DataFrame:
    """One row per item whose order exists, with order, customer, product, seller and review facts.

    Customers, products and sellers are left joined (missing ones give NULL; a missing
    product is 'Uncategorised'). The order's review score is the mean of its non-NULL
    scores with exact repeated review rows counted once.
    """
    orders = m.orders.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    )
    scores = m.order_reviews.distinct().groupBy("order_id").agg(
        ratio(F.sum("review_score"), F.count("review_score")).alias("order_review_score")
    )
    products = m.products.join(m.product_category_translation, "product_category_name", "left").select(
        "product_id", category().alias("category")
    )
    fact = (
        m.order_items.join(orders, "order_id")
        .join(scores, "order_id", "left")
        .join(m.customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "left")
        .join(products, "product_id", "left")
        .join(m.sellers.select("seller_id", "seller_state"), "seller_id", "left")
    )
    return fact.select(
        "order_id", "order_item_id", "order_status", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date",
        "customer_unique_id", "customer_state", "product_id",
        F.coalesce(F.col("category"), F.lit("Uncategorised")).alias("category"),
        "seller_id", "seller_state", "price", "freight_value",
        is_late().alias("is_late"), "order_review_score",
    )


def build_sales_fact(m: Marketplace, path: str) -> DataFrame:
    """Write the sales fact as a new Parquet version under `path`, replacing the previous
    one for readers, and return it read back."""
    return write_table(sales_fact(m), path)


def seller_health_scoring(m: Marketplace, folder: str, fmt: str = "csv") -> DataFrame:
    """Score and rank sellers, export the detail and the per-tier summary to `folder`
    (`detail/` and `summary/`), and return the detail as read back from the export."""
    written = export_report(sellers.seller_health_detail(m), f"{folder}/detail", fmt)
    write_report(sellers.seller_health_summary_of(written), f"{folder}/summary", fmt)
    return written


# Results written by the full refresh, by name, each over the tables as read.
REFRESH_RESULTS: dict[str, Callable[..., DataFrame]] = {
    "table_row_counts": quality.table_row_counts,
    "order_status_breakdown": quality.order_status_breakdown,
    "order_date_coverage": quality.order_date_coverage,
    "primary_key_audit": quality.primary_key_audit,
    "relationship_audit": quality.relationship_report,
    "integrity_checks": quality.integrity_checks,
    "revenue_overview": revenue.revenue_overview,
    "monthly_revenue": revenue.monthly_revenue,
    "top_categories": revenue.top_categories,
    "seller_concentration": revenue.seller_concentration,
    "revenue_by_state": revenue.revenue_by_state,
    "delivery_overview": delivery.delivery_overview,
    "delivery_by_state": delivery.delivery_by_state,
    "worst_delivery_sellers": delivery.worst_delivery_sellers,
    "delivery_time_buckets": delivery.delivery_time_buckets,
    "repeat_customer_rate": customers.repeat_customer_rate,
    "review_score_distribution": reviews.review_score_distribution,
    "category_reviews": reviews.category_reviews,
    "delay_vs_reviews": reviews.delay_vs_reviews,
    "revenue_growth": revenue.revenue_growth,
    "seller_ranking": sellers.seller_ranking,
    "customer_frequency_cohorts": customers.customer_frequency_cohorts,
    "seller_health_scoring": sellers.seller_health_detail,
    "seller_health_summary": sellers.seller_health_summary,
    "kpi_scorecard": scorecard.kpi_scorecard,
}


# Results that follow from one written before them: its name, and the argument that takes it.
FROM_EARLIER = {"revenue_growth": ("monthly_revenue", "monthly"), "seller_health_summary": ("seller_health_scoring", "scored")}


def current_run(spark: SparkSession, out: str) -> str | None:
    """Folder of the newest completed refresh under `out`, or None."""
    return latest_version(spark, f"{out}/runs", "_COMPLETE")


def read_result(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A named result of the newest completed refresh."""
    run = current_run(spark, out)
    if run is None:
        raise FileNotFoundError(f"no completed refresh under {out}")
    return spark.read.parquet(f"{run}/results/{name}")


def reporting_refresh(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Load and quarantine the raw tables, compute every report result over the tables as
    read, write each as a named table, export seller health for reporting, then mark the
    run complete. Returns (result_name, rows) counted from the written tables.

    A run writes only into its own new folder, so a failed run leaves the previous
    completed run as the one readers see, and a rerun replaces every result.

    Results that follow from another one take it as written. The rows without a parent, which both
    audits count, stay on the executors' disks until all results are written; Spark puts them in where a plan has the same step.
    """
    run = new_version(f"{out}/runs")
    load_marketplace_tables(spark, root, f"{run}/load").collect()
    m = read_marketplace(spark, root)
    counts = []
    orphans = [keys.persist(StorageLevel.DISK_ONLY) for keys in quality.relationship_orphans(m)]
    try:
        for name, build in REFRESH_RESULTS.items():
            earlier = {}
            if name in FROM_EARLIER:
                source, argument = FROM_EARLIER[name]
                earlier[argument] = spark.read.parquet(f"{run}/results/{source}")
            build(m, **earlier).write.parquet(f"{run}/results/{name}")
            counts.append(
                spark.read.parquet(f"{run}/results/{name}").agg(F.count(F.lit(1)).cast("long").alias("rows"))
                .select(F.lit(name).alias("result_name"), "rows")
            )
    finally:
        for keys in orphans:
            keys.unpersist()
    detail = spark.read.parquet(f"{run}/results/seller_health_scoring")
    write_report(detail, f"{run}/export/seller_health_detail")
    write_report(spark.read.parquet(f"{run}/results/seller_health_summary"), f"{run}/export/seller_health_summary")
    read_report(spark, f"{run}/export/seller_health_detail", detail.schema).count()
    mark_complete(spark, run)
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
