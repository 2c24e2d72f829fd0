"""Runnable jobs: each takes a SparkSession and the folder holding the marketplace tables as
Parquet (`<root>/shop_orders.parquet`, `<root>/order_items.parquet`, ...) and returns the
result DataFrame with default parameters. The analyses themselves live in `mercato.plans`
and take a `Marketplace`, so other sources (CSV, catalog tables) plug in unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.plans import (
    cube,
    customers,
    delivery,
    geography,
    models,
    offers,
    order_store,
    payments,
    quality,
    reporting,
    revenue,
    reviews,
    scorecard,
    sellers,
    service_levels,
)
from mercato.session import job_dir
from mercato.sources import io, loading
from mercato.sources.marketplace import read_earlier_reviews, read_marketplace
from mercato.streaming import order_streams, review_streams


def _m(spark: SparkSession, root: str):
    return read_marketplace(spark, root)


# Revenue
def revenue_overview(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_overview(_m(spark, root))


def revenue_overview_order_grain(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_overview(_m(spark, root), grain="order")


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.monthly_revenue(_m(spark, root))


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    return revenue.top_categories(_m(spark, root))


def seller_concentration(spark: SparkSession, root: str) -> DataFrame:
    return revenue.seller_concentration(_m(spark, root))


def revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_by_state(_m(spark, root))


def revenue_by_state_order_grain(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_by_state(_m(spark, root), grain="order")


def revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_growth(_m(spark, root))


def revenue_growth_multiple(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_growth_multiple(_m(spark, root))


def peak_growth_months(spark: SparkSession, root: str) -> DataFrame:
    return revenue.peak_growth_months(_m(spark, root))


def category_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.category_monthly_revenue(_m(spark, root))


# Delivery
def delivery_overview(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delivery_overview(_m(spark, root))


def freight_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    return delivery.freight_share_by_state(_m(spark, root))


def delivery_by_state(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delivery_by_state(_m(spark, root))


def worst_delivery_sellers(spark: SparkSession, root: str) -> DataFrame:
    return delivery.worst_delivery_sellers(_m(spark, root))


def worst_delivery_sellers_order_grain(spark: SparkSession, root: str) -> DataFrame:
    return delivery.worst_delivery_sellers(_m(spark, root), grain="order")


def delivery_time_buckets(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delivery_time_buckets(_m(spark, root))


def delivery_performance_by_month(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delivery_performance_by_month(_m(spark, root))


def state_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    return delivery.state_flow_matrix(_m(spark, root))


def delivery_days_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delivery_days_percentiles(_m(spark, root))


def order_backlog_by_day(spark: SparkSession, root: str) -> DataFrame:
    return delivery.order_backlog_by_day(_m(spark, root))


def late_order_causes(spark: SparkSession, root: str) -> DataFrame:
    return delivery.late_order_causes(_m(spark, root))


# Customers
def repeat_customer_rate(spark: SparkSession, root: str) -> DataFrame:
    return customers.repeat_customer_rate(_m(spark, root))


def customer_frequency_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_frequency_cohorts(_m(spark, root))


def customer_frequency_cohorts_order_grain(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_frequency_cohorts(_m(spark, root), grain="order")


def loyalty_value_multiple(spark: SparkSession, root: str) -> DataFrame:
    return customers.loyalty_value_multiple(_m(spark, root))


def person_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return customers.person_lifetime_value(_m(spark, root))


def monthly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.monthly_cohort_retention(_m(spark, root))


def approx_monthly_distinct_persons(spark: SparkSession, root: str) -> DataFrame:
    return customers.approx_monthly_distinct_persons(_m(spark, root))


def return_by_delay(spark: SparkSession, root: str) -> DataFrame:
    return customers.return_by_delay(_m(spark, root))


def follow_up_categories(spark: SparkSession, root: str) -> DataFrame:
    return offers.follow_up_categories(_m(spark, root))


def follow_up_offers(spark: SparkSession, root: str) -> DataFrame:
    return offers.follow_up_offers(_m(spark, root))


# Reviews
def review_score_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reviews.review_score_distribution(_m(spark, root))


def category_reviews(spark: SparkSession, root: str) -> DataFrame:
    return reviews.category_reviews(_m(spark, root))


def category_reviews_order_grain(spark: SparkSession, root: str) -> DataFrame:
    return reviews.category_reviews(_m(spark, root), grain="order")


def delay_vs_reviews(spark: SparkSession, root: str) -> DataFrame:
    return reviews.delay_vs_reviews(_m(spark, root))


def delay_vs_reviews_order_grain(spark: SparkSession, root: str) -> DataFrame:
    return reviews.delay_vs_reviews(_m(spark, root), grain="order")


def delay_review_penalty(spark: SparkSession, root: str) -> DataFrame:
    return reviews.delay_review_penalty(_m(spark, root))


def category_delivery_penalty(spark: SparkSession, root: str) -> DataFrame:
    return reviews.category_delivery_penalty(_m(spark, root))


def duplicate_review_ids(spark: SparkSession, root: str) -> DataFrame:
    return reviews.duplicate_review_ids(_m(spark, root))


def review_order_groups(spark: SparkSession, root: str) -> DataFrame:
    return reviews.review_order_groups(_m(spark, root))


def complaint_terms(spark: SparkSession, root: str) -> DataFrame:
    return reviews.complaint_terms(_m(spark, root).order_reviews.unionByName(read_earlier_reviews(spark, root)))


# Sellers
def red_seller_removal_impact(spark: SparkSession, root: str) -> DataFrame:
    return sellers.red_seller_removal_impact(_m(spark, root))


def seller_sla_breaches(spark: SparkSession, root: str) -> DataFrame:
    return service_levels.seller_sla_breaches(_m(spark, root))


def seller_ranking(spark: SparkSession, root: str) -> DataFrame:
    return sellers.seller_ranking(_m(spark, root))


def seller_ranking_order_grain(spark: SparkSession, root: str) -> DataFrame:
    return sellers.seller_ranking(_m(spark, root), grain="order")


def seller_health_summary(spark: SparkSession, root: str) -> DataFrame:
    return sellers.seller_health_summary(_m(spark, root))


def health_tier_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return sellers.health_tier_revenue_share(_m(spark, root))


def seller_action_list(spark: SparkSession, root: str) -> DataFrame:
    return sellers.seller_action_list(_m(spark, root))


def seller_health_by_month(spark: SparkSession, root: str) -> DataFrame:
    return sellers.seller_health_by_month(_m(spark, root))


def seller_health_transitions(spark: SparkSession, root: str) -> DataFrame:
    return sellers.seller_health_transitions(_m(spark, root))


def seller_metrics_order_grain(spark: SparkSession, root: str) -> DataFrame:
    return sellers.seller_metrics_order_grain(_m(spark, root))


def seller_health_detail(spark: SparkSession, root: str) -> DataFrame:
    return sellers.seller_health_detail(_m(spark, root))


# Audits and profiles
def primary_key_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.primary_key_audit(_m(spark, root))


def relationship_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.relationship_report(_m(spark, root))


def integrity_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.integrity_checks(_m(spark, root))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.table_row_counts(_m(spark, root))


def order_status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_status_breakdown(_m(spark, root))


def order_date_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_date_coverage(_m(spark, root))


def missing_dates_by_status(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_dates_by_status(_m(spark, root))


def order_lifecycle_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_lifecycle_anomalies(_m(spark, root))


def kpi_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return scorecard.kpi_scorecard(_m(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return revenue.top_products(_m(spark, root))


# Geography and payments
def zip_prefix_coordinates(spark: SparkSession, root: str) -> DataFrame:
    return geography.zip_prefix_coordinates(_m(spark, root))


def geolocation_cleanup(spark: SparkSession, root: str) -> DataFrame:
    return geography.geolocation_cleanup(_m(spark, root))


def delivery_distance_by_seller(spark: SparkSession, root: str) -> DataFrame:
    return geography.delivery_distance_by_seller(_m(spark, root))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return payments.payment_reconciliation(_m(spark, root))


def payment_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    return payments.payment_mix_by_month(_m(spark, root))


def instalments_by_category(spark: SparkSession, root: str) -> DataFrame:
    return payments.instalments_by_category(_m(spark, root))


# Jobs that write: their output goes under <spark.checkpoint.dir>/mercato/<job>.
def dedupe_reviews(spark: SparkSession, root: str) -> DataFrame:
    return reviews.upsert_reviews(_m(spark, root).order_reviews, job_dir(spark, "dedupe_reviews", root) + "/reviews")


def load_marketplace_tables(spark: SparkSession, root: str) -> DataFrame:
    return loading.load_marketplace_tables(spark, root, job_dir(spark, "load_marketplace_tables", root))


def import_csv_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Import `<folder>/<table>`, a delimited file or a folder of them for each table."""
    return loading.import_csv_tables(spark, folder, job_dir(spark, "import_csv_tables", folder) + "/imported")


def load_reject_reasons(spark: SparkSession, root: str) -> DataFrame:
    return loading.reject_reasons(_m(spark, root))


def seller_health_scoring(spark: SparkSession, root: str) -> DataFrame:
    return reporting.seller_health_scoring(_m(spark, root), job_dir(spark, "seller_health_scoring", root))


def export_report(spark: SparkSession, root: str) -> DataFrame:
    detail = sellers.seller_health_detail(_m(spark, root))
    return io.export_report(detail, job_dir(spark, "export_report", root) + "/seller_health_detail")


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """The cube as a table for reporting tools, in place of the one before."""
    return io.export_report(cube.sales_cube(_m(spark, root)), job_dir(spark, "sales_cube", root) + "/sales_cube", fmt="parquet")


def build_sales_fact(spark: SparkSession, root: str) -> DataFrame:
    return reporting.build_sales_fact(_m(spark, root), job_dir(spark, "build_sales_fact", root) + "/sales_fact")


def reporting_refresh(spark: SparkSession, root: str) -> DataFrame:
    return reporting.reporting_refresh(spark, root, job_dir(spark, "reporting_refresh", root))


# Streaming: tables are read as files arriving in `root`; progress and state are kept under
# the job folder, so a second call resumes where the first stopped.
def streaming_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return order_streams.monthly_revenue_stream(spark, root, job_dir(spark, "streaming_monthly_revenue", root))


def streaming_seller_late_counts(spark: SparkSession, root: str) -> DataFrame:
    return order_streams.seller_late_counts_stream(spark, root, job_dir(spark, "streaming_seller_late_counts", root))


def streaming_review_score_counts(spark: SparkSession, root: str) -> DataFrame:
    return review_streams.review_score_counts(spark, root, job_dir(spark, "streaming_review_score_counts", root))


def streaming_review_ingest(spark: SparkSession, root: str) -> DataFrame:
    return review_streams.review_ingest(spark, root, job_dir(spark, "streaming_review_ingest", root))


def merge_order_export(spark: SparkSession, root: str) -> DataFrame:
    """Merge the orders under `root` into the order table that all exports share."""
    m = _m(spark, root)
    return order_store.merge_order_export(m.orders, m.order_items, job_dir(spark, "merge_order_export", "orders"))


# Models
def negative_review_model(spark: SparkSession, root: str) -> DataFrame:
    return models.negative_review_model(_m(spark, root))


def late_delivery_model(spark: SparkSession, root: str) -> DataFrame:
    return models.late_delivery_model(_m(spark, root))


def review_text_score_model(spark: SparkSession, root: str) -> DataFrame:
    return models.review_text_score_model(_m(spark, root))


def revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.revenue_forecast(_m(spark, root))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return models.customer_segments(_m(spark, root))
