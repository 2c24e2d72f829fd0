"""Review analyses: score distribution, category quality, and the effect of delivery delay.

By default reviews are joined raw, as the source does: an order with two review rows counts
its items twice. The `*_order_grain` variants first keep one review per order with
`dedupe_reviews(key="order_id")`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.expressions import SECONDS_PER_DAY, as_decimal, first_match, money, percent, ratio
from mercato.functions.text import bare_letters
from mercato.operators.components import shared_value_components
from mercato.operators.dedupe import keep_first, merge_keep_first
from mercato.operators.ranking import share_of_total, top_k
from mercato.plans.facts import arrived_orders, by_order, categorised_products, delivered_orders, review_stats_per_order
from mercato.sources.marketplace import Marketplace

REVIEW_KEYS = ("review_id", "order_id")


def review_preference(key: str) -> list[tuple[str, bool]]:
    """Which review row to keep per key, as (column, descending) with NULLs last: latest
    answer, then latest creation, highest score, then title and message ascending; the other
    id breaks any remaining tie so the choice is deterministic."""
    other = "order_id" if key == "review_id" else "review_id"
    return [
        ("review_answer_timestamp", True),
        ("review_creation_date", True),
        ("review_score", True),
        ("review_comment_title", False),
        ("review_comment_message", False),
        (other, False),
    ]


def dedupe_reviews(reviews: DataFrame, key: str = "review_id") -> DataFrame:
    """One review row per `key` (review_id or order_id), the latest answered."""
    if key not in REVIEW_KEYS:
        raise ValueError(f"key must be one of {REVIEW_KEYS}")
    return keep_first(reviews, [key], review_preference(key))


def merge_reviews(target: DataFrame, batch: DataFrame, key: str = "review_id") -> DataFrame:
    """Upsert `batch` into a review table keyed by `key`; rerunning with the same batch changes nothing."""
    return merge_keep_first(target, batch, [key], review_preference(key))


def upsert_reviews(batch: DataFrame, table_path: str, key: str = "review_id") -> DataFrame:
    """Merge `batch` into the review table kept under `table_path` (keyed by `key`) as a new
    version, and return the merged table. Merging the same batch again gives the same rows."""
    from mercato.sources.io import read_table_version, write_table
    from mercato.sources.tables import latest_version

    spark = batch.sparkSession
    kept = dedupe_reviews(batch, key)
    if latest_version(spark, table_path) is not None:
        kept = merge_reviews(read_table_version(spark, table_path, batch.schema), kept, key)
    return write_table(kept, table_path)


def review_score_distribution(m: Marketplace) -> DataFrame:
    """Review rows per score (NULL is one row) with shares, over all review rows."""
    counts = m.order_reviews.groupBy("review_score").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "review_score",
        F.col("n").cast("long").alias("total_reviews"),
        percent("n", share_of_total("n")).alias("pct"),
    ).orderBy(F.col("review_score").desc_nulls_first())


def _order_review_stats(m: Marketplace, grain: str) -> DataFrame:
    reviews = m.order_reviews if grain == "item" else dedupe_reviews(m.order_reviews, "order_id")
    return review_stats_per_order(reviews)


def category_reviews(m: Marketplace, n: int = 10, grain: str = "item") -> DataFrame:
    """Review quality of the `n` categories with most delivered orders.

    `grain="item"` measures item x review row pairs, as the source does; `grain="order"`
    counts each (category, order) pair once with the order's kept review.
    """
    items = m.order_items.select("order_id", "product_id").join(categorised_products(m), "product_id")
    pairs = (
        by_order(items.select("category", "order_id"))
        .join(delivered_orders(m).select("order_id"), "order_id", "left_semi")
        .groupBy("category", "order_id")
        .agg(F.count(F.lit(1)).alias("n_items"))
        .join(_order_review_stats(m, grain), "order_id")
    )
    w = F.col("n_items") if grain == "item" else F.lit(1)
    per_category = pairs.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(w * F.col("r_sum")).alias("score_sum"),
        F.sum(w * F.col("r_scored")).alias("scored"),
        F.sum(w * F.col("r_negative")).alias("negative"),
        F.sum(w * F.col("r_rows")).alias("rows"),
    )
    out = per_category.select(
        "category",
        ratio("score_sum", "scored").alias("avg_review_score"),
        F.col("orders").cast("long").alias("total_orders"),
        F.col("negative").cast("long").alias("negative_reviews"),
        percent("negative", "rows").alias("negative_pct"),
    )
    return top_k(out, n, [F.col("total_orders").desc(), F.col("category").asc()])


DELAY_BUCKETS = (
    (-7, "1. 7+ days early"),
    (0, "2. On time or early"),
    (7, "3. Up to 7 days late"),
)
DELAY_OVERFLOW = "4. 7+ days late"


def delay_status(buckets: Sequence[tuple[float, str]] = DELAY_BUCKETS, beyond: str = DELAY_OVERFLOW) -> Column:
    """The label of an arrived order's delay; without an estimate it is `beyond`."""
    return first_match([(F.col("delay_sec") <= days * SECONDS_PER_DAY, label) for days, label in buckets], beyond)


def delay_vs_reviews(
    m: Marketplace, grain: str = "item", buckets: Sequence[tuple[float, str]] = DELAY_BUCKETS, beyond: str = DELAY_OVERFLOW
) -> DataFrame:
    """Review outcomes by days from estimate to delivery, over arrived orders with reviews.

    With `grain="item"` every review row counts (the source's `orders` is a review row
    count); a NULL estimate lands in the last bucket. `grain="order"` keeps one review per order.
    `buckets` are the most days late (inclusive, ascending) and the label of each; `beyond` labels the rest.
    """
    rows = arrived_orders(m).select("order_id", delay_status(buckets, beyond).alias("delivery_status")).join(
        _order_review_stats(m, grain), "order_id"
    )
    per_bucket = rows.groupBy("delivery_status").agg(
        F.sum("r_rows").alias("rows"),
        F.sum("r_sum").alias("score_sum"),
        F.sum("r_scored").alias("scored"),
        F.sum("r_five").alias("five"),
        F.sum("r_negative").alias("negative"),
    )
    return per_bucket.select(
        "delivery_status",
        F.col("rows").cast("long").alias("orders"),
        ratio("score_sum", "scored").alias("avg_review_score"),
        percent("five", "rows").alias("five_star_pct"),
        percent("negative", "rows").alias("negative_pct"),
    ).orderBy("delivery_status")


def delay_review_penalty(m: Marketplace) -> DataFrame:
    """Drop in mean score and rise in negative share from the earliest delay bucket to the latest."""
    buckets = delay_vs_reviews(m)
    s, neg, label = F.col("avg_review_score"), F.col("negative_pct"), F.col("delivery_status")
    agg = buckets.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(label).alias("first_bucket"),
        F.max(label).alias("last_bucket"),
        F.min_by(s, label).alias("first_score"),
        F.max_by(s, label).alias("last_score"),
        F.min_by(neg, label).alias("first_neg"),
        F.max_by(neg, label).alias("last_neg"),
    )
    return agg.where(F.col("n") > 0).select(
        "first_bucket",
        "last_bucket",
        (F.col("first_score") - F.col("last_score")).cast("decimal(38,2)").alias("score_drop"),
        (F.col("last_neg") - F.col("first_neg")).cast("decimal(38,2)").alias("negative_pct_rise"),
    )


def category_delivery_penalty(m: Marketplace) -> DataFrame:
    """Per category, how much lower reviews are when the delivery was late.

    Over arrived orders with a known estimate, each (category, order) pair counts once with
    every review row of the order, split into on-time (delivered by the estimate) and late.
    `score_gap` is the on-time mean score minus the late mean score (both rounded), so the
    categories where lateness costs most come first; a category with no late or no on-time
    reviews has a NULL gap and sorts last.
    """
    timed = arrived_orders(m).where(F.col("late").isNotNull()).select("order_id", "late")
    items = m.order_items.select("order_id", "product_id").join(categorised_products(m), "product_id")
    pairs = (
        by_order(items.select("category", "order_id"))
        .distinct()
        .join(timed, "order_id")
        .join(review_stats_per_order(m.order_reviews), "order_id")
    )
    late, on_time = F.col("late"), ~F.col("late")

    def part(cond, c):
        return F.sum(F.when(cond, F.col(c)))

    per_category = pairs.groupBy("category").agg(
        F.coalesce(part(on_time, "r_rows"), F.lit(0)).alias("on_rows"),
        part(on_time, "r_sum").alias("on_sum"),
        part(on_time, "r_scored").alias("on_scored"),
        part(on_time, "r_negative").alias("on_negative"),
        F.coalesce(part(late, "r_rows"), F.lit(0)).alias("late_rows"),
        part(late, "r_sum").alias("late_sum"),
        part(late, "r_scored").alias("late_scored"),
        part(late, "r_negative").alias("late_negative"),
    )
    out = per_category.select(
        "category",
        F.col("on_rows").cast("long").alias("on_time_reviews"),
        F.col("late_rows").cast("long").alias("late_reviews"),
        ratio("on_sum", "on_scored").alias("on_time_avg_score"),
        ratio("late_sum", "late_scored").alias("late_avg_score"),
        percent("on_negative", "on_rows").alias("on_time_negative_pct"),
        percent("late_negative", "late_rows").alias("late_negative_pct"),
    ).withColumn("score_gap", (F.col("on_time_avg_score") - F.col("late_avg_score")).cast("decimal(38,2)"))
    return out.orderBy(F.col("score_gap").desc_nulls_last(), "category")


def duplicate_review_ids(m: Marketplace) -> DataFrame:
    """How many review ids repeat, the surplus rows they make, ids shared by several orders,
    and exact repeated rows."""
    r = m.order_reviews
    per_id = r.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders")
    )
    ids = per_id.agg(
        F.sum("rows").alias("total_rows"),
        F.count("review_id").alias("distinct_ids"),
        F.count(F.when(F.col("review_id").isNotNull() & (F.col("rows") > 1), 1)).alias("repeated_ids"),
        F.sum(F.when(F.col("review_id").isNull(), F.col("rows")).otherwise(0)).alias("null_rows"),
        F.count(F.when(F.col("review_id").isNotNull() & (F.col("orders") > 1), 1)).alias("ids_on_several_orders"),
    )
    exact_repeat_rows = r.groupBy(*r.columns).agg(F.count(F.lit(1)).alias("c")).agg(F.sum(F.col("c") - 1)).scalar()
    return ids.withColumn("exact_repeat_rows", exact_repeat_rows).select(
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.col("distinct_ids").cast("long").alias("distinct_ids"),
        F.col("repeated_ids").cast("long").alias("repeated_ids"),
        (F.coalesce(F.col("total_rows"), F.lit(0)) - F.col("distinct_ids")).cast("long").alias("surplus_rows"),
        F.col("ids_on_several_orders").cast("long").alias("ids_on_several_orders"),
        F.coalesce(F.col("exact_repeat_rows"), F.lit(0)).cast("long").alias("exact_repeat_rows"),
    )


def review_order_groups(m: Marketplace) -> DataFrame:
    """Orders linked through shared review ids, transitively, with the group's size.

    Only review ids that occur with two or more orders can link anything, so the graph is
    reduced to those before components are searched.
    """
    pairs = m.order_reviews.select("order_id", "review_id").where(
        F.col("order_id").isNotNull() & F.col("review_id").isNotNull()
    ).distinct()
    linking = pairs.groupBy("review_id").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1).select("review_id")
    linked_orders = pairs.join(linking, "review_id", "left_semi").select("order_id").distinct()
    edges = pairs.join(linked_orders, "order_id", "left_semi")
    comp = shared_value_components(edges, "order_id", "review_id").withColumnRenamed("component", "group_id")
    with_reviews = edges.join(comp, "order_id")
    sizes = with_reviews.groupBy("group_id").agg(
        F.count_distinct("order_id").alias("group_orders"),
        F.count_distinct("review_id").alias("group_reviews"),
    )
    return comp.join(sizes, "group_id").where(F.col("group_orders") >= 2).select(
        "order_id",
        "group_id",
        F.col("group_orders").cast("long").alias("group_orders"),
        F.col("group_reviews").cast("long").alias("group_reviews"),
    )


def complaint_terms(reviews: DataFrame) -> DataFrame:
    """Per word and pair of successive words of review messages, how many reviews hold it and how many of those are negative.

    Rows that are equal in every column count once. Case, accents and what separates two words
    make no difference; a word is a run of letters. `lift` compares a term's negative share with
    that of all reviews that have a score and a message. A review counts once for each of its
    terms, and counts are summed within each task first, so frequent terms shuffle little.
    """
    scored = reviews.where(F.col("review_score").isNotNull() & F.col("review_comment_message").isNotNull()).distinct()
    words = scored.select(
        (F.col("review_score") <= 2).cast("long").alias("negative"),
        F.regexp_extract_all(bare_letters(F.col("review_comment_message")), F.lit(r"\p{L}+"), F.lit(0)).alias("words"))
    following = F.slice("words", 2, F.greatest(F.size("words"), F.lit(1)))
    pairs = F.array_compact(F.zip_with("words", following, lambda a, b: F.concat(a, F.lit(" "), b)))
    terms = F.array_distinct(F.concat("words", pairs))
    # The NULL term stands for the review itself, and so counts all of them.
    counted = words.select("negative", F.explode(F.array_append(terms, F.lit(None).cast("string"))).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("negative").alias("negative_reviews")).checkpoint()
    everything = counted.where(F.col("term").isNull()).select(F.struct("reviews", "negative_reviews")).scalar()
    negative, total = as_decimal("negative_reviews", 12, 2), as_decimal(everything["reviews"], 12, 0)
    share = negative * total / (as_decimal("reviews", 12, 0) * as_decimal(everything["negative_reviews"], 10, 0))
    return counted.where(F.col("term").isNotNull()).select(
        "term", "reviews", "negative_reviews", percent("negative_reviews", "reviews").alias("negative_pct"),
        F.when(everything["negative_reviews"] > 0, money(share)).alias("lift"))
