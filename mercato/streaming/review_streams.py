"""Streaming jobs over arriving review rows.

Neither job needs Spark's state store: each micro-batch writes a partial result to its own
batch folder (see `batches`), and the current result is a cheap aggregate over the folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from mercato.functions.expressions import percent
from mercato.operators.ranking import share_of_total
from mercato.plans.reviews import dedupe_reviews
from mercato.sources.schema import TABLES
from mercato.streaming.batches import batch_folder, read_batches, run_available
from mercato.streaming.sources import table_stream

REVIEW_SCHEMA = TABLES["order_reviews"].schema
COUNT_SCHEMA = StructType([StructField("review_score", TABLES["order_reviews"].schema["review_score"].dataType),
                           StructField("n", LongType())])
QUARANTINE_SCHEMA = StructType(list(REVIEW_SCHEMA.fields) + [StructField("reject_reason", StringType())])


def review_score_counts(spark: SparkSession, source: str, work: str, files_per_trigger: int | None = None) -> DataFrame:
    """Count review rows per score as reviews arrive; return the counts with shares so far."""
    def each(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("review_score").agg(F.count(F.lit(1)).alias("n")).write.parquet(
            batch_folder(f"{work}/counts", batch_id))

    stream = table_stream(spark, source, "order_reviews", files_per_trigger)
    run_available(stream.writeStream.foreachBatch(each), f"{work}/checkpoint")
    totals = read_batches(spark, f"{work}/counts", COUNT_SCHEMA).groupBy("review_score").agg(F.sum("n").alias("n"))
    return totals.select(
        "review_score",
        F.col("n").cast("long").alias("total_reviews"),
        percent("n", share_of_total("n")).alias("pct"),
    ).orderBy(F.col("review_score").desc_nulls_first())


def _invalid_reason():
    rid, oid, title = F.col("review_id"), F.col("order_id"), F.col("review_comment_title")
    return (
        F.when(rid.isNull() | oid.isNull(), F.lit("null_id"))
        .when((F.length(rid) > 50) | (F.length(oid) > 50), F.lit("id_too_long"))
        .when(F.length(title) > 255, F.lit("title_too_long"))
    )


def review_ingest(spark: SparkSession, source: str, work: str, files_per_trigger: int | None = None) -> DataFrame:
    """Quarantine invalid review rows with a reason, merge valid ones by review_id (latest
    answer wins, as in `dedupe_reviews`), and return the merged table.

    Each batch appends its own deduplicated rows to a batch folder; because the keep rule
    is a total order, keeping the first row per key over all batch folders equals merging
    batch by batch, and a replayed batch changes nothing.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        judged = batch.withColumn("reject_reason", _invalid_reason())
        judged.where(F.col("reject_reason").isNotNull()).write.parquet(batch_folder(f"{work}/quarantine", batch_id))
        dedupe_reviews(judged.where(F.col("reject_reason").isNull()).drop("reject_reason")).write.parquet(
            batch_folder(f"{work}/merged", batch_id))

    stream = table_stream(spark, source, "order_reviews", files_per_trigger)
    run_available(stream.writeStream.foreachBatch(each), f"{work}/checkpoint")
    return dedupe_reviews(read_batches(spark, f"{work}/merged", REVIEW_SCHEMA))


def review_quarantine(spark: SparkSession, work: str) -> DataFrame:
    """Rows quarantined by `review_ingest`, once each."""
    return read_batches(spark, f"{work}/quarantine", QUARANTINE_SCHEMA)
