"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(rows: DataFrame, group: str, key: str, size: int) -> DataFrame:
    """At most `size` rows of each group: those whose key hashes lowest.

    Only rows that can be among them are ranked, so no task sorts a whole group. Pass narrow
    rows (keys and labels) and join texts afterwards.
    """
    order = Window.partitionBy(group).orderBy(F.xxhash64(F.col(key)), F.col(key))
    ranked = lowest_ranges(rows, group, key, size).withColumn("_rank", F.row_number().over(order))
    return ranked.where(F.col("_rank") <= size).drop("_rank")


def lowest_ranges(rows: DataFrame, group: str, key: str, size: int) -> DataFrame:
    """The rows of each group in the lowest of 65,536 ranges of the key's hash that together have `size` rows, or all."""
    placed = rows.withColumn("_range", F.shiftright(F.xxhash64(F.col(key)), 48))
    counts = placed.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_counted")).count()
    before = F.sum("count").over(Window.partitionBy("_group").orderBy("_counted")) - F.col("count")
    needed = counts.withColumn("_before", before).where(F.col("_before") < size)
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_counted"))
    return placed.join(needed, same, "left_semi").drop("_range")


def remainder(key: str, divisor: int):
    """crc32 of the key written as text, modulo `divisor`: a stable split into folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor
