"""Ordering operators: top-k, shares of a total, and global rank / position / tiles.

A window without PARTITION BY runs in a single task, which is fine over a handful of
aggregated rows (months, statuses, buckets) but not over one row per seller or person.
`rank_and_position` therefore sorts globally (range partitioning over sampled bounds), numbers
the rows of each sorted partition in parallel and adds the size of all earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.expressions import col


def top_k(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """First `n` rows by `order`; planned as a distributed partial top-k (TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(n)


def share_of_total(count: str | Column) -> Column:
    """Total of `count` over all rows of a small, already aggregated DataFrame."""
    return F.sum(col(count)).over(Window.partitionBy())


def tile_of_position(position: str | Column, total: str | Column, tiles: int) -> Column:
    """NTILE from a 1-based position among `total` rows: the first `total % tiles` tiles are one larger.

    With q, r = divmod(N, k) and c = r * (q + 1), position i falls in tile
    (i - 1) // (q + 1) + 1 when i <= c, else r + (i - 1 - c) // q + 1.
    """
    i, n, k = col(position).cast("long"), col(total).cast("long"), F.lit(tiles).cast("long")
    q = F.floor(n / k).cast("long")
    r = (n - q * k).cast("long")
    c = r * (q + 1)
    head = F.floor((i - 1) / (q + 1)).cast("long") + 1
    tail = r + F.floor((i - 1 - c) / F.when(q == 0, F.lit(1)).otherwise(q)).cast("long") + 1
    return F.when(i <= c, head).otherwise(tail).cast("int")


def rank_and_position(
    df: DataFrame,
    value: str,
    tie_breakers: Sequence[str],
    descending: bool = True,
    rank_col: str = "_rank",
    position_col: str = "_position",
    total_col: str = "_total",
) -> DataFrame:
    """Add the global RANK() of `value`, the 1-based position under (value, *tie_breakers),
    and the row count, without funnelling all rows through one task.

    `value` must not be NULL. The rows are sorted globally: Spark range-partitions on bounds
    sampled over the whole key (value, *tie_breakers), so even a value shared by a third of
    the rows is split across tasks by its tie-breakers. Each row's index inside its sorted
    partition, plus the size of all earlier partitions, is its position; the partition sizes
    have one row per partition, so joining them back is a broadcast of a proven size. RANK()
    is the first position of each value: taken per (partition, value), then per value over at
    most one row per partition, and joined back on (partition, value), so no shuffle key holds
    more rows than one sorted partition. The sorted rows are written once with `checkpoint()`
    to the shared checkpoint folder, so their partition layout and indices are fixed before
    they are read again.
    """
    ordered_value = F.col(value).desc() if descending else F.col(value).asc()
    # The id of a row is (partition index << 33) + its index in the partition, taken in sorted order.
    ordered = df.orderBy(ordered_value, *[F.col(t).asc() for t in tie_breakers]).withColumn(
        "_id", F.monotonically_increasing_id()
    ).checkpoint()
    ordered = ordered.withColumn("_part", F.shiftright("_id", 33)).withColumn(
        "_index", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias(total_col),
    )
    positioned = ordered.join(F.broadcast(sizes), "_part").withColumn(
        position_col, (F.col("_offset") + F.col("_index") + 1).cast("long")
    )
    # First position of each value inside each sorted partition, then across partitions. A value
    # spans at most all partitions, so the per-value step sees at most one row per partition,
    # and the rows are joined back on (partition, value): no key holds more than one partition.
    in_part = positioned.groupBy("_part", value).agg(F.min(position_col).alias("_first"))
    first = in_part.groupBy(value).agg(F.min("_first").alias(rank_col))
    ranks = in_part.join(first, value).select("_part", value, rank_col)
    return positioned.join(ranks, ["_part", value]).drop("_id", "_part", "_index", "_offset")
