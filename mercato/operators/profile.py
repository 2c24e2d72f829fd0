"""Profile the columns of a table: how many values, how many different ones, how much text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: column_name, rows, filled (not NULL), distinct_values (exact) and
    characters (code points of all text values; NULL for columns of other types).

    One pass turns each row into its values; equal values of a column are counted before they
    are shuffled, so a value that most rows share costs one row per task.
    """
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"`{c}`").cast("string").alias("value")) for i, c in enumerate(df.columns)])
    values = df.select(F.inline(pairs)).groupBy("i", "value").agg(F.count(F.lit(1)).alias("n"))
    counted = values.groupBy("i").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"),
        F.count("value").alias("distinct_values"),
        F.sum(F.length("value") * F.col("n")).alias("characters"),
    )
    names = df.sparkSession.createDataFrame(
        [(i, c, c in text) for i, c in enumerate(df.columns)], "i int, column_name string, is_text boolean")
    none = F.lit(0).cast("long")
    return names.join(counted, "i", "left").select(
        "column_name",
        *[F.coalesce(c, none).alias(c) for c in ("rows", "filled", "distinct_values")],
        F.when(F.col("is_text"), F.coalesce("characters", none)).alias("characters"),
    )
