"""Keep one row per key by an explicit preference order (a DISTINCT ON equivalent), and merge
new rows into a keyed table with the same rule.

The preference is completed with every remaining column, so it is a total order and the
kept row does not depend on how the rows are partitioned; merging is idempotent:
merge(merge(t, b), b) == merge(t, b).

The choice is planned as an aggregation, not a window: each task keeps one candidate per
key before the shuffle, so a key that holds a large share of all rows (many copies of one
review, say) costs one row per task in the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    LongType,
    TimestampNTZType,
    TimestampType,
)

# (column, descending); NULLs always sort last.
Preference = Sequence[tuple[str, bool]]


def _reversed(name: str, dtype: DataType) -> Column:
    """A value that sorts ascending exactly as `name` sorts descending."""
    c = F.col(name)
    if isinstance(dtype, TimestampNTZType):
        return F.expr("TIMESTAMP_NTZ'9999-12-31 00:00:00'") - c  # an interval, the same in every time zone
    if isinstance(dtype, TimestampType):
        return -F.unix_micros(c)
    if isinstance(dtype, DateType):
        return -F.unix_date(c)
    if isinstance(dtype, LongType):
        return -c.cast(DecimalType(20, 0))
    if isinstance(dtype, IntegralType):
        return -c.cast("long")
    if isinstance(dtype, (DecimalType, FractionalType)):
        return -c
    if isinstance(dtype, BooleanType):
        return ~c
    raise TypeError(f"descending preference on {name} ({dtype.simpleString()}) is not supported")


def keep_first(df: DataFrame, key: Sequence[str], preference: Preference) -> DataFrame:
    """One row per `key`: the first under `preference`, then the other columns ascending."""
    types = {f.name: f.dataType for f in df.schema.fields}
    rest = [c for c in df.columns if c not in key]
    named = [name for name, _ in preference]
    order = list(preference) + [(c, False) for c in rest if c not in named]
    sort_key = []
    for i, (name, descending) in enumerate(order):
        value = _reversed(name, types[name]) if descending else F.col(name)
        sort_key += [F.col(name).isNull().alias(f"n{i}"), value.alias(f"v{i}")]
    kept = df.groupBy(*key).agg(F.min_by(F.struct(*rest), F.struct(*sort_key)).alias("_row"))
    return kept.select(*[F.col(c) if c in key else F.col(f"_row.{c}").alias(c) for c in df.columns])


def merge_keep_first(target: DataFrame, batch: DataFrame, key: Sequence[str], preference: Preference) -> DataFrame:
    """The keyed table after merging `batch` into `target`: a key's row is replaced only
    when the new row is preferred over it."""
    return keep_first(target.unionByName(batch), key, preference)
