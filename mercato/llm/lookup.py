"""Tables of fixed size that a plan reads like a constant.

They answer for any amount of data whether a key may be in a set, or how common it is. Their
size is set by the caller, so they can reach every task whatever the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bucket(value: Column, size: int) -> Column:
    """The place of a value in a table of `size` (a power of two) places."""
    return F.xxhash64(value).bitwiseAND(F.lit(size - 1)).cast("int")


def fixed_table(values: DataFrame, place: str, value: str, size: int) -> Column:
    """An array of `size` longs with `values(place, value)`, 0 where there is none."""
    places = values.sparkSession.range(size).select(F.col("id").cast("int").alias(place))
    full = places.join(values, place, "left").select(F.struct(place, F.coalesce(value, F.lit(0)).cast("long").alias("value")).alias("x"))
    one = full.agg(F.array_sort(F.collect_list("x"))["value"].alias("all")).checkpoint()
    return one.scalar()


class Maybe:
    """A set of keys as a field of bits: tells for sure which keys are not in it."""

    def __init__(self, keys: DataFrame, key: str, bits: int = 1 << 22):
        self._bits = bits
        at = keys.select(bucket(F.col(key), bits).alias("at"))
        words = at.groupBy(F.shiftright("at", 6).alias("place")).agg(
            F.bit_or(F.expr("shiftleft(1L, at & 63)")).alias("word"))
        self._table = fixed_table(words, "place", "word", bits // 64)

    def holds(self, rows: DataFrame, key: str) -> DataFrame:
        """`rows` with a column `held`: false if the key is surely not in the set."""
        at = bucket(F.col(key), self._bits)
        word = F.get(self._table, F.shiftright(at, 6))
        return rows.withColumn("held", F.getbit(word, at.bitwiseAND(F.lit(63))) == 1)


def without(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """`rows` whose `key` is not in `keys`; a null key stays. Only rows that may match are shuffled."""
    marked = Maybe(keys, key).holds(rows, key)
    rest = marked.where("held").drop("held").join(keys.select(key), key, "left_anti")
    return marked.where("NOT held").drop("held").unionByName(rest.select(*rows.columns))
