"""The nine marketplace tables as one bundle of lazy DataFrames."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from mercato.sources.schema import HEADER_ALIASES, TABLES


def conform_schema(df: DataFrame, table: str, aliases: dict[str, str] | None = None) -> DataFrame:
    """Rename misspelt headers and return the declared columns, in order, with declared types.

    Casts are added only where the stored type differs, so a conforming Parquet file keeps
    its filter pushdown and column pruning untouched.
    """
    spec = TABLES[table]
    aliases = HEADER_ALIASES if aliases is None else aliases
    renames = {old: new for old, new in aliases.items() if old in df.columns and new not in df.columns}
    if renames:
        df = df.withColumnsRenamed(renames)
    present = dict(df.dtypes)
    cols = []
    for name, dtype in spec.columns:
        if name not in present:
            raise ValueError(f"{table}: column {name} is missing")
        c = df[name]
        if present[name] != dtype.simpleString():
            c = c.cast(dtype).alias(name)
        cols.append(c)
    return df.select(*cols)


@dataclass
class Marketplace:
    """The marketplace tables. `orders` is stored under the file stem `shop_orders`."""

    customers: DataFrame
    orders: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame
    products: DataFrame
    sellers: DataFrame
    geolocation: DataFrame
    product_category_translation: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> Marketplace:
        current = {f.name: getattr(self, f.name) for f in fields(self)}
        current.update(tables)
        return Marketplace(**current)


def read_table(spark: SparkSession, root: str, table: str, infer: bool = False) -> DataFrame:
    """Read one table from `<root>/<stem>.parquet` with its declared schema.

    The declared schema is handed to the reader, so opening a table reads no file footers.
    A misspelt header is read alongside the declared one and the two are coalesced, so
    files with either spelling load. With `infer=True` the stored schema is read instead
    and values are cast to the declared types.
    """
    spec = TABLES[table]
    path = f"{root.rstrip('/')}/{spec.stem}.parquet"
    if infer:
        return conform_schema(spark.read.parquet(path), table)
    types = dict(spec.columns)
    aliases = {old: new for old, new in HEADER_ALIASES.items() if new in types}
    schema = StructType(list(spec.schema.fields) + [StructField(old, types[new], True) for old, new in aliases.items()])
    df = spark.read.schema(schema).parquet(path)
    if not aliases:
        return df
    spelt = {new: old for old, new in aliases.items()}
    return df.select(*[
        F.coalesce(F.col(n), F.col(spelt[n])).alias(n) if n in spelt else F.col(n) for n in spec.column_names
    ])


def read_marketplace(spark: SparkSession, root: str) -> Marketplace:
    """Lazily read all nine tables stored as Parquet under `root`."""
    return Marketplace(**{name: read_table(spark, root, name) for name in TABLES})


def read_earlier_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews from before the order table begins, with the columns of `order_reviews`."""
    return spark.read.schema(TABLES["order_reviews"].schema).parquet(f"{root.rstrip('/')}/earlier_reviews.parquet")
