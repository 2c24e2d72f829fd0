"""Reading raw tables, and writing results for reporting tools."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from mercato.functions.parsing import parsed
from mercato.sources.csv_files import CSV_FORMAT, read_by_header
from mercato.sources.marketplace import conform_schema
from mercato.sources.schema import HEADER_ALIASES, TABLES
from mercato.sources.tables import latest_version, new_version, publish, version_beside

# Text written for NULL in delimited exports, so that NULL and the empty string stay apart.
CSV_NULL = "\\N"
# Timestamps keep all six fractional digits in delimited exports.
CSV_TIMES = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}


def load_table(spark: SparkSession, table: str, path: str, fmt: str = "csv") -> DataFrame:
    """Scan one of the nine tables with its declared names and types.

    Delimited files are matched by their own headers. Values in them that don't fit their type
    become NULL here; `import_csv_tables` and `validate_rows` report them instead.
    """
    if fmt == "parquet":
        return conform_schema(spark.read.parquet(path), table)
    if fmt != "csv":
        raise ValueError("fmt must be 'csv' or 'parquet'")
    raw = read_by_header(spark, path, HEADER_ALIASES)
    renamed = raw.withColumnsRenamed(HEADER_ALIASES)
    return renamed.select(*[parsed(F.col(n), t).alias(n) for n, t in TABLES[table].columns])


def _each_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """`df` with every string column changed."""
    return df.select(*[change(df[f.name]).alias(f.name) if isinstance(f.dataType, StringType) else df[f.name] for f in df.schema.fields])


def write_report(df: DataFrame, path: str, fmt: str = "csv") -> str:
    """Write a result to the folder `path` for a reporting tool, in place of any earlier export; return `path`.

    Whatever reads the folder finds one export: the new one is written beside it and moved in
    when it is complete, and the one before stays in `<path>-versions`. Delimited text has a
    header; NULL is written as `\\N` and the empty string as `""`, so
    both survive a round trip. Text that looks like the mark of NULL gets one more backslash. Columnar output is Parquet.
    """
    version = version_beside(path)
    if fmt == "parquet":
        df.write.parquet(version)
    elif fmt == "csv":
        marked = _each_text(df, lambda c: F.when(c.rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(c))
        marked.write.options(**CSV_FORMAT, **CSV_TIMES, nullValue=CSV_NULL, emptyValue='""').csv(version)
    else:
        raise ValueError("fmt must be 'csv' or 'parquet'")
    publish(df.sparkSession, version, path)
    return path


def read_report(spark: SparkSession, path: str, schema: StructType, fmt: str = "csv") -> DataFrame:
    """Read the export at `path` with the result's own types."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    rows = spark.read.options(**CSV_FORMAT, **CSV_TIMES, multiLine="true", nullValue=CSV_NULL, emptyValue="").schema(schema).csv(path)
    return _each_text(rows, lambda c: F.when(c.rlike(r"^\\{2,}N$"), F.substr(c, F.lit(2))).otherwise(c))


def export_report(df: DataFrame, path: str, fmt: str = "csv") -> DataFrame:
    """Write `df` under `path`, replacing earlier exports, and return the rows read back."""
    write_report(df, path, fmt)
    return read_report(df.sparkSession, path, df.schema, fmt)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet version under `path` and return that version read back."""
    folder = new_version(path)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_table_version(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The newest complete Parquet version under `path`."""
    folder = latest_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no complete table under {path}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(folder)
