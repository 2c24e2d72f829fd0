"""Streaming reads of the marketplace tables as files arrive in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.sources.schema import TABLES
from mercato.sources.tables import is_folder


def table_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """Rows of `table` as its Parquet files arrive, in file order.

    The table is the folder `<folder>/<stem>.parquet` of part files if there is one, else the
    files `<stem>*.parquet` in `folder`.
    """
    spec = TABLES[table]
    reader = spark.readStream.schema(spec.schema)
    own = f"{folder.rstrip('/')}/{spec.stem}.parquet"
    if is_folder(spark, own):
        folder = own
    else:
        reader = reader.option("pathGlobFilter", f"{spec.stem}*.parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)
