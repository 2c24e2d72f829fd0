"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from mercato.session import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/mercato/{name}/{uuid.uuid4().hex}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """`rows` written and read again: cuts lineage like a checkpoint, in a fraction of the space."""
    folder = new_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
