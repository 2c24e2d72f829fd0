"""Exactly-once micro-batch outputs without a transactional sink.

Each micro-batch writes its output to its own folder `b=<batch id>-<random>`. A batch that
is replayed after a failure (same id, same input, same state) writes an identical second
folder; readers take exactly one completed folder per batch id, so nothing is counted twice
and nothing is ever deleted. Results are then a small aggregate over all batch folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from mercato.sources.tables import _fs, exists


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/b={batch_id:020d}-{uuid.uuid4().hex[:8]}"


def committed_batches(spark: SparkSession, path: str) -> list[str]:
    """One completed folder per batch id under `path`."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    chosen: dict[str, str] = {}
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("b=") and exists(spark, f"{path}/{name}/_SUCCESS"):
            batch = name.split("-", 1)[0]
            chosen[batch] = min(chosen.get(batch, name), name)
    return [f"{path.rstrip('/')}/{chosen[b]}" for b in sorted(chosen)]


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All committed batch outputs under `path` as one DataFrame (empty if none)."""
    folders = committed_batches(spark, path)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has arrived, then stop; progress is kept in `checkpoint`,
    so the next run resumes after the last committed batch."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
