"""Where jobs keep what they write: the shared folder the cluster names in `spark.checkpoint.dir`.

Jobs that write tables (exports, loaded tables, streaming state) put them under
`<shared>/mercato/<job>` unless given an explicit folder. The folder must be visible to
every executor (HDFS, object store or a shared mount), which is also what checkpointing needs.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return d.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str, folder: str | None = None) -> str:
    """`folder` if given, else `<shared>/mercato/<job>/<tag of source>`.

    Outputs are kept apart per input folder, so the same job over two inputs never merges
    one input's state or tables into the other's.
    """
    if folder:
        return folder.rstrip("/")
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/mercato/{job}/{tag}"
