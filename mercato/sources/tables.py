"""Replace-by-version table folders.

A job that "replaces" a result never deletes anything: it writes a new version folder
`<path>/v=<time>-<id>` and readers take the newest version that finished writing (Spark's
`_SUCCESS` marker, or an explicit marker for multi-table runs). A failed or interrupted
write leaves no marker, so readers keep seeing the previous version.

Tools that read a folder as it stands know nothing of versions. For them `publish` puts a finished
version in the place of the one before, which is kept beside the folder, not in it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

VERSION_PREFIX = "v="


def new_version(path: str) -> str:
    """A fresh version folder under `path`, sorting after every earlier one."""
    return f"{path.rstrip('/')}/{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def latest_version(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> str | None:
    """The newest version folder under `path` that contains `marker`, or None."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()),
        reverse=True,
    )
    for name in names:
        if name.startswith(VERSION_PREFIX) and exists(spark, f"{path.rstrip('/')}/{name}/{marker}"):
            return f"{path.rstrip('/')}/{name}"
    return None


def mark_complete(spark: SparkSession, folder: str, marker: str = "_COMPLETE") -> None:
    """Create an empty marker file in `folder`."""
    fs, p = _fs(spark, f"{folder}/{marker}")
    fs.create(p, False).close()


def version_beside(path: str) -> str:
    """A fresh version folder next to `path`, where a reader of `path` doesn't see it."""
    return new_version(f"{path.rstrip('/')}-versions")


def publish(spark: SparkSession, version: str, path: str) -> None:
    """Make `path` the finished folder `version`; what it held so far moves to a version folder beside it.

    A folder that Spark didn't write, or didn't finish, is never moved: that is an error.
    """
    fs, target = _fs(spark, path)
    if fs.exists(target):
        if not exists(spark, f"{path.rstrip('/')}/_SUCCESS"):
            raise FileExistsError(f"{path} holds something else than a finished result")
        earlier = _fs(spark, version_beside(path))[1]
        fs.mkdirs(earlier.getParent())
        if not fs.rename(target, earlier):
            raise OSError(f"{path} can't be moved to {earlier}")
    else:
        earlier = None
        fs.mkdirs(target.getParent())
    if not fs.rename(_fs(spark, version)[1], target):
        if earlier is not None:
            fs.rename(earlier, target)
        raise OSError(f"{version} can't be moved to {path}")
