"""Read delimited exports whose files may list their columns in different orders.

Each file is read by its own header: a first pass over the text finds every file's header line
and whether any quoted value holds a line break, and files that agree in both are then read
together. Only files with such line breaks are read whole by one task; Spark splits all others.

An unquoted empty value is NULL, a quoted one is the empty string. All other text is kept as it
is, blanks, line ends and marks like `\\N` included.
"""

from __future__ import annotations

import csv
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Column that holds the text of a row whose number of values differs from its header's.
BROKEN = "_broken_row"
CSV_FORMAT = {"header": "true", "escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _layouts(spark: SparkSession, path: str) -> dict[tuple[str, bool], list[str]]:
    """The files under `path` by header line and by whether values hold line breaks."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        "value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("place"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    files = lines.groupBy("file_path").agg(
        F.min_by(F.when(F.col("file_block_start") == 0, F.col("value")), F.when(F.col("file_block_start") == 0, F.col("place"))).alias("header"),
        F.max(quotes % 2 == 1).alias("broken_lines"),
    )
    jvm, found = spark.sparkContext._jvm, defaultdict(list)
    for file in files.collect():  # one row per file, of which the driver holds a list anyway
        found[file.header.removeprefix("\ufeff"), file.broken_lines].append(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file.file_path)).toString())
    return found


def read_by_header(spark: SparkSession, path: str, aliases: dict[str, str] | None = None) -> DataFrame:
    """Every row of the files under `path` (a file, a folder or a pattern), all values as text.

    Columns have the names and the order of the first file's header, and `BROKEN` follows. Files
    are matched by column name, also where one spells a name as in `aliases` (misspelt to
    right) and another doesn't. A file that lacks a column, or has one of its own, is an error.
    """
    aliases = aliases or {}
    columns, parts = None, []
    for (line, broken_lines), files in sorted(_layouts(spark, path).items(), key=lambda x: min(x[1])):
        header = next(csv.reader([line.removesuffix("\r")]))
        plain = [aliases.get(c, c) for c in header]
        if columns is None:
            columns = dict(zip(plain, header, strict=True))
        if sorted(plain) != sorted(columns):
            raise ValueError(f"{min(files)}: its columns {sorted(plain)} are not {sorted(columns)}")
        schema = StructType([StructField(c, StringType()) for c in [*plain, BROKEN]])
        # A mark that no text holds stands for NULL, so that the empty string isn't taken for it.
        options = CSV_FORMAT | {"lineSep": "\n", "multiLine": broken_lines, "nullValue": uuid.uuid4().hex, "emptyValue": "", "columnNameOfCorruptRecord": BROKEN}
        rows = spark.read.options(**options).schema(schema).csv(files)
        if line.endswith("\r"):  # then a return is left at the end of each row's last value, and is all there is of NULL
            last = F.col(plain[-1])
            rows = rows.withColumn(plain[-1], F.when(last.endswith("\r"), F.when(last != "\r", F.left(last, F.length(last) - 1))).otherwise(last))
        parts.append(rows.select(*[F.col(c).alias(name) for c, name in columns.items()], BROKEN))
    if not parts:
        raise FileNotFoundError(f"no delimited files under {path}")
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionAll(part)
    return rows
