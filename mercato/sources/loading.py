"""Import with declared limits: each row is loaded or quarantined with the first reason that applies.

Reasons, in order:

- `null_key`: a declared key column is NULL;
- `unparseable`: (text input only) a non-NULL value does not parse as its declared type;
- `too_long`: a string exceeds its declared limit (state codes are judged after removing
  trailing blanks, as in a CHAR(2) column);
- `repeated_row`: an extra exact copy of a row that passed the checks above (one copy stays);
- `duplicate_key`: the key still occurs on more than one of the remaining rows (all of them).

Tables without a declared key (reviews, geolocation) keep repeats and can only be
`too_long`. Repeats and key clashes are judged over the rows that passed the row-level
checks. A first look at the keys alone finds those that occur more than once; rows with any
other key need no shuffle. The rest are judged with aggregations rather than a window over the key: identical rows collapse into
one row with a copy count before the shuffle, so a row or key repeated a billion times
never lands whole in one task, and the extra copies are written back out in bounded chunks
spread over tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mercato.functions.parsing import parsed
from mercato.operators.profile import profile_columns
from mercato.sources.csv_files import BROKEN, read_by_header
from mercato.sources.marketplace import Marketplace, read_marketplace
from mercato.sources.schema import HEADER_ALIASES, STATE_COLUMNS, TABLES
from mercato.sources.tables import latest_version, mark_complete, new_version, publish, version_beside

REASON = "reject_reason"


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def validate_rows(df: DataFrame, table: str) -> DataFrame:
    """The table's declared columns plus `reject_reason` (NULL for rows that load).

    `df` may be typed (Parquet) or all text (raw CSV); text that has no value of its declared
    type is `unparseable`. Values are otherwise never changed, except
    that trailing blanks of state codes are removed. The keys that repeat are looked up at once,
    and they and their rows are kept in the checkpoint folder.
    """
    spec = TABLES[table]
    df = df.withColumnsRenamed({k: v for k, v in HEADER_ALIASES.items() if k in df.columns})
    types = dict(df.dtypes)
    cols, unparsed = [], []
    for name, dtype in spec.columns:
        c = F.col(name)
        if types[name] != dtype.simpleString():
            if isinstance(df.schema[name].dataType, StringType):
                unparsed.append(c.isNotNull() & parsed(c, dtype).isNull())
                c = parsed(c, dtype)
            else:
                c = c.try_cast(dtype)
        if name in STATE_COLUMNS:
            c = F.rtrim(c)
        cols.append(c.alias(name))
    typed = df.select(*cols, _any(unparsed).alias("_unparsed"))

    null_key = _any([F.col(k).isNull() for k in spec.key])
    too_long = _any([F.length(F.col(c)) > n for c, n in spec.limits.items()])
    row_reason = (
        F.when(null_key, F.lit("null_key"))
        .when(F.col("_unparsed"), F.lit("unparseable"))
        .when(too_long, F.lit("too_long"))
    )
    checked = typed.withColumn(REASON, row_reason).drop("_unparsed")
    if not spec.key:
        return checked

    passed = F.col(REASON).isNull()
    repeated = checked.where(passed).groupBy(*spec.key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1).checkpoint()
    found = repeated.count()
    if found == 0:
        return checked
    if found <= FEW_KEYS:
        checked = checked.join(F.broadcast(repeated), list(spec.key), "left")
        to_judge = passed & F.col("_rows").isNotNull()
    else:
        to_judge = passed
    settled = checked.where(~to_judge).select(*spec.column_names, REASON)
    # Written once: the variants, the kept copies and the extra ones all read it.
    copies = checked.where(to_judge).groupBy(*spec.column_names).agg(F.count(F.lit(1)).alias("_copies")).checkpoint()
    variants = copies.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("_variants"))
    distinct_rows = copies.join(variants, list(spec.key))
    kept_copy = distinct_rows.select(
        *spec.column_names, F.when(F.col("_variants") > 1, F.lit("duplicate_key")).alias(REASON))
    extra = distinct_rows.where(F.col("_copies") > 1).withColumn("_extra", F.col("_copies") - 1)
    extra_copies = _expand(extra, "_extra", spec.column_names, list(spec.key)).withColumn(
        REASON, F.lit("repeated_row"))
    judged = kept_copy.unionByName(extra_copies)
    return judged.unionByName(settled)


COPY_CHUNK = 1 << 20
# So many repeated keys (a few ids within their length limits each) are sent to every task; with more, all rows are grouped.
FEW_KEYS = 100_000


def _expand(df: DataFrame, count: str, columns: list[str], spread_by: list[str]) -> DataFrame:
    """`count` copies of each row of `df`, as rows. Each row is first cut into chunks of at
    most COPY_CHUNK copies; the chunks are hashed over tasks, and each task generates its
    chunks' copies, so a row copied very many times is written out by many tasks."""
    last_chunk = F.floor((F.col(count) - 1) / COPY_CHUNK).cast("long")
    chunks = df.select(*columns, count, F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)).alias("_chunk"))
    sized = chunks.withColumn("_size", F.least(F.lit(COPY_CHUNK).cast("long"), F.col(count) - F.col("_chunk") * COPY_CHUNK))
    spread = sized.repartition(*[F.col(c) for c in spread_by], F.col("_chunk"))
    return spread.select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"))).alias("_i")).drop("_i")


def reject_reasons(m: Marketplace) -> DataFrame:
    """Rejected rows per stored table name and reason."""
    per_table = [
        validate_rows(m.table(name), name)
        .where(F.col(REASON).isNotNull())
        .groupBy(REASON)
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .select(F.lit(spec.stem).alias("table_name"), REASON, "rows")
        for name, spec in TABLES.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), per_table)


def load_marketplace_tables(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Import the nine tables stored under `root` into a new load version under `out`: loaded
    rows in `tables/<name>`, rejected rows with table name and reason in `quarantine/<name>`.
    Returns rows read, loaded and rejected per table, counted from the written folders.

    Each table is classified once (persisted), then written twice. The version is marked
    complete only after all tables are written; a rerun over the same input writes a new
    version with the same rows, which `read_loaded` then returns.
    """
    m = read_marketplace(spark, root)
    run = new_version(out)
    counts = []
    for name, spec in TABLES.items():
        source = m.table(name)
        judged = validate_rows(source, name).persist(StorageLevel.MEMORY_AND_DISK)
        good = judged.where(F.col(REASON).isNull()).drop(REASON)
        bad = judged.where(F.col(REASON).isNotNull()).select(
            F.lit(spec.stem).alias("table_name"), REASON, *spec.column_names)
        try:
            good.write.parquet(f"{run}/tables/{spec.stem}")
            bad.write.parquet(f"{run}/quarantine/{spec.stem}")
        finally:
            judged.unpersist()
        loaded = spark.read.schema(good.schema).parquet(f"{run}/tables/{spec.stem}").agg(F.count(F.lit(1))).scalar()
        rejected = spark.read.schema(bad.schema).parquet(f"{run}/quarantine/{spec.stem}").agg(
            F.count(F.lit(1))).scalar()
        counts.append(source.agg(F.count(F.lit(1)).alias("read")).select(
            F.lit(spec.stem).alias("table_name"),
            F.col("read").cast("long").alias("rows_read"),
            loaded.cast("long").alias("rows_loaded"),
            rejected.cast("long").alias("rows_rejected"),
        ))
    mark_complete(spark, run)
    return reduce(lambda a, b: a.unionByName(b), counts)


def read_loaded(spark: SparkSession, out: str) -> Marketplace:
    """The tables of the newest complete load under `out`."""
    run = latest_version(spark, out, "_COMPLETE")
    if run is None:
        raise FileNotFoundError(f"no complete load under {out}")
    return Marketplace(**{n: spark.read.schema(s.schema).parquet(f"{run}/tables/{s.stem}") for n, s in TABLES.items()})


def typed_rows(raw: DataFrame, table: str) -> DataFrame:
    """Rows read as text, with their declared types and `reject_reason`: which value doesn't fit, NULL if all do.

    Columns keep the names they came with, misspelt ones too.
    """
    types = dict(TABLES[table].columns)
    names = [c for c in raw.columns if c != BROKEN]
    kinds = {c: types.get(HEADER_ALIASES.get(c, c)) for c in names}
    if sorted(HEADER_ALIASES.get(c, c) for c in names) != sorted(types):
        raise ValueError(f"{table}: its columns are {sorted(types)}, not {sorted(names)}")
    misfits = [F.when(F.col(c).isNotNull() & parsed(F.col(c), t).isNull(), F.lit(f"{c} is not {t.simpleString()}")) for c, t in kinds.items()]
    reason = F.coalesce(F.when(F.col(BROKEN).isNotNull(), F.lit("number of values differs from the header's")), *misfits)
    return raw.select(*[parsed(F.col(c), t).alias(c) for c, t in kinds.items()], reason.alias(REASON), F.struct(*names).alias("_raw"))


def import_csv_tables(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Import the nine tables from delimited files into `out`, and profile every column as loaded.

    `<folder>/<table>` (a file or a folder of files) holds each table. Rows that load keep every
    value; a row with a value that doesn't fit its column's type goes to `<out>/quarantine` whole,
    with table name, reason and its texts as JSON. Loaded tables are `<out>/<table>.parquet`, where
    `read_marketplace` finds them. `out` is replaced as a whole once all tables are
    written, so a rerun over the same files leaves the same rows. Keys are not judged here; `load_marketplace_tables` does that.

    Returns table_name, column_name, rows, rejected, filled, distinct_values and characters.
    """
    version = version_beside(out)
    for name, spec in TABLES.items():
        judged = typed_rows(read_by_header(spark, f"{folder.rstrip('/')}/{spec.stem}", HEADER_ALIASES), name)
        judged.where(F.col(REASON).isNull()).drop(REASON, "_raw").write.parquet(f"{version}/{spec.stem}.parquet")
        judged.where(F.col(REASON).isNotNull()).select(
            F.lit(spec.stem).alias("table_name"), REASON, F.to_json("_raw").alias("row")).write.mode("append").parquet(f"{version}/quarantine")
    mark_complete(spark, version, "_SUCCESS")
    publish(spark, version, out)

    rejected = spark.read.parquet(f"{out}/quarantine").groupBy("table_name").agg(F.count(F.lit(1)).alias("rejected"))
    profiles = [
        profile_columns(spark.read.parquet(f"{out}/{spec.stem}.parquet")).withColumn("table_name", F.lit(spec.stem)) for spec in TABLES.values()
    ]
    return reduce(DataFrame.unionByName, profiles).join(rejected, "table_name", "left").select(
        "table_name", "column_name", "rows", F.coalesce("rejected", F.lit(0).cast("long")).alias("rejected"), "filled", "distinct_values", "characters")
