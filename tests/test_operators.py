"""Custom operators against brute-force versions over small inputs built here."""

import datetime
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from mercato.functions.expressions import percent, ratio
from mercato.functions.text import fold_city
from mercato.operators.components import connected_components, shared_value_components
from mercato.operators.dedupe import keep_first
from mercato.operators.ranking import rank_and_position, tile_of_position
from tests.operators_support import components_by_union_find


def test_rank_and_position_match_single_task_windows(spark):
    rnd = random.Random(7)
    # many ties, so equal values straddle the boundaries of the sorted partitions
    rows = [(f"k{i:04d}", Decimal(rnd.choice([5, 10, 10, 10, 20, 30, 30, 40]))) for i in range(500)]
    df = spark.createDataFrame(rows, "key string, v decimal(10,2)").repartition(8)
    got = rank_and_position(df, "v", ["key"]).select(
        "key", "_rank", "_position", tile_of_position("_position", "_total", 10).alias("tile")
    )
    w_rank = Window.orderBy(F.col("v").desc())
    w_pos = Window.orderBy(F.col("v").desc(), F.col("key"))
    want = df.select(
        "key",
        F.rank().over(w_rank).cast("long").alias("_rank"),
        F.row_number().over(w_pos).cast("long").alias("_position"),
        F.ntile(10).over(w_pos).alias("tile"),
    )
    assert sorted(got.collect()) == sorted(want.collect())


def test_rank_and_position_exact_when_one_value_holds_a_third_of_rows(spark):
    rnd = random.Random(5)
    rows = [(f"s{i:05d}", Decimal(100) if i % 3 == 0 else Decimal(rnd.randint(1, 400))) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, v decimal(10,2)").repartition(8)
    for descending in (True, False):
        got = rank_and_position(df, "v", ["key"], descending=descending).select("key", "_rank", "_position", "_total")
        order = F.col("v").desc() if descending else F.col("v").asc()
        want = df.select(
            "key",
            F.rank().over(Window.orderBy(order)).cast("long").alias("_rank"),
            F.row_number().over(Window.orderBy(order, F.col("key"))).cast("long").alias("_position"),
            F.lit(3000).cast("long").alias("_total"),
        )
        assert sorted(got.collect()) == sorted(want.collect()), descending


def test_tiles_with_fewer_rows_than_tiles(spark):
    for n in (1, 3, 7, 10, 11, 23):
        df = spark.range(n).select(F.col("id").cast("string").alias("key"), F.col("id").cast("decimal(10,2)").alias("v"))
        got = rank_and_position(df, "v", ["key"]).select("key", tile_of_position("_position", "_total", 10).alias("t"))
        want = df.select("key", F.ntile(10).over(Window.orderBy(F.col("v").desc(), "key")).alias("t"))
        assert sorted(got.collect()) == sorted(want.collect()), n


def test_ratio_rounds_half_away_from_zero_in_decimals(spark):
    row = spark.range(1).select(
        ratio(F.lit(799), F.lit(200)).alias("a"),          # 3.995 -> 4.00
        percent(F.lit(23), F.lit(160)).alias("b"),         # 14.375 -> 14.38
        ratio(F.lit(-1), F.lit(8)).alias("c"),             # -0.125 -> -0.13
        ratio(F.lit(1), F.lit(0)).alias("d"),
    ).first()
    assert (row.a, row.b, row.c, row.d) == (Decimal("4.00"), Decimal("14.38"), Decimal("-0.13"), None)


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    # a long chain (many propagation rounds), a star and random small links
    edges = [(f"o{i:03d}", f"r{i}") for i in range(30)] + [(f"o{i + 1:03d}", f"r{i}") for i in range(29)]
    edges += [(f"o{100 + i}", "rstar") for i in range(6)]
    edges += [(f"o{200 + rnd.randrange(40)}", f"rx{rnd.randrange(25)}") for _ in range(60)]
    df = spark.createDataFrame(edges, "o string, r string")
    got = {r.o: r.component for r in shared_value_components(df, "o", "r").collect()}
    assert got == components_by_union_find(edges)


def test_components_of_a_long_chain(spark):
    """A chain of 1,000 links, in mixed directions, and a node linked only to itself."""
    links = [(i, i + 1) if i % 3 else (i + 1, i) for i in range(1000)] + [(5000, 5000), (None, 3)]
    df = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.component for r in connected_components(df, "a", "b").collect()}
    assert got == {i: 0 for i in range(1001)} | {5000: 5000}


def test_fold_city():
    # made-up spellings of one city name
    assert fold_city("  São   PAULO ") == "sao paulo"
    assert fold_city("sao\tpaulo") == "sao paulo"
    assert fold_city("Itaú de Minas") == "itau de minas"
    assert fold_city(None) is None


def test_keep_first_matches_window_over_odd_rows(spark):
    rnd = random.Random(11)
    base = datetime.datetime(2018, 3, 11, 2, 30)
    stamps = [None, base, base + datetime.timedelta(microseconds=1), base - datetime.timedelta(days=400)]
    rows = []
    for i in range(600):
        # one hot key holds half of the rows; a NULL key and exact repeats are included
        k = "hot" if i % 2 == 0 else rnd.choice(["a", "b", "c", None, f"u{i}"])
        rows.append((k, rnd.choice(stamps), rnd.choice([None, -2147483648, 0, 3, 5, 2147483647]),
                     rnd.choice([None, "", "x", "y"]), rnd.choice([None, Decimal("1.50"), Decimal("-1.50")])))
    rows += rows[:40]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, score int, title string, amount decimal(10,2)")
    got = keep_first(df, ["k"], [("ts", True), ("score", True), ("title", False)])
    w = Window.partitionBy("k").orderBy(
        F.col("ts").desc_nulls_last(), F.col("score").desc_nulls_last(), F.col("title").asc_nulls_last(),
        F.col("amount").asc_nulls_last())
    want = df.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")
    assert got.columns == df.columns
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_kept_row_is_the_same_in_every_time_zone(spark):
    """On this night a clock change in Brazil skipped the hour after midnight."""
    df = spark.sql("SELECT 1 AS k, TIMESTAMP_NTZ'2017-10-15 00:40:00' AS t UNION ALL SELECT 1, TIMESTAMP_NTZ'2017-10-15 01:10:00'")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert keep_first(df, ["k"], [("t", True)]).first().t.hour == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
