"""Import checks with planted defects, CSV reading by header, and export round trips."""

import datetime as dt
from decimal import Decimal

import pytest

from mercato.sources.io import export_report
from pyspark.sql import functions as F

from mercato.sources import io, loading
from mercato.sources.csv_files import read_by_header
from mercato.sources.marketplace import read_marketplace
from mercato.sources.schema import TABLES
from tests.fixtures import frame


def reasons(df):
    return sorted((r.reject_reason or "", r.order_id, r.order_item_id) for r in df.collect())


def test_reject_reasons_in_order(spark):
    # made-up item rows with planted defects
    t = dt.datetime(2018, 1, 1)
    rows = [
        ("a", 1, "p", "s", t, Decimal("1.00"), Decimal("0.00")),
        ("a", 1, "p", "s", t, Decimal("1.00"), Decimal("0.00")),   # exact copy
        ("b", 1, "p", "s", t, Decimal("1.00"), Decimal("0.00")),
        ("b", 1, "p", "s", t, Decimal("2.00"), Decimal("0.00")),   # same key, other values
        (None, 1, "p", "s", t, Decimal("1.00"), Decimal("0.00")),  # NULL key
        ("c", 1, "x" * 51, "s", t, Decimal("1.00"), Decimal("0.00")),  # id too long
        ("d", 1, "p", "s", t, Decimal("1.00"), Decimal("0.00")),
    ]
    got = reasons(loading.validate_rows(frame(spark, "order_items", rows), "order_items"))
    assert got == sorted([
        ("", "a", 1), ("repeated_row", "a", 1), ("duplicate_key", "b", 1), ("duplicate_key", "b", 1),
        ("null_key", None, 1), ("too_long", "c", 1), ("", "d", 1),
    ])


def test_many_copies_expand_over_chunks(spark, monkeypatch):
    monkeypatch.setattr(loading, "COPY_CHUNK", 3)
    # made-up item rows: 8 copies of one row, 7 copies of a row whose key also has another row
    t = dt.datetime(2018, 1, 1)
    a = ("a", 1, "p", "s", t, Decimal("1.00"), Decimal("0.00"))
    b = ("b", 1, "p", "s", t, Decimal("1.00"), Decimal("0.00"))
    b2 = ("b", 1, "p", "s", t, Decimal("2.00"), Decimal("0.00"))
    rows = [a] * 8 + [b] * 7 + [b2]
    got = reasons(loading.validate_rows(frame(spark, "order_items", rows), "order_items"))
    want = [("", "a", 1)] + [("repeated_row", "a", 1)] * 7
    want += [("duplicate_key", "b", 1)] * 2 + [("repeated_row", "b", 1)] * 6
    assert got == sorted(want)


@pytest.mark.parametrize("few", [0, 2, 100])
def test_repeated_keys_judged_alike_however_many(spark, monkeypatch, few):
    monkeypatch.setattr(loading, "FEW_KEYS", few)
    # made-up item rows: two keys repeat; a row that fails for another reason shares one of them
    t = dt.datetime(2018, 1, 1)

    def item(order, product="p", price="1.00"):
        return (order, 1, product, "s", t, Decimal(price), None)

    rows = [item("a"), item("a"), item("a", "x" * 51), item("b"), item("b", price="2.00"), item("c"), item(None), item(None)]
    judged = loading.validate_rows(frame(spark, "order_items", rows), "order_items")
    assert judged.columns == [*TABLES["order_items"].column_names, loading.REASON]
    assert reasons(judged.where("order_id IS NOT NULL")) == sorted([
        ("", "a", 1), ("repeated_row", "a", 1), ("too_long", "a", 1), ("duplicate_key", "b", 1), ("duplicate_key", "b", 1), ("", "c", 1)])
    assert [r.reject_reason for r in judged.where("order_id IS NULL").collect()] == ["null_key"] * 2


def test_rows_without_repeated_keys_are_not_shuffled(spark):
    rows = [(f"c{i}", "u", 1, "x", "SP") for i in range(5)] + [(None, "u", 1, "x", "SP")] * 2
    judged = loading.validate_rows(frame(spark, "customers", rows), "customers")
    assert judged.count() == 7
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Aggregate" not in plan


def test_state_trailing_blank_is_not_too_long(spark):
    rows = [("c1", "u1", 1, "x", "SP "), ("c2", "u2", 2, "y", "SPX")]
    out = {r.customer_id: (r.customer_state, r.reject_reason)
           for r in loading.validate_rows(frame(spark, "customers", rows), "customers").collect()}
    assert out == {"c1": ("SP", None), "c2": ("SPX", "too_long")}


def test_load_counts_add_up_and_match_reasons(spark, odd, tmp_path):
    out = str(tmp_path / "load")
    counts = {r.table_name: r for r in loading.load_marketplace_tables(spark, odd, out).collect()}
    assert len(counts) == 9
    for r in counts.values():
        assert r.rows_loaded + r.rows_rejected == r.rows_read
    per_table = {}
    for r in loading.reject_reasons(read_marketplace(spark, odd)).collect():
        per_table[r.table_name] = per_table.get(r.table_name, 0) + r.rows
    for name, r in counts.items():
        assert per_table.get(name, 0) == r.rows_rejected
    loaded = loading.read_loaded(spark, out)
    assert loaded.order_items.count() == counts["order_items"].rows_loaded
    again = {r.table_name: r for r in loading.load_marketplace_tables(spark, odd, out).collect()}
    assert again == counts


def test_csv_load_by_header_with_misspelt_columns(spark, tmp_path):
    path = tmp_path / "products.csv"
    # made-up product rows; columns deliberately out of declared order, headers misspelt
    path.write_text(
        "product_category_name,product_id,product_name_lenght,product_description_lenght,product_photos_qty,"
        "product_weight_g,product_length_cm,product_height_cm,product_width_cm\n"
        '"cama, mesa e banho",p1,40,"287",1,225,16,10,14\n'
        "perfumaria,p2,x,,2,1000,30,18,20\n"
    )
    df = io.load_table(spark, "products", str(path))
    assert df.columns == TABLES["products"].column_names
    rows = {r.product_id: r for r in df.collect()}
    assert rows["p1"].product_category_name == "cama, mesa e banho"
    assert rows["p1"].product_name_length == 40
    assert rows["p2"].product_name_length is None
    raw = read_by_header(spark, str(path))
    judged = {r.product_id: r.reject_reason for r in loading.validate_rows(raw, "products").collect()}
    assert judged == {"p1": None, "p2": "unparseable"}


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_export_round_trip_keeps_text_nulls_and_types(spark, tmp_path, fmt):
    # made-up review texts with commas, quotes, line breaks, tabs and non-ASCII characters
    rows = [
        ("r1", "o1", 5, 'Ótimo, "recomendo"', "chegou\nrápido\r\nobrigado", dt.datetime(2018, 1, 1), None),
        ("r2", "o2", None, "", None, dt.datetime(2018, 1, 2), dt.datetime(2018, 1, 3, 4, 5, 6, 7)),
        ("r3", "o3", 1, None, "tab\there 😀 ", dt.datetime(2018, 1, 3), dt.datetime(2018, 1, 4)),
    ]
    df = frame(spark, "order_reviews", rows)
    path = str(tmp_path / "export")
    io.export_report(df.where(F.col("review_id") == "r1"), path, fmt).collect()
    back = io.export_report(df, path, fmt)
    plain = spark.read.parquet(path) if fmt == "parquet" else spark.read.csv(path, header=True, multiLine=True, escape='"')
    assert plain.count() == 3  # whoever reads the folder as it stands finds one export
    assert back.schema == df.schema
    assert sorted(back.collect()) == sorted(df.collect())


def test_text_that_looks_like_the_mark_of_null(spark, tmp_path):
    df = spark.createDataFrame([(1, "\\N"), (2, None), (3, ""), (4, "\\\\N"), (5, "N")], "i int, t string")
    got = {r.i: r.t for r in export_report(df, str(tmp_path / "out"), "csv").collect()}
    assert got == {1: "\\N", 2: None, 3: "", 4: "\\\\N", 5: "N"}


def test_export_never_replaces_foreign_files(spark, tmp_path):
    (tmp_path / "mine").mkdir()
    (tmp_path / "mine" / "notes.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        io.write_report(spark.range(3), str(tmp_path / "mine"))
    assert (tmp_path / "mine" / "notes.txt").read_text() == "kept"
