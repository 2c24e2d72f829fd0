"""Importing delimited exports. All rows and files are made up for the tests, broken ones on purpose."""

import csv
import datetime as dt
import os
from decimal import Decimal

import pytest

from mercato.functions.parsing import parsed
from mercato.operators.profile import profile_columns
from mercato.sources import io
from mercato.sources.csv_files import BROKEN, read_by_header
from mercato.sources.loading import import_csv_tables
from mercato.sources.marketplace import read_marketplace
from mercato.sources.schema import TABLES
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, TimestampNTZType

HEADERS = {spec.stem: spec.column_names for spec in TABLES.values()}


def empty_exports(folder):
    for stem, names in HEADERS.items():
        (folder / stem).mkdir(parents=True)
        (folder / stem / "part-0.csv").write_text(",".join(names) + "\n")


def test_files_with_columns_in_different_orders(spark, tmp_path):
    (tmp_path / "one file.csv").write_text("seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,13023,campinas,SP\n")
    (tmp_path / "two+.csv").write_text("﻿seller_state,seller_id,seller_city,seller_zip_code_prefix\r\nRJ,s2,\"rio, de janeiro\",20031\r\n", newline="")
    (tmp_path / "three.csv").write_text('seller_city,seller_state,seller_zip_code_prefix,seller_id\n"sao\npaulo",SP,,s3\n')
    got = sorted(map(tuple, io.load_table(spark, "sellers", str(tmp_path)).collect()))
    assert got == [("s1", 13023, "campinas", "SP"), ("s2", 20031, "rio, de janeiro", "RJ"), ("s3", None, "sao\npaulo", "SP")]
    (tmp_path / "four.csv").write_text("seller_id,seller_city\ns4,santos\n")
    with pytest.raises(ValueError, match="columns"):
        read_by_header(spark, str(tmp_path))


@pytest.mark.parametrize("ends", ["\n", "\r\n"])
@pytest.mark.parametrize("broken_lines", [False, True])
def test_text_survives(spark, tmp_path, broken_lines, ends):
    texts = ["", "  padded ", "\\N", "a,b", 'say "hi"', '"', "é 😀 ç", "tab\there", "null", "\\", 'x\\"y', "#c"] + ["a\nb", "a\r\nb", "a\rb", "\n", ' "\n" '] * broken_lines
    with open(tmp_path / "t.csv", "w", newline="", encoding="utf-8") as file:
        out = csv.writer(file, quoting=csv.QUOTE_ALL, lineterminator=ends)
        out.writerow(["i", "t"])
        out.writerows(enumerate(texts))
        file.write(ends.join(["77,", "78", "79,a,b", "80,plain", ""]))
    rows = read_by_header(spark, str(tmp_path / "t.csv"))
    assert rows.columns == ["i", "t", BROKEN]
    got = {r.i: r.t for r in rows.collect() if r[BROKEN] is None}
    assert got == {**{str(i): t for i, t in enumerate(texts)}, "77": None, "80": "plain"}
    assert sorted(r.i.strip() for r in rows.collect() if r[BROKEN] is not None) == ["78", "79"]


def test_values_load_unchanged_or_not_at_all(spark):
    def values(texts, kind):
        rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
        return [r.v for r in rows.select("i", parsed(F.col("t"), kind).alias("v")).orderBy("i").collect()]

    assert values(["24", "-3", "24x", "2.5", "", None, "99999999999"], IntegerType()) == [24, -3, None, None, None, None, None]
    assert values(["1.5", "1.500", "1.005", "123456789.00", "x"], DecimalType(10, 2)) == [Decimal("1.50"), Decimal("1.50"), None, None, None]
    moment = dt.datetime(2018, 1, 2, 3, 4, 5, 600007)
    assert values(["2018-01-02 03:04:05.600007", "2018-01-02T03:04:05.6000070", "2018-01-02", "2018", "2018-01-02 03:04:05Z", "2018-01-02 03:04:05.0000001", "2018-02-30"],
                  TimestampNTZType()) == [moment, moment, dt.datetime(2018, 1, 2), None, None, None, None]


def test_profile_counts_every_column(spark):
    rows = [("a", 1, None), ("a", 2, None), ("", 2, None), (None, None, None), ("é😀", 3, None)] * 3
    got = {r.column_name: tuple(r)[1:] for r in profile_columns(spark.createDataFrame(rows, "t string, n int, `i` string").repartition(4)).collect()}
    assert got == {"t": (15, 12, 3, 12), "n": (15, 12, 3, None), "i": (15, 0, 0, 0)}
    assert [tuple(r) for r in profile_columns(spark.createDataFrame([], "n int")).collect()] == [("n", 0, 0, 0, None)]


def test_import_quarantines_and_replaces(spark, tmp_path):
    exports, out = tmp_path / "exports", str(tmp_path / "imported")
    empty_exports(exports)
    (exports / "order_payments" / "a.csv").write_text(
        "payment_value,order_id,payment_type,payment_installments,payment_sequential\n10.50,o1,voucher,24x,1\n9.00,o1,credit_card,3,1\n9.00,o1,credit_card,3,1\n")
    (exports / "order_payments" / "b.csv").write_text(
        "order_id,payment_sequential,payment_type,payment_installments,payment_value\n,2,\"\",0,1.005\n,2,\"\",0,1.00\no3,1\n")
    (exports / "products" / "a.csv").write_text(",".join(HEADERS["products"]).replace("name_length", "name_lenght") + "\np1,toys,7,1,1,1,1,1,1\n")
    for _ in range(2):
        found = {(r.table_name, r.column_name): tuple(r)[2:] for r in import_csv_tables(spark, str(exports), out).collect()}
        assert len(found) == sum(map(len, HEADERS.values()))
        assert found["order_payments", "payment_type"] == (3, 3, 3, 2, 22)
        assert found["order_payments", "order_id"] == (3, 3, 2, 1, 4)
        assert found["order_payments", "payment_value"] == (3, 3, 3, 2, None)
        assert found["shop_orders", "order_id"] == (0, 0, 0, 0, 0)
        assert read_marketplace(spark, out).order_payments.count() == 3
        assert read_marketplace(spark, out).products.head().product_name_length == 7
        rejected = spark.read.parquet(os.path.join(out, "quarantine")).collect()
        assert sorted((r.table_name, r.reject_reason) for r in rejected) == [
            ("order_payments", "number of values differs from the header's"),
            ("order_payments", "payment_installments is not int"), ("order_payments", "payment_value is not decimal(10,2)")]
        assert any('"24x"' in r.row for r in rejected)
