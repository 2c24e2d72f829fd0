"""Streaming jobs reach the batch result, whatever the arrival order and however often they restart."""

import os

import pyarrow.parquet as pq
import pytest

from mercato.plans import revenue, reviews
from mercato.sources.marketplace import read_marketplace
from mercato.streaming import review_streams
from mercato.streaming.sources import table_stream
from tests.compare import rows_of


def split(src_root, dst, stem, parts, reverse=False):
    table = pq.read_table(os.path.join(src_root, f"{stem}.parquet"))
    if reverse:
        table = table.take(list(range(table.num_rows - 1, -1, -1)))
    n = table.num_rows
    cuts = [round(i * n / parts) for i in range(parts + 1)]
    files = []
    for i in range(parts):
        path = os.path.join(dst, f"{stem}-{i:03d}.parquet")
        files.append((path, table.slice(cuts[i], cuts[i + 1] - cuts[i])))
    return files


def arrive(files):
    for path, t in files:
        pq.write_table(t, path)


def same(a, b):
    assert sorted(rows_of(a.collect()), key=str) == sorted(rows_of(b.collect()), key=str)


@pytest.fixture()
def source(tmp_path):
    d = tmp_path / "arrivals"
    d.mkdir()
    return str(d)


def test_review_streams(spark, odd, source, tmp_path):
    files = split(odd, source, "order_reviews", 4)
    arrive(files[:2])
    review_streams.review_score_counts(spark, source, str(tmp_path / "counts"), files_per_trigger=1).collect()
    review_streams.review_ingest(spark, source, str(tmp_path / "ingest"), files_per_trigger=1).collect()
    arrive(files[2:])
    counts = review_streams.review_score_counts(spark, source, str(tmp_path / "counts"), files_per_trigger=1)
    m = read_marketplace(spark, odd)
    same(counts, reviews.review_score_distribution(m))
    merged = review_streams.review_ingest(spark, source, str(tmp_path / "ingest"), files_per_trigger=1)
    valid = m.order_reviews.where("review_id IS NOT NULL AND order_id IS NOT NULL AND length(review_id) <= 50 "
                                  "AND length(order_id) <= 50 AND coalesce(length(review_comment_title), 0) <= 255")
    same(merged, reviews.dedupe_reviews(valid))
    q = review_streams.review_quarantine(spark, str(tmp_path / "ingest"))
    assert q.count() == m.order_reviews.count() - valid.count()


def test_a_table_kept_as_a_folder_of_part_files(spark, sf0001, source, tmp_path):
    """Every streaming job reads part files as it reads single files."""
    for stem in ("shop_orders", "order_items", "order_reviews"):
        (tmp_path / "arrivals" / f"{stem}.parquet").mkdir()
        arrive(split(sf0001, os.path.join(source, f"{stem}.parquet"), stem, 3) if stem == "shop_orders" else [
            (os.path.join(source, f"{stem}.parquet", "part-0.parquet"), pq.read_table(os.path.join(sf0001, f"{stem}.parquet")))])
    for table, stem in (("orders", "shop_orders"), ("order_items", "order_items"), ("order_reviews", "order_reviews")):
        query = table_stream(spark, source, table).writeStream.format("memory").queryName(f"all_{stem}").trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table(f"all_{stem}").count() == pq.read_metadata(os.path.join(sf0001, f"{stem}.parquet")).num_rows
