"""Find benchmark items inside documents, by containment of word shingles.

A document holds an item if it has a given share of the item's shingles, however long the
document is. Items are put into classes by size. A class has a sketch size: so many of an
item's smallest shingle hashes that a document holding the item can't lack them all. The
search looks up every shingle of every document in the sketches; what it finds is verified by
counting the item's shingles in the document, as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.lookup import Maybe, without


def _words(text: Column) -> Column:
    # White space at either end leaves an empty word there.
    return F.array_remove(F.split(F.lower(text), r"\s+"), "")


def _shingles(words: Column, size: int, join) -> Column:
    """One entry for each run of `size` words; fewer words make one run."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0)))
    return F.transform(starts, lambda i: join(*(F.get(words, i + k) for k in range(size))))


def _with_shingles(rows: DataFrame, key: str, size: int, join, shorter: list[int] = ()) -> DataFrame:
    """(key, shingle) for every run of `size` words, and of each `shorter` size; none for texts without words, or without key."""
    usable = rows.where(F.col(key).isNotNull() & F.col("text").rlike(r"\S")).select(key, _words(F.col("text")).alias("words"))
    return usable.select(key, F.explode(F.concat(*(_shingles(F.col("words"), n, join) for n in (size, *shorter)))).alias("shingle"))


def _as_text(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def find_contamination(docs: DataFrame, benchmark: DataFrame, words: int = 5, containment: float = 0.8) -> DataFrame:
    """Which of `docs(doc_id, text)` hold which of `benchmark(item_id, text)`.

    Returns (doc_id, item_id, containment): the share of the item's distinct shingles of
    `words` words that the document has, where it is `containment` or more. Letter case and
    white space don't matter. An item with fewer words is one shingle, found wherever a
    document has just these words in a row. Rows without id or words match nothing; rows that
    share an id count as one text.
    """
    n_words = F.size(_words(F.col("text")))
    shorter = [r.n for r in benchmark.select(n_words.alias("n")).where(F.col("n").between(1, words - 1)).distinct().collect()]
    items = _with_shingles(benchmark, "item_id", words, _as_text).distinct()
    sizes = items.groupBy("item_id").agg(F.count("*").alias("size"))
    # The class holds sizes up to a power of two, and the sketch suits the largest of them.
    largest = F.pow(2, F.ceil(F.log2("size")))
    sketch_size = (largest - F.ceil(largest * containment - 1e-9) + 1).cast("int")
    hashed = _with_shingles(benchmark, "item_id", words, F.xxhash64).groupBy("item_id").agg(F.array_sort(F.collect_set("shingle")).alias("all"))
    sketches = hashed.join(sizes, "item_id").select("item_id", F.explode(F.slice("all", F.lit(1), sketch_size)).alias("shingle")).checkpoint()

    seen = Maybe(sketches, "shingle").holds(_with_shingles(docs, "doc_id", words, F.xxhash64, shorter), "shingle").where("held")
    found = seen.join(sketches, "shingle").select("doc_id", "item_id").distinct().checkpoint()

    suspects = Maybe(found, "doc_id").holds(docs.select("doc_id", "text"), "doc_id").where("held")
    shared = _with_shingles(suspects, "doc_id", words, _as_text, shorter).join(items, "shingle").distinct()
    counted = shared.groupBy("doc_id", "item_id").agg(F.count("*").alias("shared")).join(found, ["doc_id", "item_id"])
    share = F.col("shared") / F.col("size")
    return counted.join(sizes, "item_id").where(share >= containment - 1e-9).select("doc_id", "item_id", share.alias("containment"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, words: int = 5, containment: float = 0.8) -> DataFrame:
    """`docs` without the documents that hold a benchmark item; rows without doc_id stay."""
    found = find_contamination(docs, benchmark, words, containment)
    return without(docs, found.select("doc_id").distinct().checkpoint(), "doc_id")
