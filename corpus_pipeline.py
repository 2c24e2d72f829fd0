"""From raw documents to training tokens, in stages that are each written and read again.

`STAGES` lists the stages in order. Each takes (spark, docs, root), where docs is what the
stage before kept and root the folder of `<table>.parquet` tables, and returns a DataFrame.
All but the last return the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import byte_bpe, decontamination, line_dedup, simhash, toxicity
from mercato.llm.lookup import without
from mercato.llm.sampling import remainder
from mercato.llm.stored import new_folder, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more, learned from the labelled ones among them."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(remainder("doc_id", 3) != 1)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return without(docs, scored.where("score >= 0.7").select("doc_id").distinct().checkpoint(), "doc_id")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out lines that nearly repeat an earlier line; every document stays, if with less text."""
    return line_dedup.remove_repeated_lines(docs, similarity=0.8).withColumn(
        "n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    ).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    found = simhash.near_duplicates(docs, words=4, bits=4)
    return without(docs, found.where("doc_id != component_id").select("doc_id").distinct().checkpoint(), "doc_id")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"), words=5, containment=0.8)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each text, with whether they decode to the text again.

    The vocabulary file lies in the folder that TOKENIZER_DIR names. The ids are written before
    they are decoded, so no Python worker holds what the encoder and the decoder remember at once.
    """
    vocabulary = byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    texts = docs.select("doc_id", "lang", "source", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"), "text")
    ids = stored(byte_bpe.encode(texts, vocabulary), "token_ids")
    decoded = byte_bpe.decode(ids.withColumn("again", F.col("ids")), vocabulary, ids="again")
    return decoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", (F.sha2("decoded", 256) == F.col("digest")).alias("lossless"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents; each stage's rows are kept in a new folder under the shared checkpoint folder."""
    root = root.rstrip("/")
    folder = new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
