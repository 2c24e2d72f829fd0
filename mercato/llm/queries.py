"""Ready-made runs of the operators over a folder of `<table>.parquet` tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import (
    byte_bpe,
    decontamination,
    fingerprints,
    language_id,
    line_dedup,
    pivot_clusters,
    sentence_pieces,
    simhash,
    substring_dedup,
    token_files,
    toxicity,
)
from mercato.llm.sampling import remainder
from mercato.llm.stored import new_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four of five documents (by hash of the id).

    Returns doc_id, held_out (not learned from), lang_pred and score.
    """
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = remainder("doc_id", 5) == 0
    trees = language_id.fit_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs.select("doc_id", "text"), trees)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document, decoded again.

    `tokenizers` is the folder of vocabulary files (default: TOKENIZER_DIR). Returns doc_id,
    n_tokens, and digests of the ids (decimal, joined by commas) and of the decoded bytes.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    vocabulary = byte_bpe.read_vocabulary(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode(_table(spark, root, "documents").select("doc_id", "text"), vocabulary)
    digest = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256)
    digested = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"), "ids")
    decoded = byte_bpe.decode(digested, vocabulary)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_files(spark: SparkSession, root: str, tokenizers: str | None = None, folder: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files, in id order, and read them back.

    `folder` must be new (default: a new one under the shared checkpoint folder). Returns
    doc_id, start (ids of all documents before), n_tokens and the crc32 of the ids.
    """
    model = token_files.TokenizerModel(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    folder = folder or new_folder(spark, "token_files")
    token_files.write_token_files(_table(spark, root, "documents"), model, folder, end_id=2)
    read = token_files.read_token_files(spark, folder)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two of three documents (by hash of the id).

    Returns doc_id, held_out (not learned from), score, predicted (1 from a score of 0.7) and the toxic passages.
    """
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 3) == 1
    model = toxicity.fit_toxicity(docs, _table(spark, root, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (hex) of every document and the smallest doc_id among its near-duplicates."""
    found = simhash.near_duplicates(_table(spark, root, "documents"), words=4, bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without lines that nearly repeat an earlier line, and how many went."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs, similarity=0.8)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item: doc_id, item_id and the share of the item found."""
    docs = _table(spark, root, "documents")
    return decontamination.find_contamination(docs, _table(spark, root, "benchmark"), words=5, containment=0.8)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, compared with those of an edited text and of the next document."""
    return fingerprints.compare_with_next(_table(spark, root, "documents"), new_folder(spark, "fingerprints"))


def document_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many lie in a passage of 20 or more seen earlier, and a digest of the rest."""
    found = substring_dedup.remove_repeated_passages(_table(spark, root, "documents"), window=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every vector of 64 components, its squared distance, the sums of those, and a digest of its centroid."""
    found = pivot_clusters.cluster_vectors(_table(spark, root, "embeddings"), clusters=40, rounds=5, dimensions=64)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def document_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document with an end id, decoded again.

    `tokenizers` is the folder of vocabulary files (default: TOKENIZER_DIR). Returns doc_id,
    n_tokens, and digests of the ids (decimal, joined by blanks) and of the decoded text.
    """
    model = sentence_pieces.read_model(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = sentence_pieces.encode(_table(spark, root, "documents").select("doc_id", "text"), model)
    digest = F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256)
    digested = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"), "ids")
    decoded = sentence_pieces.decode(digested, model)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
