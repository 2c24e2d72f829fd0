"""Clusters of vectors and SentencePiece ids, held against brute force and the library. All rows are made up."""

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pytest

from mercato.llm import pivot_clusters, queries, sentence_pieces

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder of vocabularies")


def brute_force_clusters(rows, k, rounds, d):
    """Plain Python integers throughout."""
    kept = [(i, [math.floor(256 * float(x)) for x in v]) for i, v in rows
            if v is not None and len(v) == d and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:k]]

    def assign():
        found = [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in kept]
        return [j for _, j in found], [x for x, _ in found]

    for _ in range(rounds):
        at, _ = assign()
        for j in set(at):
            mine = [v for (_, v), c in zip(kept, at) if c == j]
            centroids[j] = [sum(column) // len(mine) for column in zip(*mine)]
    at, distance = assign()
    inertia = Counter()
    for c, x in zip(at, distance):
        inertia[c] += x
    return Counter((i, c, x, inertia[c], sum(distance), tuple(centroids[c])) for (i, _), c, x in zip(kept, at, distance))


def vectors():
    rng = np.random.default_rng(4)
    rows = [(i, (rng.integers(0, 3, 8) + rng.normal(0, 0.2, 8)).astype("float32").tolist()) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(150)] + [(5, rows[9][1]), (5, rows[9][1]), (None, rows[3][1]), (None, None)]
    odd = rows[2][1]
    return rows + [(900, None), (901, []), (902, odd[:7]), (903, [*odd, 1.0]), (904, [None, *odd[1:]]), (905, [float("nan"), *odd[1:]]),
                   (906, [float("inf"), *odd[1:]]), (907, [-0.001] * 8), (908, [300.5] * 8)]


@pytest.mark.parametrize("k", [12, 1, 600])
def test_clusters_match_brute_force(spark, k):
    rows = vectors()
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<float>, cluster string, distance int")
    got = pivot_clusters.cluster_vectors(table.repartition(5), clusters=k, rounds=3, dimensions=8)
    assert Counter((*r[:5], tuple(r.centroid)) for r in got.collect()) == brute_force_clusters(rows, k, 3, 8)


def test_no_vectors_give_no_clusters(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert pivot_clusters.cluster_vectors(none).collect() == []
    assert pivot_clusters.cluster_vectors(none.where("false")).columns[:3] == ["vec_id", "cluster", "distance"]


def test_every_near_centroid_is_measured():
    rng = np.random.default_rng(1)
    rows, centroids = rng.integers(-40, 40, (500, 6)), rng.integers(-40, 40, (30, 6))
    pivots = pivot_clusters.spread_out(centroids, 4)
    roots = [np.sqrt(((x[:, None] - pivots) ** 2).sum(2)) for x in (rows, centroids)]
    cluster, distance = pivot_clusters.nearest(rows, roots[0], centroids, roots[1])
    exact = ((rows[:, None] - centroids) ** 2).sum(2)
    assert (cluster == exact.argmin(1)).all() and (distance == exact.min(1)).all()


@needs_tokenizers
def test_pieces_match_the_library(spark):
    import sentencepiece

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = np.random.default_rng(2)
    parts = [" ", " ", "  ", "▁", "a", "the", "é", "漢", "\n", "\t", "\x00", "🙂", "1", "ing", "</s>"]
    texts = ["".join(rng.choice(parts, n)) for n in rng.integers(0, 15, 3000)]
    texts += [None, "", " ", "a", "a", " a ", "word " * 40000, "x" * 30000, "é" * 70 + " "]
    table = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, decoded_text string")
    model = sentence_pieces.read_model(path)
    found = sentence_pieces.encode(table, model)
    assert found.columns == ["doc_id", "ids", "decoded_text"]
    want = library.encode([t or "" for t in texts], add_eos=True)
    assert {r.doc_id: r.ids for r in found.collect()} == dict(enumerate(want))
    assert {r.doc_id: r.text for r in sentence_pieces.decode(found, model, text="text").collect()} == dict(enumerate(library.decode(want)))
    assert sentence_pieces.decode(sentence_pieces.encode(table.where("false"), model), model).collect() == []
    assert [r.ids for r in sentence_pieces.encode(table.where("doc_id < 9"), model, end=False).collect()] == library.encode([t or "" for t in texts[:9]])


def test_ready_made_clusters_cover_the_table(spark, odd):
    got = queries.vector_clusters(spark, odd)
    usable = spark.read.parquet(f"{odd}/embeddings.parquet").where("size(embedding) = 64 and forall(embedding, x -> x is not null and not isnan(x))")
    assert got.count() == usable.count()
