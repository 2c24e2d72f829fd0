"""Cluster vectors around centroids, with a table of distances to fixed pivots.

Vectors become integers first, so distances and means are exact and a run can be repeated to
the last digit. The distance of every vector to a few pivots is worked out and stored once. In
each round a centroid whose own distance to some pivot differs much from the vector's cannot
be near (the difference is a lower bound), so only the centroids that remain are measured.

A round sends one row of sums per task and cluster through the shuffle, however many vectors
there are. The driver sees the centroids alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.stored import stored

#: Components, as integers, stay within this, so that squared distances fit in 64 bits.
LARGEST = 1 << 26
#: Vectors of a batch that are measured at a time; bounds a task's memory.
PIECE = 4096


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """vec_id and `vector`: floor(scale * x) of each component.

    Vectors that are null, of another length, or hold a null or non-finite component are left out.
    """
    x = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))))
    whole = F.transform(x, lambda c: F.when(F.abs(c) < LARGEST / scale, F.floor(c * scale).cast("int")).otherwise(
        F.raise_error(F.lit(f"components must be smaller than {LARGEST // scale}")).cast("int")))
    return vectors.where((F.size("embedding") == dimensions) & finite).select("vec_id", whole.alias("vector"))


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(kind)


def _roots(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of every row to every point."""
    return np.sqrt(np.stack([((rows - p) ** 2).sum(1) for p in points], axis=1).astype(float))


def spread_out(points: np.ndarray, n: int) -> np.ndarray:
    """`n` of the points, or all: the first, then always the one farthest in total from those chosen."""
    chosen, total = [0], np.zeros(len(points))
    while len(chosen) < min(n, len(points)):
        total += _roots(points, points[chosen[-1:]])[:, 0]
        total[chosen] = -1
        chosen.append(int(total.argmax()))
    return points[chosen]


def nearest(rows: np.ndarray, roots: np.ndarray, centroids: np.ndarray, centroid_roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every row (the first of equally near ones) and its squared distance.

    `roots` and `centroid_roots` are the distances to the pivots.
    """
    bound = np.zeros((len(rows), len(centroids)))
    for mine, theirs in zip(roots.T, centroid_roots.T, strict=True):
        np.maximum(bound, np.abs(mine[:, None] - theirs), out=bound)
    likely = ((rows - centroids[bound.argmin(1)]) ** 2).sum(1)
    reach = np.sqrt(likely.astype(float)) + 1e-9 * (1 + roots.max(1))  # more than the roots can be off by
    distance = np.full(bound.shape, np.iinfo(np.int64).max)
    for c, centroid in enumerate(centroids):
        near = np.flatnonzero(bound[:, c] <= reach)
        distance[near, c] = ((rows[near] - centroid) ** 2).sum(1)
    cluster = distance.argmin(1)
    return cluster, distance[np.arange(len(rows)), cluster]


def _with_roots(whole: DataFrame, pivots: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), PIECE):
                part = batch.slice(at, PIECE)
                roots = _roots(_matrix(part.column(1), np.int64), pivots)
                lists = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * len(pivots), roots.ravel())
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=["vec_id", "vector", "roots"])

    return whole.mapInArrow(run, f"vec_id {whole.schema['vec_id'].dataType.simpleString()}, vector array<int>, roots array<double>")


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, centroid_roots: np.ndarray):
    """Each piece of the stored table with its vectors, their clusters and distances."""
    for batch in batches:
        for at in range(0, len(batch), PIECE):
            part = batch.slice(at, PIECE)
            rows = _matrix(part.column(1), np.int64)
            yield part, rows, *nearest(rows, _matrix(part.column(2), float), centroids, centroid_roots)


def _means(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids replaced by the mean (rounded down) of the vectors nearest to each; those without any stay."""
    k, d = centroids.shape
    centroid_roots = _roots(centroids, pivots)
    names = ["cluster", "n", *[f"s{i}" for i in range(d)]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, d + 1), np.int64)
        for _, rows, cluster, _ in _assigned(batches, centroids, centroid_roots):
            for c in np.unique(cluster):
                mine = rows[cluster == c]
                sums[c] += [len(mine), *mine.sum(0)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k)), *map(pa.array, sums.T)], names=names)

    partial = table.mapInArrow(run, ", ".join(f"{n} long" for n in names))
    after = centroids.copy()
    for cluster, n, *total in partial.groupBy("cluster").agg(*[F.sum(n) for n in names[1:]]).collect():
        if n:
            after[cluster] = [t // n for t in total]
    return after


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: str = "2", pivots: int = 8
) -> DataFrame:
    """The cluster of every vector of `vectors(vec_id, embedding)`.

    Components are taken as floor(scale * x); `whole_vectors` says which vectors take part. The
    centroids start as the vectors whose "<seed>:<vec_id>" has the smallest SHA-256, in that
    order (null ids last, equal ids by components). With fewer vectors than clusters each vector starts one.
    After `rounds` rounds of assignment and averaging the vectors are assigned once more.
    Distances are squared and Euclidean; of equally near centroids the first counts. Repeated
    rows each count and are returned each. No vectors give no rows. Other columns are not returned.

    Returns vec_id, cluster, distance, cluster_inertia and inertia (distance summed over the
    cluster and over all vectors) and centroid (components of the cluster's centroid).
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = whole.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    kind = whole.schema["vec_id"].dataType.simpleString()
    if not first:
        return spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<int>")
    centroids = np.array([r.vector for r in first], np.int64)
    fixed = spread_out(centroids, pivots)
    table = stored(_with_roots(whole, fixed), "pivot_table")
    for _ in range(rounds):
        centroids = _means(table, centroids, fixed)
    centroid_roots = _roots(centroids, fixed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in _assigned(batches, centroids, centroid_roots):
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    found = stored(table.mapInArrow(run, f"vec_id {kind}, cluster int, distance long"), "clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    total = sum(inertia.values())
    # One row per cluster, so it can reach every task whatever the number of vectors.
    about = spark.createDataFrame(
        [(c, inertia[c], total, centroids[c].tolist()) for c in inertia], "cluster int, cluster_inertia long, inertia long, centroid array<int>")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
