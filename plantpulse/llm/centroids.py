"""k-means clusters of vectors, assigned through a VA-file (vector approximation file).

Every component of a vector is an integer, approximated by one of 16 cells of its dimension. Two cells
share a byte, so that an approximation takes a fraction of the vector's size. In each round, tables
give for every byte the least and the greatest share in the squared distance to each centroid. Their
sums bound the distances. Mostly one centroid's greatest distance lies below all others' least one, which
settles the matter. Where these intervals overlap, the full vectors are fetched and compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.config import fresh_dir, work_root

CELLS = 16
SCALE = 256
LARGEST = 1 << 19  # squared distances of larger components don't fit 64 bits
ROWS = 4096        # vectors whose distances are bounded at once
# Edges between the cells of a dimension, in standard deviations from its mean. Cells of a normal
# distribution then hold equally many values; other distributions only make the intervals wider.
EDGES = (-1.53, -1.15, -0.89, -0.67, -0.49, -0.32, -0.16, 0, 0.16, 0.32, 0.49, 0.67, 0.89, 1.15, 1.53)


def whole_vectors(embeddings: DataFrame, size: int) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that have ``size`` components, all of them finite numbers.
    Components become integers, ``floor(256 * x)``."""
    def usable(x):
        return x.isNotNull() & (F.abs(x) < LARGEST)  # NaN is above every number

    return (embeddings.where((F.size("embedding") == size) & F.forall("embedding", usable))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)
                                          .cast("int")).alias("vector")))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """The rows of a list column; a slice of it shares the values with what it was cut from."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def cell_edges(vectors: DataFrame, size: int) -> np.ndarray:
    """The least value of each cell, as ``size`` rows, with one more for the end of the last cell. Sums
    and extremes are taken over all vectors, in each task first."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if rows.num_rows:
                x = matrix(rows.column("vector"), size).astype(np.float64)
                yield pa.RecordBatch.from_pydict({
                    "at": np.arange(size), "n": np.full(size, float(len(x))), "total": x.sum(0),
                    "squares": (x * x).sum(0), "least": x.min(0), "most": x.max(0)})

    found = (vectors.select("vector").mapInArrow(
        sums, "at long, n double, total double, squares double, least double, most double")
        .groupBy("at").agg(F.sum("n"), F.sum("total"), F.sum("squares"), F.min("least"), F.max("most"))
        .orderBy("at").collect())
    if not found:
        return np.zeros((size, CELLS + 1), np.int64)
    _, n, total, squares, least, most = np.array(found, np.float64).T
    mean = total / n
    spread = np.sqrt(np.maximum(squares / n - mean * mean, 0))
    inner = np.clip(np.floor(mean[:, None] + spread[:, None] * np.array(EDGES)), least[:, None], most[:, None])
    return np.hstack([least[:, None], inner, most[:, None] + 1]).astype(np.int64)


def write_approximated(vectors: DataFrame, edges: np.ndarray, path: str) -> DataFrame:
    """Store the vectors with ``cells``, their approximations of four bits for each component."""
    size = len(edges)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            x = matrix(rows.column("vector"), size)
            cells = np.zeros((len(x), size + size % 2), np.uint8)
            for d in range(size):
                cells[:, d] = np.searchsorted(edges[d, 1:-1], x[:, d], "right")
            packed = np.ascontiguousarray(cells[:, ::2] * CELLS + cells[:, 1::2])
            yield pa.RecordBatch.from_pydict({
                "vec_id": rows.column("vec_id"), "vector": rows.column("vector"),
                "cells": pa.array(packed.view(f"V{packed.shape[1]}").ravel().tolist(), pa.binary())})

    vectors.mapInArrow(run, "vec_id long, vector array<int>, cells binary").write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def distance_tables(edges: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each byte of an approximation and each of its 256 values, the least share in the squared
    distance to every centroid, followed by the greatest one."""
    low, high = edges[:, :-1, None], np.maximum(edges[:, 1:, None] - 1, edges[:, :-1, None])
    at = centroids.T[:, None, :]
    inside = np.clip(at, low, high) - at
    outside = np.maximum(np.abs(low - at), np.abs(high - at))
    shares = np.concatenate([inside * inside, outside * outside], axis=2)
    if len(edges) % 2:
        shares = np.concatenate([shares, np.zeros_like(shares[:1])])
    return (shares[::2, :, None] + shares[1::2, None]).reshape(len(shares) // 2, CELLS * CELLS, -1)


def nearest(cells: np.ndarray, vectors: np.ndarray, tables: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The number of the nearest centroid for each vector, the smallest one of several."""
    bounds = np.zeros((len(cells), tables.shape[2]), np.int64)
    for byte, table in zip(cells.T, tables):
        bounds += table[byte]
    least, most = np.hsplit(bounds, 2)
    open_ones = least <= most.min(axis=1, keepdims=True)
    found = open_ones.argmax(axis=1)
    rows = np.flatnonzero(open_ones.sum(axis=1) > 1)
    full = vectors[rows].astype(np.int64)
    best = np.full(len(rows), np.iinfo(np.int64).max)
    for k, centroid in enumerate(centroids):
        asked = np.flatnonzero(open_ones[rows, k])
        distance = ((full[asked] - centroid) ** 2).sum(axis=1)
        closer = distance < best[asked]
        best[asked[closer]] = distance[closer]
        found[rows[asked[closer]]] = k
    return found


def each_assigned(stored: DataFrame, edges: np.ndarray, centroids: np.ndarray, schema: str,
                  result: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], dict]) -> DataFrame:
    """Assign all vectors, and return what ``result`` makes of rows, vectors and cluster numbers."""
    size = len(edges)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = distance_tables(edges, centroids)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                cells = np.frombuffer(b"".join(rows.column("cells").to_pylist()), np.uint8)
                vectors = matrix(rows.column("vector"), size)
                clusters = nearest(cells.reshape(len(vectors), -1), vectors, tables, centroids)
                yield pa.RecordBatch.from_pydict(result(rows, vectors, clusters))

    return stored.mapInArrow(run, schema)


def moved(stored: DataFrame, edges: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of the vectors nearest to each, rounded down."""
    size = len(edges)

    def sums(rows: pa.RecordBatch, vectors: np.ndarray, clusters: np.ndarray) -> dict:
        order = np.argsort(clusters, kind="stable")
        present, starts = np.unique(clusters[order], return_index=True)
        totals = np.add.reduceat(vectors[order].astype(np.int64), starts, axis=0)
        return {"cluster": np.repeat(present, size), "at": np.tile(np.arange(size), len(present)),
                "n": np.repeat(np.diff([*starts, len(order)]), size), "total": totals.ravel()}

    parts = each_assigned(stored, edges, centroids, "cluster long, at long, n long, total long", sums)
    following = centroids.copy()
    # One row for each centroid and dimension.
    for row in parts.groupBy("cluster", "at").agg(
            F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        following[row.cluster, row.at] = int(row.total) // row.n
    return following


def cluster_vectors(embeddings: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64,
                    seed: int = 2) -> DataFrame:
    """Cluster the vectors in ``embeddings`` (``vec_id``, ``embedding``) by squared Euclidean distance.

    Rows with another number of components than ``size``, or with one that is null, not finite or
    beyond 2**19, are left out. Components count as ``floor(256 * x)``, so that all results are exact
    and the same on any cluster. The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``; of fewer vectors, each is one. In each round all vectors go to the nearest
    centroid, the smaller number in a tie, and centroids move to the mean of theirs, rounded down.
    Those without vectors stay.

    Returns for each vector, repeated ones included: ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (its sum over the cluster and over all) and
    ``centroid_sha256``, a digest of its centroid.
    """
    spark = embeddings.sparkSession
    work_root(spark)
    vectors = whole_vectors(embeddings, size)
    edges = cell_edges(vectors, size)
    stored = write_approximated(vectors, edges, fresh_dir(spark, "approximated"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = stored.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, size)
    for _ in range(rounds):
        centroids = moved(stored, edges, centroids)

    def distances(rows: pa.RecordBatch, vectors: np.ndarray, found: np.ndarray) -> dict:
        apart = vectors.astype(np.int64) - centroids[found]
        return {"vec_id": rows.column("vec_id"), "cluster": found.astype(np.int32),
                "distance": (apart * apart).sum(axis=1)}

    assigned = each_assigned(stored, edges, centroids, "vec_id long, cluster int, distance long",
                             distances).checkpoint()
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
               for k, c in enumerate(centroids.tolist())]
    names = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sum(row.cluster_inertia for row in inertia.collect())
    return (assigned.join(F.broadcast(inertia.join(names, "cluster")), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia",
                    F.lit(total).cast("long").alias("inertia"), "centroid_sha256"))
