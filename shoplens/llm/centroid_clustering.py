"""Exact k-means on whole-number vectors by dictionaries of subvectors.

Vectors are cut into blocks of neighbouring dimensions. Each chunk of vectors
keeps, per block, a dictionary of the distinct subvectors in it and one code per
vector, as columnar files do; nothing is lost. A round then computes each distinct
subvector's distances to the centroids once, and a vector's distance is the sum of
the entries that its codes name. Sums for the new centroids are made the same way,
from how often each entry stands in each cluster.

The coded table is written to the shared folder once and read by every round.
Chunks are coded where they are read: nothing is shuffled, dictionaries have a
bounded size, and equal vectors, however many, stay spread out. Only sums per
cluster and dimension reach Spark's driver.

Defined cases: vectors that are null, of another length, or that hold null or
non-finite components have no row in the result. Every row of a repeated vector
counts. With fewer vectors than clusters, each vector starts one. Components are
held within what keeps squared distances inside 64 bits (2**27 for 64 dimensions).
Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.shipping import ensure_library_on_workers
from shoplens.sources.storage import fresh_folder

#: Neighbouring dimensions in a subvector; longer ones repeat too seldom.
BLOCK = 2

_CODED = "ids array<long>, codes binary, entries binary, sizes array<int>"


def whole_numbers(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """(vec_id, numbers): usable vectors with every component x as floor(scale * x)."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    limit = float(1 << int((62 - np.log2(dimensions)) / 2 - 1))
    return vectors.filter((F.size("embedding") == dimensions) & ~bad).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.greatest(F.least(x.cast("double") * scale, F.lit(limit)), F.lit(-limit))).alias("scaled"),
    ).select("vec_id", F.transform("scaled", lambda x: F.floor(x)).alias("numbers"))


def _encode(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[pa.RecordBatch]:
    """One row per batch: ids, codes (blocks x vectors), and the dictionaries one after another."""
    for batch in batches:
        if not batch.num_rows:
            continue
        numbers = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dimensions)
        codes, entries, sizes = [], [], []
        for at in range(0, dimensions, BLOCK):
            distinct, code = np.unique(numbers[:, at : at + BLOCK], axis=0, return_inverse=True)
            codes.append(code.reshape(-1).astype(np.int32).tobytes())
            entries.append(distinct.tobytes())
            sizes.append(len(distinct))
        row = [batch.column(0).to_pylist()], [b"".join(codes)], [b"".join(entries)], [sizes]
        types = pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, types)], ["ids", "codes", "entries", "sizes"])


def _blocks(row: dict, dimensions: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Each block's dimensions, its codes by vector, and its distinct subvectors."""
    n, at = len(row["ids"]), 0
    codes, entries = np.frombuffer(row["codes"], np.int32), np.frombuffer(row["entries"], np.int64)
    for k, size in enumerate(row["sizes"]):
        part = slice(k * BLOCK, min((k + 1) * BLOCK, dimensions))
        width = part.stop - part.start
        yield part, codes[k * n : (k + 1) * n], entries[at : at + size * width].reshape(size, width)
        at += size * width


def _nearest(row: dict, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (the first of equal ones) and its squared distance."""
    total = np.zeros((len(row["ids"]), len(centroids)), np.int64)
    for part, codes, entries in _blocks(row, centroids.shape[1]):
        total += ((entries[:, None, :] - centroids[None, :, part]) ** 2).sum(axis=2)[codes]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def _cluster_sums(coded: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(cluster, dimension, vectors, total): sums of the vectors nearest to each centroid."""
    k, dimensions = centroids.shape

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                cluster, _ = _nearest(row, centroids)
                sums = np.empty((k, dimensions), np.int64)
                for part, codes, entries in _blocks(row, dimensions):
                    times = np.bincount(cluster * len(entries) + codes, minlength=k * len(entries)).reshape(k, -1)
                    sums[:, part] = times @ entries
                where = [np.repeat(np.arange(k), dimensions), np.tile(np.arange(dimensions), k), np.repeat(np.bincount(cluster, minlength=k), dimensions)]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (*where, sums.ravel())], ["cluster", "dimension", "vectors", "total"])

    parts = coded.mapInArrow(run, "cluster long, dimension long, vectors long, total long")
    return parts.groupBy("cluster", "dimension").agg(F.sum("vectors").alias("vectors"), F.sum(F.col("total").cast("decimal(19,0)")).alias("total"))


def _move(centroids: np.ndarray, sums: DataFrame) -> np.ndarray:
    """Centroids at the floor of their vectors' mean; one without vectors stays."""
    moved = centroids.copy()
    for cluster, dimension, vectors, total in sums.collect():  # clusters x dimensions rows
        if vectors:
            moved[cluster, dimension] = int(total) // vectors
    return moved


def _assign(coded: DataFrame, centroids: np.ndarray) -> DataFrame:
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                cluster, distance = _nearest(row, centroids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], ["vec_id", "cluster", "distance"]
                )

    return coded.mapInArrow(run, "vec_id long, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Cluster (vec_id, embedding).

    One row per usable vector: ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over
    all; null beyond 64 bits), ``centroid`` (whole numbers) and ``centroid_sha256``
    of its decimal numbers joined by commas. The first centroids are the vectors with
    the least SHA-256 of ``seed:vec_id``.
    """
    spark = vectors.sparkSession
    ensure_library_on_workers(spark)
    numbers = whole_numbers(vectors, dimensions, scale)
    folder = fresh_folder(spark, "subvector-codes")
    numbers.mapInArrow(lambda batches: _encode(batches, dimensions), _CODED).write.parquet(f"{folder}/coded")
    coded = spark.read.parquet(f"{folder}/coded")

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = numbers.orderBy(order.asc_nulls_last(), "numbers").limit(clusters).collect()
    centroids = np.array([r["numbers"] for r in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _move(centroids, _cluster_sums(coded, centroids))

    _assign(coded, centroids).write.parquet(f"{folder}/assigned")
    assigned = spark.read.parquet(f"{folder}/assigned")
    names = [(i, c.tolist(), hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    described = spark.createDataFrame(names, "cluster int, centroid array<long>, centroid_sha256 string")
    inertia = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    overall = assigned.agg(F.try_sum("distance").alias("inertia"))
    totals = described.join(inertia, "cluster").join(F.broadcast(overall))  # a row per cluster, and a single row
    return assigned.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid", "centroid_sha256"
    )
