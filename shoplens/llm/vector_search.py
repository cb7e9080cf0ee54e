"""Nearest vectors by inner product from randomly rotated one-bit codes.

A vector is scaled to length 1, turned by a random rotation into ``BITS``
dimensions, and kept as the signs there: one bit each. Two correction scalars go with
the code: the vector's length, and its inner product with its own code. From these
the inner product with any query can be estimated without bias, with an error
bound that holds with high probability. Only vectors whose bound reaches a query's
best found so far are reranked, by the inner product of the original vectors in
double precision.

The query set is laid against all vectors in blocks: each task keeps the queries'
best among its own vectors, and these few are merged. More queries than
``QUERY_BLOCK`` are searched in several passes, each of which saves its result before
the next one's queries are fetched.

Defined cases: vectors that are null, empty or zero, or hold null or non-finite
components, take no part; vectors are compared with those of equal dimension;
equal scores go to the smaller ``vec_id``; a repeated ``vec_id`` counts as one
vector with the best of its scores, and its own query never finds it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.shipping import ensure_library_on_workers
from shoplens.sources.storage import fresh_folder

BITS = 256
#: Width of the error bound in deviations; 3 misses about one in a thousand.
CERTAINTY = 3.0
QUERY_BLOCK = 32_768
_ROWS, _QUERIES = 4096, 512


def rotation(dimension: int, bits: int = BITS, seed: int = 5) -> np.ndarray:
    """Orthonormal columns that turn vectors into at least ``bits`` dimensions."""
    bits = max(bits, -(-dimension // 8) * 8)
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, dimension)))[0].astype(np.float32)


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, length, and inner product of each unit vector with its code."""
    lengths = np.linalg.norm(vectors, axis=1)
    turned = (vectors / lengths[:, None]) @ turn.T
    return np.packbits(turned > 0, axis=1), lengths, np.abs(turned).sum(axis=1) / np.sqrt(turn.shape[0])


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the vectors that can be compared."""
    sound = F.expr(
        "size(embedding) > 0 AND exists(embedding, x -> x <> 0) "
        "AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    )
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter("vec_id IS NOT NULL").filter(sound)


def build_index(vectors: DataFrame) -> DataFrame:
    """Add ``code``, ``length`` and ``own_product`` to every usable vector."""
    ensure_library_on_workers(vectors.sparkSession)

    def run(batches):
        turns: dict[int, np.ndarray] = {}
        for batch in batches:
            for rows, stacked in _by_dimension(batch.column(1)):
                turn = turns.setdefault(stacked.shape[1], rotation(stacked.shape[1]))
                codes, lengths, own = encode(stacked, turn)
                packed = pa.array([c.tobytes() for c in codes], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(rows) for c in batch.columns), packed, pa.array(lengths, pa.float64()), pa.array(own, pa.float64())],
                    ["vec_id", "embedding", "code", "length", "own_product"],
                )

    return usable(vectors).mapInArrow(run, "vec_id long, embedding array<double>, code binary, length double, own_product double")


def _by_dimension(column: pa.Array):
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield pa.array(rows), flat[starts[rows][:, None] + np.arange(size)]


class _Best:
    """The k best (score, vec_id) of each query so far."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, first: int, query: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> None:
        """Merge found pairs; ``query`` counts from ``first``."""
        k = self.scores.shape[1]
        touched = np.unique(query)
        query = np.concatenate([query, np.repeat(touched, k)])
        vec_id = np.concatenate([vec_id, self.ids[first + touched].ravel()])
        score = np.concatenate([score, self.scores[first + touched].ravel()])
        order = np.lexsort((-score, vec_id, query))
        query, vec_id, score = query[order], vec_id[order], score[order]
        new = np.ones(len(query), bool)
        new[1:] = (query[1:] != query[:-1]) | (vec_id[1:] != vec_id[:-1]) | np.isinf(score[1:])
        query, vec_id, score = query[new], vec_id[new], score[new]
        order = np.lexsort((vec_id, -score, query))
        query, vec_id, score = query[order], vec_id[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < k
        self.ids[first + query[kept], place[kept]] = vec_id[kept]
        self.scores[first + query[kept], place[kept]] = score[kept]


def search(index: DataFrame, queries: DataFrame, k: int = 20, certainty: float = CERTAINTY) -> DataFrame:
    """The ``k`` vectors of the index nearest to each query, without the query itself.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    queries = usable(queries).dropDuplicates(["vec_id"])
    blocks = max(1, -(-queries.count() // QUERY_BLOCK) * 2 - 1)  # hashed blocks differ in size
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    folder = fresh_folder(index.sparkSession, "nearest-vectors")
    for b in range(blocks):  # one block's vectors at a time pass through the driver
        found = _search_block(index, queries.filter(block == b).toArrow(), k, certainty)
        found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
        found.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score").write.parquet(f"{folder}/{b}")
    return index.sparkSession.read.schema("query_id long, rank int, vec_id long, score double").parquet(*[f"{folder}/{b}" for b in range(blocks)])


def _search_block(index: DataFrame, queries: pa.Table, k: int, certainty: float) -> DataFrame:
    ids = queries.column("vec_id").to_numpy()
    sets = []
    if len(ids):
        vectors = queries.column("embedding").combine_chunks()
        vectors = pa.concat_arrays(vectors.chunks) if isinstance(vectors, pa.ChunkedArray) else vectors
        sets = [(ids[rows.to_numpy()], stacked) for rows, stacked in _by_dimension(vectors)]

    def run(batches):
        best = [_Best(len(own), k) for own, _ in sets]
        turned = [(v / np.linalg.norm(v, axis=1)[:, None]).astype(np.float32) @ rotation(v.shape[1]).T for _, v in sets]
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.slice(at, _ROWS)
                for rows, stacked in _by_dimension(part.column("embedding")):
                    for s, (own, vectors) in enumerate(sets):
                        if vectors.shape[1] == stacked.shape[1]:
                            _compare(part.take(rows), stacked, own, vectors, turned[s], best[s], certainty)
        for (own, _), b in zip(sets, best):
            held = np.isfinite(b.scores)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(own, held.sum(axis=1))), pa.array(b.ids[held]), pa.array(b.scores[held])], ["query_id", "vec_id", "score"])

    return index.mapInArrow(run, "query_id long, vec_id long, score double")


def _compare(part: pa.RecordBatch, stacked: np.ndarray, own: np.ndarray, vectors: np.ndarray, turned: np.ndarray, best: _Best, certainty: float) -> None:
    """Estimate all inner products of a block from its codes, and rerank what may be among the best."""
    vec_ids = part.column("vec_id").to_numpy()
    length, product = part.column("length").to_numpy(), part.column("own_product").to_numpy()
    codes = np.frombuffer(b"".join(part.column("code").to_pylist()), np.uint8).reshape(len(vec_ids), -1)
    bits = codes.shape[1] * 8
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    scale = (length / product / np.sqrt(bits)).astype(np.float32)
    error = (certainty * length * np.sqrt(np.maximum(1 - product**2, 0) / (bits - 1)) / product).astype(np.float32)
    k = best.scores.shape[1]
    by_id = np.argsort(vec_ids, kind="stable")
    firsts = np.unique(vec_ids[by_id], return_index=True)[1]  # rows of one vec_id count once for the bound
    for q in range(0, len(own), _QUERIES):
        estimate = (turned[q : q + _QUERIES] @ signs.T) * scale
        size = np.linalg.norm(vectors[q : q + _QUERIES], axis=1)
        least = best.scores[q : q + _QUERIES, -1] / size
        if len(firsts) > k + 1:  # one may be the query itself
            lower = estimate - error
            if len(firsts) < len(vec_ids):
                lower = np.maximum.reduceat(lower[:, by_id], firsts, axis=1)
            least = np.maximum(least, np.partition(lower, len(firsts) - k - 1, axis=1)[:, len(firsts) - k - 1])
        query, row = np.nonzero(estimate + error >= least[:, None].astype(np.float32) - 1e-6)
        other = own[q + query] != vec_ids[row]
        query, row = query[other], row[other]
        for i in range(0, len(query), 1 << 17):
            a, b = query[i : i + (1 << 17)], row[i : i + (1 << 17)]
            best.add(q, a, vec_ids[b], np.einsum("ij,ij->i", vectors[q + a], stacked[b]))
