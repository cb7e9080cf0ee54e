"""Groups of similar texts: a Jaccard join on word shingles by chosen paths.

A text is the set of its runs of ``SHINGLE`` words. Two texts are linked when the
shared part of both sets is at least ``SIMILARITY`` of their union.

1. Texts with equal sets are one class; only its first text goes on.
2. Tokens are sampled from each set by least hashes, so that two sets share a
   sampled token with a chance equal to their similarity. In each of ``RUNS`` runs,
   sets are split on the first two sampled tokens, and a bucket that is still large is
   split on the next ones, recursively. In a bucket, sets are compared by sketches of
   ``SKETCH`` sampled tokens. Runs are repeated until a pair at the threshold is found
   with a chance of ``RECALL``: each further split lowers a run's chance, so sets in large
   buckets take part in more runs.
3. What a bucket yields are links to a few leaders, not pairs: a set very like a
   leader needs no place of its own, since whatever is similar to it is near the
   leader too. Connected links make up neighbourhoods.
4. Inside a neighbourhood, all sets are compared exactly, in blocks, by a product of
   incidence matrices. Counts of links and the links' components are the result.

Defined cases: a text of fewer than ``SHINGLE`` words is one shingle; null texts and
texts without words are equal to each other; rows with one ``doc_id`` count as one
text; rows without ``doc_id`` are left out of groups; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.shipping import ensure_library_on_workers
from shoplens.llm import words
from shoplens.llm.components import components
from shoplens.sources.storage import ensure_checkpoint_dir

SHINGLE = 5
SIMILARITY = 0.8
RUNS, DEPTH = 8, 6
RECALL = 0.999
SKETCH = 64
#: A bucket of more sets is split again.
SMALL_BUCKET = 1_000
#: Sketches that agree on so large a share link to a leader, or make a set the leader's follower.
#: What is similar to a follower is at most 0.2 + 0.2 from its leader, and a sketch errs by 0.1 at most.
NEAR, FOLLOWS = 0.5, 0.8
#: Sets of a neighbourhood are compared exactly in blocks of this many.
BLOCK = 512
_COLUMNS = 4096

_SALTS = words.mix(np.arange(1, SKETCH + 1, dtype=np.uint64))


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of the texts, sorted and distinct within each, and the texts' borders."""
    hashes, borders = words.word_hashes(column)
    lengths = np.diff(borders)
    at = np.flatnonzero(words.inside(borders, SHINGLE))
    text = np.searchsorted(borders, at, side="right") - 1
    short = np.flatnonzero(lengths < SHINGLE)
    whole = np.array([_whole(hashes[borders[i] : borders[i + 1]]) for i in short], np.uint64)
    shingles, text = np.append(words.windows(hashes, SHINGLE)[at], whole), np.append(text, short)
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(column) + 1))


def _whole(hashes: np.ndarray) -> int:
    return int(words.windows(np.append(hashes, np.uint64(len(hashes))), len(hashes) + 1)[0])


def sample_tokens(shingles: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """SKETCH sampled tokens of each set (sets x SKETCH)."""
    out = np.empty((len(borders) - 1, SKETCH), np.uint32)
    for k, salt in enumerate(_SALTS):
        order = (shingles ^ salt) * np.uint64(0x9E3779B97F4A7C15)
        out[:, k] = np.minimum.reduceat(order, borders[:-1]) >> np.uint64(32)
    return out


def text_classes(documents: DataFrame) -> DataFrame:
    """(doc_id, same, sketch): equal ``same`` means equal shingle sets."""

    def run(batches):
        for batch in batches:
            for first, part in words.text_parts(batch.column(1)):
                shingles, borders = shingle_sets(part)
                sums = np.add.reduceat(words.mix(shingles), borders[:-1]) + np.diff(borders).astype(np.uint64)
                sketch = pa.array([s.tobytes() for s in sample_tokens(shingles, borders)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(part)), pa.array(sums.view(np.int64)), sketch], ["doc_id", "same", "sketch"])

    texts = documents.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").filter("doc_id IS NOT NULL")
    return texts.mapInArrow(run, "doc_id long, same long, sketch binary")


def _log_missed(splits: int) -> float:
    """Logarithm of the chance that a run misses a pair at the threshold, after splits on so many tokens."""
    return float(np.log1p(-(SIMILARITY**splits)))


def _paths(batches: Iterator[pa.RecordBatch], turn: int) -> Iterator[pa.RecordBatch]:
    """A row per set and run: the bucket of its first two tokens, further tokens to split on, and a sketch.

    Each turn of ``RUNS`` runs takes the sampled tokens in another order.
    """
    order = np.random.default_rng(turn).permutation(SKETCH)
    for batch in batches:
        if not len(batch):
            continue
        tokens = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, SKETCH)
        short = pa.array([s.tobytes() for s in tokens.astype(np.uint8)], pa.binary())
        tokens = tokens[:, order]
        for run in range(RUNS):
            own = tokens[:, run * SKETCH // RUNS :][:, :DEPTH].astype(np.uint64)
            bucket = words.mix(words.mix(own[:, 0] + np.uint64(run << 32)) + own[:, 1])
            path = pa.array([p.tobytes() for p in own[:, 2:].astype(">u4")], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(bucket.view(np.int64)), path, batch.column(0), short], ["bucket", "path", "id", "sketch"])


def _split(rows: Iterator[tuple], depth: int) -> Iterator[tuple[int, int, float]]:
    """Links within a bucket of (bucket, path, id, sketch), sorted by path; large ones are split first.

    Every set of a split bucket also gets a link to itself, with what the splits cost it in recall.
    """
    head = list(islice(rows, SMALL_BUCKET))
    lost = _log_missed(2 + depth) - _log_missed(2)
    if len(head) == 1:
        if lost:
            yield head[0][2], head[0][2], lost
        return
    if len(head) < SMALL_BUCKET or depth == DEPTH - 2:
        yield from _link(chain(head, rows), lost)
        return
    for _, part in groupby(chain(head, rows), key=lambda row: row[1][4 * depth : 4 * depth + 4]):
        yield from _split(part, depth + 1)


def _link(rows: Iterator[tuple], lost: float) -> Iterator[tuple[int, int, float]]:
    """Links that join sets with similar sketches, as few as hold them together.

    Holds the leaders and a block of sets. Each set is linked to the first leader near
    it; where it is near a second one, both leaders are linked, once.
    """
    leaders: list[np.ndarray] = []
    ids: list[int] = []  # of the leaders
    group: list[int] = []  # of the leaders, as a forest

    def root(k: int) -> int:
        while group[k] != k:
            group[k] = group[group[k]]
            k = group[k]
        return k

    def meet(k: int, sketches: np.ndarray, own: list[int], first: np.ndarray, free: np.ndarray) -> Iterator[tuple[int, int, float]]:
        alike = (sketches == leaders[k]).mean(axis=1)
        free &= alike < FOLLOWS
        near = np.flatnonzero(alike >= NEAR)
        for other in np.unique(first[near]).tolist():
            if other >= 0 and root(other) != root(k):
                group[root(k)] = root(other)
                yield ids[k], ids[other], 0.0
        new = near[first[near] < 0]
        first[new] = k
        yield from ((own[i], ids[k], 0.0) for i in new.tolist() if own[i] != ids[k])

    while block := list(islice(rows, 4 * BLOCK)):
        own = [row[2] for row in block]
        if lost:
            yield from ((i, i, lost) for i in own)
        sketches = np.frombuffer(b"".join(row[3] for row in block), np.uint8).reshape(-1, SKETCH)
        first, free = np.full(len(own), -1), np.ones(len(own), bool)
        for k in range(len(leaders)):
            yield from meet(k, sketches, own, first, free)
        while free.any():
            at = int(free.argmax())
            leaders.append(sketches[at])
            ids.append(own[at])
            group.append(len(group))
            yield from meet(len(leaders) - 1, sketches, own, first, free)


def _find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
    links = chain.from_iterable(_split(bucket, 0) for _, bucket in groupby(rows, key=itemgetter(0)))
    while found := list(islice(links, 50_000)):
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], ["a", "b", "lost"])


def shared_counts(shingles: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many shingles each two of n sets share, by products of incidence matrices."""
    _, column, count = np.unique(shingles, return_inverse=True, return_counts=True)
    several = count > 1
    column, owner = (np.cumsum(several) - 1)[column[several[column]]], owner[several[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((n, n), np.float32)
    for first in range(0, int(several.sum()), _COLUMNS):
        a, b = np.searchsorted(column, [first, first + _COLUMNS])
        part = np.zeros((n, _COLUMNS), np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        shared += part @ part.T
    return shared


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact links in each pair of blocks of a neighbourhood: per set, their number and the least linked set.

    Rows: place (of the pair of blocks), block, id, shingles.
    """
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
    for _, group in groupby(rows, key=itemgetter(0, 1, 2)):
        _, first, second, blocks, ids, sets = zip(*group)
        sizes = np.array([len(s) // 8 for s in sets])
        shared = shared_counts(np.frombuffer(b"".join(sets), np.uint64), np.repeat(np.arange(len(ids)), sizes), len(ids))
        linked = shared >= SIMILARITY * (sizes[:, None] + sizes - shared) - 1e-3
        np.fill_diagonal(linked, False)
        if first[0] != second[0]:  # pairs within one block are counted where it meets itself
            block = np.array(blocks)
            linked &= block[:, None] != block
        a, b = np.nonzero(linked)
        if not len(a):
            continue
        number = np.bincount(a, minlength=len(ids))
        links = _forest(a, b, len(ids))
        ids = np.array(ids)
        held = np.flatnonzero(number)
        yield pa.RecordBatch.from_arrays([pa.array(ids[held]), pa.array(ids[links[held]]), pa.array(number[held])], ["a", "b", "n_links"])


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of n sets, one set of its component: the least number in it."""
    label = np.arange(n)
    while True:
        least = label.copy()
        np.minimum.at(least, a, label[b])
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _near_sets(texts: DataFrame, firsts: DataFrame) -> DataFrame:
    """Links (a, b) that join sets with similar sketches; runs go on for the sets that need more of them."""
    turns: list[DataFrame] = []
    sets = firsts.select("first", "sketch")
    while True:
        turn = len(turns)
        buckets = sets.mapInArrow(lambda batches: _paths(batches, turn), "bucket long, path binary, id long, sketch binary")
        turns.append(
            buckets.repartition("bucket").sortWithinPartitions("bucket", "path", "id").mapInArrow(_find_links, "a long, b long, lost double").checkpoint()
        )
        found = reduce(DataFrame.unionAll, turns)
        allowed = float(np.log(1 - RECALL)) - len(turns) * RUNS * _log_missed(2)
        short = found.filter("a = b").groupBy(F.col("a").alias("doc_id")).agg(F.sum("lost").alias("lost")).filter(F.col("lost") > allowed)
        if short.isEmpty():
            return found.filter("a <> b").select("a", "b")
        sets = texts.join(short, "doc_id").dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("first"), "sketch")


def similar_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_links) of every document.

    ``class_id`` is the least ``doc_id`` that links lead to; ``n_links`` counts the
    different texts (by their shingle sets) that are similar to this one.
    """
    spark = documents.sparkSession
    ensure_library_on_workers(spark)
    ensure_checkpoint_dir(spark)
    texts = text_classes(documents).checkpoint()
    firsts = texts.groupBy("same").agg(F.min("doc_id").alias("first"), F.first("sketch").alias("sketch"))
    around = components(_near_sets(texts, firsts))
    blocks = around.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = around.join(blocks, "component").select("id", "component", "blocks", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"))

    def sets(batches):
        for batch in batches:
            for first, part in words.text_parts(batch.column(4)):
                shingles, borders = shingle_sets(part)
                raw = pa.array([shingles[a:b].tobytes() for a, b in zip(borders[:-1], borders[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([*(c.slice(first, len(part)) for c in batch.columns[:4]), raw], ["id", "component", "blocks", "block", "shingles"])

    source = documents.selectExpr("CAST(doc_id AS LONG) AS id", "text").join(members, "id").dropDuplicates(["id"])
    with_sets = source.select("id", "component", "blocks", "block", "text").mapInArrow(sets, "id long, component long, blocks int, block int, shingles binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))  # each block meets every block once
    pairs = with_sets.select("*", other.alias("other")).select(
        "component", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "id", "shingles"
    )
    links = (
        pairs.repartition("component", "first", "second").sortWithinPartitions("component", "first", "second", "id")
        .mapInArrow(_compare, "a long, b long, n_links long").checkpoint()
    )
    groups = components(links.select("a", "b"))
    counts = links.groupBy("a").agg(F.sum("n_links").alias("n_links"))
    linked = counts.join(groups.withColumnRenamed("id", "a"), "a", "left")
    classes = firsts.select("same", "first").join(linked.withColumnRenamed("a", "first"), "first", "left")
    return texts.select("doc_id", "same").distinct().join(classes, "same").select(
        "doc_id", F.coalesce("component", "first").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )
