"""Alignment of two tokenisers' tokens over a corpus, each distinct text read once.

Rows are grouped by their full text, so that a text is tokenised and aligned once,
however often it is stored; its links then count once per copy. Both tokenisers'
tokens cover the same bytes (a space and the text). Where tokens of both end at
the same byte, a group ends. Two tokens are linked if their byte ranges overlap.

How often two ids are linked in the whole corpus comes back to the texts by blocks:
a block of aligned texts asks for each of its distinct id pairs once, so what is
shuffled for that is a small part of the corpus, and no pair of frequent words gathers
a row per text. The measures go back to the document ids by the SHA-256 of the text.

Defined cases: null and empty texts, and texts whose bytes a tokeniser changes,
have no tokens: all measures are zero and the digest is the empty string. Repeated
documents get a row each. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.shipping import ensure_library_on_workers
from shoplens.llm.vocabularies import byte_bpe_encoder, byte_bpe_entries, piece_encoder
from shoplens.sources.storage import fresh_folder

#: Links of the texts in a block; a longer text is a block of its own.
BLOCK_LINKS = 1 << 20
_SHIFT = np.int64(32)

_ALIGNED = pa.schema([
    ("block", pa.int64()), ("text_sha256", pa.string()), ("copies", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())),
])
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class Aligner:
    """Aligns the tokens of a byte-level BPE vocabulary (a) and a piece vocabulary (b)."""

    def __init__(self, bytes_vocabulary: bytes, pieces_vocabulary: bytes):
        self.encode_a = byte_bpe_encoder(bytes_vocabulary, special=False)
        self.entries_a = byte_bpe_entries(bytes_vocabulary)[0]
        self.pieces, self.entries_b = piece_encoder(pieces_vocabulary)
        self.lengths_a, self.lengths_b = (np.array([len(e) for e in t], np.int64) for t in (self.entries_a, self.entries_b))
        ends = [(self.entries_a, ",", "|"), (self.entries_b, ",", ";")]  # after a token, and after a group's last
        self.names = np.array([f"{i}{mark}" for entries, *marks in ends for mark in marks for i in range(len(entries))], object)

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both tokenisers, or None if one of them changes the text."""
        plain = f" {text}"
        a, b = self.encode_a(plain).astype(np.int64), np.array(self.pieces.encode(text), np.int64)
        whole = plain.encode()
        for ids, entries in ((a, self.entries_a), (b, self.entries_b)):
            if b"".join([entries[i] for i in ids.tolist()]) != whole:
                return None
        return a, b

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[int, str, np.ndarray, np.ndarray]:
        """Number of groups, their digest, and both ids of every link, in the order of the text."""
        end_a, end_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        common = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(common, end_a), np.searchsorted(common, end_b)
        last_a, last_b = np.diff(group_a, append=len(common)) > 0, np.diff(group_b, append=len(common)) > 0
        n_a, n_b = len(self.entries_a), len(self.entries_b)
        names = np.concatenate([a + n_a * last_a, 2 * n_a + b + n_b * last_b])
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        digest = hashlib.sha256("".join(self.names[names[order]].tolist())[:-1].encode()).hexdigest()
        ends = np.union1d(end_a, end_b)  # the bytes between two ends lie in one token of each kind
        return len(common), digest, a[np.searchsorted(end_a, ends)], b[np.searchsorted(end_b, ends)]


def _align_texts(texts: DataFrame, bytes_vocabulary: bytes, pieces_vocabulary: bytes, block_links: int) -> DataFrame:
    """Measures and distinct linked id pairs of (text, copies)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(bytes_vocabulary, pieces_vocabulary)
        block, links, rows = TaskContext.get().partitionId() << 32, 0, []

        def out():
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), _ALIGNED.types)], schema=_ALIGNED)

        for batch in batches:
            for text, copies in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                tokens = aligner.tokens(text)
                if tokens is None:
                    continue
                groups, digest, a, b = aligner.align(*tokens)
                pairs, times = np.unique(a << _SHIFT | b, return_counts=True)
                text_id = hashlib.sha256(text.encode()).hexdigest()
                rows.append((block, text_id, copies.as_py(), *map(len, tokens), groups, len(a), digest, pairs, times))
                links += len(a)
                if links >= block_links:
                    yield out()
                    block, links, rows = block + 1, 0, []
        if rows:
            yield out()

    return texts.mapInArrow(
        run,
        "block long, text_sha256 string, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "pairs array<long>, times array<long>",
    )


def _weigh(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Sum the corpus counts of each text's links in one block."""
    texts = texts.combine_chunks()
    known = counts.column("pair").to_numpy()
    order = np.argsort(known)
    pairs, times = (texts.column(c).combine_chunks() for c in ("pairs", "times"))
    at = order[np.searchsorted(known, pairs.flatten().to_numpy(), sorter=order)]
    n = times.flatten().to_numpy()
    starts = np.concatenate([[0], np.cumsum(pairs.value_lengths().to_numpy())])[:-1]
    best = np.add.reduceat(n * counts.column("is_best").to_numpy()[at], starts)
    total = np.add.reduceat(n * counts.column("links").to_numpy()[at], starts)
    columns = ["text_sha256", "n_a", "n_b", "n_groups", "n_links"]
    return pa.table({c: texts.column(c) for c in columns} | {"n_best": best, "count_sum": total, "groups_sha256": texts.column("groups_sha256")})


def align_documents(documents: DataFrame, bytes_vocabulary: bytes, pieces_vocabulary: bytes, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Alignment measures of every row of (doc_id, text).

    ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``; ``n_best``: links whose
    id pair is the most frequent one of its b id in the corpus; ``count_sum``: corpus
    counts summed over the links; ``groups_sha256``: digest of the groups' ids.
    """
    spark = documents.sparkSession
    ensure_library_on_workers(spark)
    folder = fresh_folder(spark, "token-alignment")
    texts = documents.filter("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    _align_texts(texts, bytes_vocabulary, pieces_vocabulary, block_links).write.parquet(f"{folder}/aligned")
    aligned = spark.read.parquet(f"{folder}/aligned")

    linked = aligned.select("block", "copies", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    linked.groupBy("block", F.col("link.pairs").alias("pair")).agg(F.sum(F.expr("link.times * copies")).alias("links")).write.parquet(f"{folder}/linked")
    asked = spark.read.parquet(f"{folder}/linked")
    counts = asked.groupBy("pair").agg(F.sum("links").alias("links"))
    b = F.col("pair").bitwiseAND((1 << 32) - 1)
    most = counts.groupBy(b.alias("b")).agg(F.max("links").alias("most"))  # a row per id of the vocabulary
    answers = asked.select("block", "pair").join(counts, "pair").withColumn("b", b).join(F.broadcast(most), "b")
    weighed = aligned.drop("copies").groupBy("block").cogroup(
        answers.select("block", "pair", "links", (F.col("links") == F.col("most")).cast("long").alias("is_best")).groupBy("block")
    ).applyInArrow(_weigh, "text_sha256 string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")

    ids = documents.select(F.col("doc_id"), F.when(F.col("text") != "", F.sha2("text", 256)).alias("text_sha256"))
    return ids.join(weighed, "text_sha256", "left").select(
        "doc_id", *(F.coalesce(m, F.lit(0)).alias(m) for m in MEASURES), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")
    )
