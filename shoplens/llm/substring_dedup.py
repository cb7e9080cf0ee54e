"""Removal of word sequences that already stand earlier in a corpus.

Every run of ``WINDOW`` words that also begins earlier (in a document with a
smaller ``doc_id``, or before it in the same one) marks its words; marked words are
removed. Runs are judged on the texts as they came.

Comparing all runs would shuffle a row per word. Instead, shorter anchors are hashed
at those word numbers whose remainder modulo ``PERIOD`` lies in a difference
cover. For any two places in two documents, some shift below the period brings
both onto cover positions at once, so two equal runs always share an anchor at the
same place inside. Only where an anchor occurs twice are the runs around it hashed
and compared.

A document whose words all equal an earlier document's needs no such comparison: it
loses all of them. Texts are shuffled once, compressed, and read at both joins.

Equal hashes that meet within one part of a task's input are settled there, and only
one of them is shuffled by its hash; the others travel under random keys. So a
phrase that fills a third of the corpus does not gather in one task.

Words are runs of characters other than space, tab and line breaks. Runs are compared
by 64-bit hashes. Defined cases: null and empty texts have no words; rows
with one ``doc_id`` count as one document and are no repeats of each other; rows
without ``doc_id`` are compared with none and stay whole; extra columns are ignored.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.shipping import ensure_library_on_workers
from shoplens.llm import words

WINDOW = 20
#: Every difference modulo 13 is one of two of these numbers.
PERIOD, COVER = 13, (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1

_IN_COVER = np.isin(np.arange(PERIOD), COVER)
#: Place of a row that stands for a whole document.
_WHOLE = -1
_PLACES = "hash long, doc_id long, place int, settled boolean"


def _places(hashes: np.ndarray, doc_ids: np.ndarray, places: np.ndarray, all_repeats: bool) -> pa.RecordBatch:
    """Rows for ``_repeats``; equal hashes among them are settled here."""
    order = np.lexsort((places, doc_ids, hashes))
    hashes, doc_ids, places = hashes[order], doc_ids[order], places[order]
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    settled = ~new & _differs_from_first(new, doc_ids, places)
    keys = np.where(new, hashes, words.mix(hashes + np.arange(len(hashes), dtype=np.uint64) + doc_ids.view(np.uint64)))
    if all_repeats and len(new):
        group = np.cumsum(new) - 1
        settled |= (np.bincount(group, weights=settled)[group] > 0) & (places != _WHOLE)
    return _rows(keys, doc_ids, places, settled)


def _rows(keys: np.ndarray, doc_ids: np.ndarray, places: np.ndarray, settled: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(keys.view(np.int64)), pa.array(doc_ids), pa.array(places, pa.int32()), pa.array(settled)]
    return pa.RecordBatch.from_arrays(columns, ["hash", "doc_id", "place", "settled"])


def _differs_from_first(new: np.ndarray, doc_ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return (doc_ids != doc_ids[first]) | (places != places[first])


def _repeats(rows: DataFrame, all_repeats: bool) -> DataFrame:
    """(doc_id, place) of the rows whose hash an earlier row has, or any other row with ``all_repeats``.

    Whole documents are given out only after an equal one.

    Rows pass in order of their hashes; a task holds one batch and the first row of a hash.
    """

    def run(batches):
        head = None  # hash, doc_id, place and whether it was given out, of the last hash's first row
        for batch in batches:
            if not len(batch):
                continue
            hashes, doc_ids, places = (batch.column(i).to_numpy() for i in range(3))
            settled = batch.column(3).to_numpy(zero_copy_only=False)
            if head:  # goes before the batch, to be compared again
                hashes, doc_ids, places = (np.append(h, x) for h, x in zip(head, (hashes, doc_ids, places)))
                settled = np.append(head[3], settled)
            new = np.ones(len(hashes), bool)
            new[1:] = hashes[1:] != hashes[:-1]
            found = settled | (~new & _differs_from_first(new, doc_ids, places))
            if all_repeats:
                group = np.cumsum(new) - 1
                found |= new & (np.bincount(group, weights=found & ~new)[group] > 0) & (places != _WHOLE)
            given = found.copy()
            if head and head[3]:
                given[0] = False
            last = int(np.flatnonzero(new)[-1])
            head = (hashes[last], doc_ids[last], places[last], bool(found[last]))
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids[given]), pa.array(places[given], pa.int32())], ["doc_id", "place"])

    return rows.repartition("hash").sortWithinPartitions("hash", "doc_id", "place").mapInArrow(run, "doc_id long, place int")


def _compress(batches):
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        packed = [pack((x.as_py() or "").encode()) for x in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["doc_id", "packed"])


def _texts(batch: pa.RecordBatch):
    """Rows of (doc_id, packed, places) with their texts unpacked, some at a time."""
    unpack = zstandard.ZstdDecompressor().decompress
    for first in range(0, len(batch), 512):
        rows = batch.slice(first, 512)
        yield rows, [unpack(x.as_py()) for x in rows.column(1)]


def _find_anchors(batches):
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for first, part in words.text_parts(batch.column(1)):
            hashes, borders = words.word_hashes(part)
            lengths = np.diff(borders)
            place = np.arange(len(hashes)) - np.repeat(borders[:-1], lengths)
            fits = words.inside(borders, ANCHOR)
            long_enough = lengths >= WINDOW
            at = np.flatnonzero(fits & np.repeat(long_enough, lengths)[: len(fits)] & _IN_COVER[place[: len(fits)] % PERIOD])
            sums = np.append(np.uint64(0), np.cumsum(words.mix(hashes + place.astype(np.uint64)), dtype=np.uint64))
            whole = words.mix((sums[borders[1:]] - sums[borders[:-1]]) ^ words.mix(lengths.astype(np.uint64)))[long_enough]
            own = ids[first : first + len(part)]
            yield _places(
                np.append(words.windows(hashes, ANCHOR)[at], whole), np.append(np.repeat(own, lengths)[at], own[long_enough]),
                np.append(place[at], np.full(len(whole), _WHOLE)), True,
            )


def _find_runs(batches):
    """The runs around shared anchors; a copy of a whole earlier document gives one settled row."""
    for batch in batches:
        for rows, texts in _texts(batch.filter(batch.column(2).is_valid())):
            ids, shared = rows.column(0).to_numpy(), [x.values.to_numpy() for x in rows.column(2)]
            copy = np.array([_WHOLE in places for places in shared], bool)
            column = pa.array([b"" if c else t for c, t in zip(copy, texts)], pa.binary()).cast(pa.string())
            for first, part in words.text_parts(column):
                hashes, borders = words.word_hashes(part)
                near = np.zeros(len(hashes) + 1, np.int32)
                for row in np.flatnonzero(np.diff(borders)):
                    at = borders[row] + shared[first + row]
                    np.add.at(near, np.maximum(at - (WINDOW - ANCHOR), borders[row]), 1)
                    np.add.at(near, at + 1, -1)
                fits = words.inside(borders, WINDOW)
                at = np.flatnonzero(fits & (np.cumsum(near)[: len(fits)] > 0))
                lengths = np.diff(borders)
                place = np.arange(len(hashes)) - np.repeat(borders[:-1], lengths)
                yield _places(words.windows(hashes, WINDOW)[at], np.repeat(ids[first : first + len(part)], lengths)[at], place[at], False)
            yield _rows(words.mix(ids[copy].view(np.uint64)), ids[copy], np.full(copy.sum(), _WHOLE), np.ones(copy.sum(), bool))


def _cut(batches):
    for batch in batches:
        for rows, texts in _texts(batch):
            out = []
            for text, places in zip(texts, rows.column(2)):
                found = text.split()  # bytes split at ASCII white space only
                n = len(found)
                if places.is_valid:
                    at = places.values.to_numpy()
                    marks = np.zeros(n + 1, np.int32)
                    np.add.at(marks, np.maximum(at, 0), 1)
                    np.add.at(marks, np.where(at == _WHOLE, n, at + WINDOW), -1)
                    found = list(compress(found, (np.cumsum(marks)[:n] == 0).tolist()))
                out.append((b" ".join(found).decode(), n, n - len(found)))
            columns = [pa.array(x, t) for x, t in zip(zip(*out), (pa.string(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([rows.column(0), *columns], ["doc_id", "text", "n_words", "n_removed"])


def remove_repeated_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, text, n_words, n_removed): the words that stay, joined by single spaces."""
    ensure_library_on_workers(documents.sparkSession)
    texts = documents.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text")
    packed = texts.mapInArrow(_compress, "doc_id long, packed binary")

    def beside_texts(places: DataFrame) -> DataFrame:
        """Both joins have the same left side, which Spark shuffles once."""
        return packed.join(places.groupBy("doc_id").agg(F.collect_set("place").alias("places")), "doc_id", "left").select("doc_id", "packed", "places")

    anchors = texts.filter("doc_id IS NOT NULL").mapInArrow(_find_anchors, _PLACES)
    runs = beside_texts(_repeats(anchors, True)).mapInArrow(_find_runs, _PLACES)
    return beside_texts(_repeats(runs, False)).mapInArrow(_cut, "doc_id long, text string, n_words long, n_removed long")
