"""Benchmark passages in documents, found by spaced seeds.

A seed is a run of words of which a fixed mask looks at some and ignores the rest.
A passage with replaced words still shares every seed whose looked-at words are
intact. Seeds of the benchmark are hashed once per mask; each document hashes
the same masks at every word and looks them up. Around a hit, document and
benchmark text are laid side by side and the best stretch is measured: equal
words count for it and replaced ones against it. A document holds a passage when
that stretch has at least ``MIN_WORDS`` words (or most of a shorter item), at
most a fifth of them replaced.

Documents are read where they lie and never shuffled. The benchmark is sent to
every task in blocks of at most ``BLOCK_WORDS`` words, one pass for each.

Words are runs of letters and digits, in lower case. Defined cases: null and empty
texts hold no passage; repeated documents are reported each; an item with a null id
is reported under null. Items of fewer than ``SHORTEST_ITEM`` words are found where all
their words stand in a row, those of fewer than ``SHORTEST_PART`` only where they are the
whole document, since such a few words stand in unrelated texts too; items without words
are never found.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.shipping import ensure_library_on_workers
from shoplens.llm import words

#: Which words a seed looks at. Every stretch that counts as a passage holds one of these seeds,
#: wherever its replaced words stand.
MASKS = ("11101111", "1010011111")
SHORTEST_ITEM = 10
SHORTEST_PART = 5
MIN_WORDS = 12
MAX_REPLACED = 0.2
BLOCK_WORDS = 2_000_000

_NO_WORD = np.ones(256, bool)
_NO_WORD[48:58] = _NO_WORD[65:91] = _NO_WORD[97:123] = _NO_WORD[128:] = False


def word_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and the texts' borders in words."""
    data, borders = words.text_bytes(column)
    data = words.lower_case(data)
    starts, ends, texts = words.spans(data, borders, _NO_WORD)
    return words.span_hashes(data, starts, ends), texts


def seed_hashes(ids: np.ndarray, mask: str) -> np.ndarray:
    """A hash of the looked-at words of each run as long as the mask."""
    n = max(len(ids) - len(mask) + 1, 0)
    out = np.full(n, int(mask, 2), np.uint64)
    for k, looked_at in enumerate(mask):
        if looked_at == "1":
            out = out * np.uint64(0x9E3779B97F4A7C15) + ids[k : k + n]
    return words.mix(out)


class SeedIndex:
    """Seeds of some benchmark items, for lookups by whole arrays."""

    def __init__(self, items: pa.Array):
        self.ids, self.borders = word_ids(items)
        lengths = np.diff(self.borders)
        self.masks = [*MASKS, *("1" * n for n in np.unique(lengths[(lengths > 0) & (lengths < SHORTEST_ITEM)]))]
        seeds, places = [], []
        for mask in self.masks:
            ok = words.inside(self.borders, len(mask))
            has_seeds = lengths >= SHORTEST_ITEM if mask in MASKS else lengths == len(mask)
            places.append(np.flatnonzero(ok & np.repeat(has_seeds, lengths)[: len(ok)]))
            seeds.append(seed_hashes(self.ids, mask)[places[-1]])
        self.seeds, self.places = np.concatenate(seeds), np.concatenate(places)
        order = np.argsort(self.seeds, kind="stable")
        self.seeds, self.places = self.seeds[order], self.places[order]
        bits = max(16, int(len(self.seeds) * 16).bit_length())
        self.shift = np.uint64(64 - bits)
        self.maybe = np.zeros(1 << bits, bool)  # most words of a corpus are no seed; this tells at one glance
        self.maybe[self.seeds >> self.shift] = True

    def hits(self, ids: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of places (word of the texts, word of the items) that share a seed."""
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for mask in self.masks:
            hashes = seed_hashes(ids, mask)
            at = np.flatnonzero(self.maybe[hashes >> self.shift] & words.inside(borders, len(mask)))
            if len(mask) < SHORTEST_PART:
                at = at[np.diff(borders)[np.searchsorted(borders, at, side="right") - 1] == len(mask)]
            low = np.searchsorted(self.seeds, hashes[at], side="left")
            n = np.searchsorted(self.seeds, hashes[at], side="right") - low
            at, low, n = at[n > 0], low[n > 0], n[n > 0]
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            found.append((np.repeat(at, n), self.places[np.repeat(low, n) + within]))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def best_stretch(equal: np.ndarray) -> tuple[int, int]:
    """Begin and end of the stretch with the highest sum of +1 for equal and -3 for other words."""
    sums = np.append(0, np.cumsum(np.where(equal, 1, -3)))
    gain = sums - np.minimum.accumulate(sums)
    end = int(gain.argmax())
    return int(sums[: end + 1].argmin()), end


def passages(ids: np.ndarray, borders: np.ndarray, index: SeedIndex) -> dict[tuple[int, int], tuple[int, int, int]]:
    """(text, item) to (first word, words, equal words) of the longest passage of each pair."""
    places, in_items = index.hits(ids, borders)
    if not len(places):
        return {}
    text = np.searchsorted(borders, places, side="right") - 1
    item = np.searchsorted(index.borders, in_items, side="right") - 1
    found: dict[tuple[int, int], tuple[int, int, int]] = {}
    for t, i, lag in np.unique(np.stack([text, item, places - in_items]), axis=1).T.tolist():
        first, last = int(index.borders[i]), int(index.borders[i + 1])
        begin, end = max(first, int(borders[t]) - lag), min(last, int(borders[t + 1]) - lag)
        equal = index.ids[begin:end] == ids[begin + lag : end + lag]
        a, b = best_stretch(equal)
        same = int(equal[a:b].sum())
        if b - a >= min(MIN_WORDS, 0.8 * (last - first)) and same >= (1 - MAX_REPLACED) * (b - a) and b - a > found.get((t, i), (0, 0, 0))[1]:
            found[t, i] = (begin + a + lag - int(borders[t]), b - a, same)
    return found


def _blocks(benchmark: DataFrame) -> list[tuple[list, pa.Array]]:
    """Ids and texts of the benchmark items, in blocks of about BLOCK_WORDS words."""
    items = benchmark.selectExpr("CAST(item_id AS LONG) AS item_id", "text", "1 + length(text) - length(replace(text, ' ', '')) AS n")
    blocks = -(-int(items.agg(F.sum("n")).first()[0] or 0) // BLOCK_WORDS)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    tables = [items.filter(block == b).select("item_id", "text").toArrow() for b in range(blocks)]
    return [(t.column(0).to_pylist(), pa.array(t.column(1).to_pylist(), pa.string()).fill_null("")) for t in tables if t.num_rows]


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    One row per pair: ``doc_id``, ``item_id``, ``start`` (words of the document
    before the passage), ``n_words`` and ``n_equal``.
    """
    ensure_library_on_workers(documents.sparkSession)
    source = documents.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text")
    schema = "doc_id long, item_id long, start long, n_words long, n_equal long"

    def search(item_ids: list, item_texts: pa.Array) -> DataFrame:
        def run(batches):
            index = SeedIndex(item_texts)
            for batch in batches:
                rows = []
                for first, part in words.text_parts(batch.column(1)):
                    for (text, item), place in passages(*word_ids(part), index).items():
                        rows.append((batch.column(0)[first + text].as_py(), item_ids[item], *place))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], ["doc_id", "item_id", "start", "n_words", "n_equal"])

        return source.mapInArrow(run, schema)

    found = [search(*block) for block in _blocks(benchmark)]
    return reduce(DataFrame.unionAll, found) if found else documents.sparkSession.createDataFrame([], schema)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of a benchmark item, with all their columns."""
    ensure_library_on_workers(documents.sparkSession)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    text_at = documents.columns.index("text")

    def without(rest: DataFrame, item_texts: pa.Array) -> DataFrame:
        def run(batches):
            index = SeedIndex(item_texts)
            for batch in batches:
                clean = np.ones(len(batch), bool)
                for first, part in words.text_parts(batch.column(text_at)):
                    clean[[first + text for text, _ in passages(*word_ids(part), index)]] = False
                yield batch.filter(pa.array(clean))

        return rest.mapInArrow(run, schema)

    return reduce(lambda rest, block: without(rest, block[1]), _blocks(benchmark), documents)
