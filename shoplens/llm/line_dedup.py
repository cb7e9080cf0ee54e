"""Removal of passages of several lines that repeat across a corpus.

A passage is two or more lines in a row. It is cut where it stands earlier too (in a
document with a smaller ``doc_id``, or before in the same one), from its first to its
last line, whatever stands around it. The first place of every passage stays.

Texts are divided into chunks at lines that their own content chooses, so lines added or
lost in one copy shift no other border, and the same passage gives the same chunks
wherever it stands. Chunks that repeat are found by their hashes. A repeated passage also
reaches into the chunks at its edges, which hold other lines too: so of each chunk that
stands nowhere earlier, every two neighbouring lines are looked up in the same way.
Hashes only propose. Each proposed passage is read from its text and compared byte by byte
with the others of its hash before anything is cut.

What is shuffled is a hash per chunk and line, the texts, and proposed passages. Equal
ones that meet in one part of a task's input are settled there, and only one of them is
shuffled by its hash; the others travel under random keys. So a passage that a third of
all documents hold does not gather in one task.

Defined cases: two lines with hardly a letter, such as closing brackets, are cut only if
they stand in longer passages beside telling lines; empty lines don't count as lines, and
go only inside a cut passage; two equal lines in a row are one passage, of which an
overlapping one is no copy; documents of one line are never changed; null texts stay null;
rows with one ``doc_id`` count as one document, and rows without one stay as they are; of two
different chunks with one 64-bit hash, the later stays whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.shipping import ensure_library_on_workers
from shoplens.llm import words

#: On average a chunk begins at every so many lines.
BORDER_EVERY = 4
#: Two lines with fewer letters and digits (closing brackets, list marks) are no passage by themselves.
LEAST_LETTERS = 12
_IS_LETTER = np.zeros(256, np.int64)
_IS_LETTER[48:58] = _IS_LETTER[65:91] = _IS_LETTER[97:123] = _IS_LETTER[128:] = 1


class Passages(NamedTuple):
    """Passages of some texts, in order."""

    text: np.ndarray
    number: np.ndarray  # of the first line in its text
    hash: np.ndarray
    begin: np.ndarray  # first and past-last byte in the text
    past: np.ndarray

    def marks(self) -> np.ndarray:
        """One value for a passage and its place, by which its document finds it again."""
        return _mix(self.hash, self.number)


def _mix(hashes: np.ndarray, salt: np.ndarray) -> np.ndarray:
    return words.mix(hashes.view(np.uint64) + words.mix(salt.astype(np.uint64))).view(np.int64)


def read_pairs(column: pa.Array) -> tuple[Passages, np.ndarray, np.ndarray]:
    """Every two neighbouring lines; which of them are telling; and which begin a chunk."""
    data, borders = words.text_bytes(column)
    starts, ends, texts = words.line_spans(data, borders)
    at = np.flatnonzero(words.inside(texts, 2))
    raw = data.tobytes()
    digests = b"".join([blake2b(raw[a:b], digest_size=8).digest() for a, b in zip(starts.tolist(), ends.tolist())])
    lines = np.frombuffer(digests, np.uint64)
    letters = np.append(0, np.cumsum(_IS_LETTER[data]))
    text = np.searchsorted(texts, at, side="right") - 1
    number = at - texts[text]
    pairs = Passages(text, number, words.windows(lines, 2)[at].view(np.int64), starts[at] - borders[text], ends[at + 1] - borders[text])
    return pairs, letters[ends[at + 1]] - letters[starts[at]] >= LEAST_LETTERS, (number == 0) | (lines[at] % np.uint64(BORDER_EVERY) == 0)


def join_chunks(pairs: Passages, begins: np.ndarray) -> tuple[Passages, np.ndarray]:
    """The chunks, and the n + 1 borders of them in pairs. A chunk's last line is the first of the next."""
    first = np.flatnonzero(begins)
    sizes = np.diff(np.append(first, len(begins)))
    if not len(first):
        return pairs, np.zeros(1, np.int64)
    inside = np.arange(len(begins)) - np.repeat(first, sizes)
    hashes = words.mix(np.add.reduceat(_mix(pairs.hash, inside).view(np.uint64), first)).view(np.int64)
    borders = np.append(first, len(begins))
    return Passages(pairs.text[first], pairs.number[first], hashes, pairs.begin[first], pairs.past[borders[1:] - 1]), borders


def read_chunks(column: pa.Array) -> Passages:
    pairs, _, begins = read_pairs(column)
    return join_chunks(pairs, begins)[0]


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Which rows of sorted columns begin a group."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return new


def _later(new: np.ndarray, doc: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Which rows are copies of the first of their group and don't overlap it."""
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return (doc != doc[first]) | (number > number[first] + 1)


def _several(new: np.ndarray) -> np.ndarray:
    """Which rows aren't alone in their group."""
    return ~(new & np.append(new[1:], True))


def _ranks(doc_ids: pa.Array) -> np.ndarray:
    return pc.rank(doc_ids, tiebreaker="dense").to_numpy().astype(np.int64)


def _find_chunks(batches):
    """All chunks with the hashes of their pairs of lines (0: not telling). Copies inside a part get random keys and no pairs."""
    for batch in batches:
        ranks = _ranks(batch.column(0))
        for first, part in words.text_parts(batch.column(1)):
            pairs, telling, begins = read_pairs(part)
            chunks, borders = join_chunks(pairs, begins)
            row, marks, doc = first + chunks.text, chunks.marks(), ranks[first + chunks.text]
            order = np.lexsort((chunks.number, doc, chunks.hash))
            new = _changes(chunks.hash[order])
            later, several = np.zeros((2, len(order)), bool)
            later[order], several[order] = _later(new, doc[order], chunks.number[order]), _several(new)
            sizes = np.diff(borders)
            values = np.where(telling, pairs.hash, 0)[np.repeat(~later, sizes)]
            offsets = np.append(0, np.cumsum(np.where(later, 0, sizes))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(chunks.number, pa.int32()), pa.array(np.where(later, _mix(marks, row), chunks.hash)), pa.array(marks), pa.array(several), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                ["doc_id", "number", "key", "mark", "repeated", "pairs"],
            )


def _find_pairs(batches):
    """Repeated chunks, and all telling pairs of lines in chunks that are no copies; rows pass in order, and the first of a group is held."""
    head = None
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([head, batch] if head else [batch]).combine_chunks()
        doc_ids, lists = (table.column(name).combine_chunks() for name in ("doc_id", "pairs"))
        number, key, marks = (table.column(name).to_numpy() for name in ("number", "key", "mark"))
        new = _changes(key)
        repeated = np.flatnonzero(table.column("repeated").to_numpy() | _several(new))
        fresh = ~_later(new, _ranks(doc_ids), number)
        if head:
            fresh[0] = False  # given out with its own batch
        sizes = pc.list_value_length(lists).to_numpy()
        row = np.repeat(np.arange(len(table)), sizes)
        hashes = pc.list_flatten(lists).to_numpy()
        places = number[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        wanted = np.flatnonzero(fresh[row] & (hashes != 0))
        wanted = wanted[np.argsort(hashes[wanted], kind="stable")]
        row, hashes, pair_marks = row[wanted], hashes[wanted], _mix(hashes[wanted], places[wanted])
        new_pair = _changes(hashes)
        yield pa.RecordBatch.from_arrays(
            [
                doc_ids.take(pa.array(np.append(repeated, row))),
                pa.array(np.append(_mix(marks[repeated], repeated), np.where(new_pair, hashes, _mix(pair_marks, row)))),
                pa.array(np.append(marks[repeated], pair_marks)),
                pa.array(np.append(np.ones(len(repeated), bool), _several(new_pair))),
            ],
            ["doc_id", "key", "mark", "repeated"],
        )
        head = table.slice(int(np.flatnonzero(new)[-1]), 1).to_batches()[0]


def _find_repeated(batches):
    """(doc_id, mark) of the passages whose hash stands several times; rows pass in order, and the last is held."""
    head = None
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([head, batch] if head else [batch])
        repeated = table.column("repeated").to_numpy() | _several(_changes(table.column("key").to_numpy()))
        yield from table.select(["doc_id", "mark"]).filter(pa.array(repeated)).to_batches()
        head = batch.slice(len(batch) - 1)


def _marked(texts: pa.Array, marks: pa.Array):
    """Per part of the texts: its first row, pairs, telling, chunks with their borders, and which chunks and pairs are marked."""
    for first, part in words.text_parts(texts):
        pairs, telling, begins = read_pairs(part)
        chunks, borders = join_chunks(pairs, begins)
        found = []
        for passages in (chunks, pairs):
            own, ends = passages.marks(), np.searchsorted(passages.text, np.arange(len(part) + 1))
            found.append(np.zeros(len(own), bool))
            for i in range(len(part)):
                found[-1][ends[i] : ends[i + 1]] = np.isin(own[ends[i] : ends[i + 1]], marks[first + i].values.to_numpy())
        yield first, part, pairs, telling, chunks, borders, *found


def _read_passages(batches):
    """The marked passages as they stand in their texts, without empty lines. Copies inside a part are settled, and go without their bytes."""
    for batch in batches:
        batch = batch.filter(pc.and_(batch.column("text").is_valid(), batch.column(batch.num_columns - 1).is_valid()))
        doc_ids, texts, marks = batch.column("doc_id"), batch.column("text"), batch.column(batch.num_columns - 1)
        ranks = _ranks(doc_ids)
        for first, part, pairs, _, chunks, _, of_chunks, of_pairs in _marked(texts, marks):
            found = Passages(*(np.append(c[of_chunks], p[of_pairs]) for c, p in zip(chunks, pairs)))
            data, borders = words.text_bytes(part)
            raw, row = data.tobytes(), first + found.text
            at = borders[found.text]
            passages = pa.array([re.sub(rb"\n+", b"\n", raw[a:b]) for a, b in zip((at + found.begin).tolist(), (at + found.past).tolist())], pa.binary())
            same = passages.dictionary_encode().indices.to_numpy()
            order = np.lexsort((found.number, ranks[row], same))
            later = np.zeros(len(order), bool)
            later[order] = _later(_changes(same[order]), ranks[row][order], found.number[order])
            yield pa.RecordBatch.from_arrays(
                [doc_ids.take(pa.array(row)), pa.array(found.number, pa.int32()), pa.array(np.where(later, _mix(found.marks(), row), found.hash)), pa.array(found.marks()), pc.if_else(pa.array(later), None, passages)],
                ["doc_id", "number", "key", "mark", "passage"],
            )


def _find_copies(batches):
    """(doc_id, mark) of the passages whose bytes stand earlier too (null: settled before); rows pass in order, and the first of a group is held."""
    head = None
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([head, batch] if head else [batch]).combine_chunks()
        passages = table.column("passage").combine_chunks()
        same = passages.dictionary_encode().indices.fill_null(-1).to_numpy()
        new = _changes(table.column("key").to_numpy(), same)
        copies = (same < 0) | _later(new, _ranks(table.column("doc_id").combine_chunks()), table.column("number").to_numpy())
        if head:
            copies[0] = False  # given out with its own batch
        head = table.slice(int(np.flatnonzero(new)[-1]), 1).to_batches()[0]
        yield from table.select(["doc_id", "mark"]).filter(pa.array(copies)).to_batches()


def _schema(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def remove_repeated_chunks(documents: DataFrame) -> DataFrame:
    """Cut repeated passages from ``text``; every row and column stays.

    The column ``n_chars``, where there is one, follows the new text.
    """
    ensure_library_on_workers(documents.sparkSession)
    columns = documents.columns
    marks_name = "_passages"
    while marks_name in columns:
        marks_name += "_"

    def with_marks(marks: DataFrame) -> DataFrame:
        """All documents with the marks of their passages; Spark shuffles the texts once for both uses."""
        own = marks.groupBy("doc_id").agg(F.collect_set("mark").alias(marks_name))  # one document's passages
        return documents.join(own, "doc_id", "left").select(*columns, marks_name)

    texts = documents.select("doc_id", "text").filter("doc_id IS NOT NULL AND text IS NOT NULL")
    doc_id = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}"
    chunks = texts.mapInArrow(_find_chunks, f"{doc_id}, number int, key long, mark long, repeated boolean, pairs array<long>")
    pairs = chunks.repartition("key").sortWithinPartitions("key", "doc_id", "number").mapInArrow(_find_pairs, f"{doc_id}, key long, mark long, repeated boolean")
    repeated = pairs.repartition("key").sortWithinPartitions("key").mapInArrow(_find_repeated, f"{doc_id}, mark long")
    passages = with_marks(repeated).mapInArrow(_read_passages, f"{doc_id}, number int, key long, mark long, passage binary")
    copies = passages.repartition("key").sortWithinPartitions("key", "passage", "doc_id", "number").mapInArrow(_find_copies, f"{doc_id}, mark long")

    def cut(batches):
        text_at = columns.index("text")
        for batch in batches:
            wanted = batch.column(len(columns))
            rows = np.flatnonzero(wanted.is_valid().to_numpy(zero_copy_only=False) & batch.column(text_at).is_valid().to_numpy(zero_copy_only=False))
            out = batch.column(text_at).to_pylist()
            taken = pa.array(rows)
            for first, part, pairs, telling, _, borders, of_chunks, of_pairs in _marked(batch.column(text_at).take(taken), wanted.take(taken)):
                gone = telling & (of_pairs | np.repeat(of_chunks, np.diff(borders)))
                ends = np.searchsorted(pairs.text, np.arange(len(part) + 1))
                for i, row in enumerate(rows[first : first + len(part)].tolist()):
                    own = slice(ends[i], ends[i + 1])
                    out[row] = _without(out[row], zip(pairs.begin[own][gone[own]].tolist(), pairs.past[own][gone[own]].tolist()))
            arrays = list(batch.columns[: len(columns)])
            arrays[text_at] = pa.array(out, pa.string())
            yield pa.RecordBatch.from_arrays(arrays, columns)

    result = with_marks(copies).mapInArrow(cut, _schema(documents))
    if "n_chars" in columns:
        kind = documents.schema["n_chars"].dataType
        result = result.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(kind))
    return result


def _without(text: str, spans: Iterable[tuple[int, int]]) -> str:
    """The text without some byte spans of whole lines, each with its line feed; spans are in order and may overlap."""
    data, kept, at = text.encode(), [], 0
    for begin, past in spans:
        kept.append(data[at:begin])
        at = past + 1
    return b"".join([*kept, data[at:]]).decode()
