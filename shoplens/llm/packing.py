"""Packing of tokenised documents into training sequences of several lengths.

Window lengths are the tiers, each half the one above. A document longer than the
longest window fills whole windows first. What is left of it, or a shorter
document, is routed to the shortest tier that holds it and opens a window there.
The gap behind it is filled with documents of shorter tiers; the last one is cut
where the window ends, and its rest is routed anew. So windows are full. What a
task has left at its end is cut into full sequences of smaller powers of two.

Sequences of one length are gathered into step groups with the same number of
tokens, so that training steps cost the same whatever the length.

Each task packs the documents it reads; nothing is shuffled, and a pool of bounded
size is all it holds. Numbers of sequences hold the task's number, so a task that
runs again gives the same ones.

Defined cases: a null or empty text is a document of the end token alone;
repeated documents are packed each; extra columns are ignored.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shoplens.functions.shipping import ensure_library_on_workers
from shoplens.llm.vocabularies import byte_bpe_encoder, read_vocabulary

TIERS = (1024, 512, 256, 128)
END_TOKEN = 0
STEP_TOKENS = 16_384
#: A task packs when it holds so many tokens.
POOL_TOKENS = 1 << 20

_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("sequence_length", pa.int64()), ("step_group", pa.int64()),
])


def vocabulary(folder: str | None = None) -> bytes:
    """The byte-level BPE vocabulary in ``folder`` (default: the setting TOKENIZER_DIR)."""
    return read_vocabulary("byte_bpe_50k.json", folder)


def encoder(vocabulary: bytes):
    """A function from text to its token ids and the end token; special tokens in a text are themselves."""
    encode = byte_bpe_encoder(vocabulary, special=True)
    return lambda text: np.append(encode(text), np.uint32(END_TOKEN))


class Packer:
    """Packs pieces (doc_id, start, ids, doc_tokens) of one task into sequences."""

    def __init__(self, task: int, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS):
        self.tiers, self.step_tokens = tiers, step_tokens
        self.pools: dict[int, deque] = {t: deque() for t in tiers}
        self.next_sequence = self.next_group = task << 33
        self.groups: dict[int, tuple[int, int]] = {}
        self.held = 0

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[tuple]:
        """Take a document; its whole longest windows are sequences at once."""
        longest = self.tiers[0]
        whole = len(ids) // longest * longest
        for at in range(0, whole, longest):
            yield from self._sequence([(doc_id, at, ids[at : at + longest], len(ids))], longest)
        if whole < len(ids):
            self._route((doc_id, whole, ids[whole:], len(ids)))

    def _route(self, piece: tuple) -> None:
        n = len(piece[2])
        self.pools[min(t for t in self.tiers if t >= n)].append(piece)
        self.held += n

    def _take(self, room: int, tier: int) -> tuple | None:
        """A piece for a gap in a window of ``tier``: one that fits if there is any, else one to cut."""
        shorter = [t for t in self.tiers if t < tier and self.pools[t]]
        fitting = next((t for t in shorter if t <= room), None)
        pool = fitting or (shorter[-1] if shorter else tier)
        if not self.pools[pool]:
            return None
        piece = self.pools[pool].popleft()
        self.held -= len(piece[2])
        return piece

    def pack(self, last: bool = False) -> Iterator[tuple]:
        """Close every window that can be filled; with ``last``, all that is left."""
        for tier in self.tiers:
            while self.pools[tier]:
                window, room = [], tier
                while room:
                    piece = self._take(room, tier) if window else self._first(tier)
                    if piece is None:
                        break
                    doc_id, start, ids, total = piece
                    if len(ids) > room:
                        self._route((doc_id, start + room, ids[room:], total))
                        ids = ids[:room]
                    window.append((doc_id, start, ids, total))
                    room -= len(ids)
                if not room:
                    yield from self._sequence(window, tier)
                elif last:
                    yield from self._powers_of_two(window)
                else:
                    for piece in window:
                        self._route(piece)
                    break

    def _first(self, tier: int) -> tuple:
        piece = self.pools[tier].popleft()
        self.held -= len(piece[2])
        return piece

    def _powers_of_two(self, pieces: list[tuple]) -> Iterator[tuple]:
        left, queue = sum(len(p[2]) for p in pieces), deque(pieces)
        while left:
            size = room = 1 << (left.bit_length() - 1)
            window = []
            while room:
                doc_id, start, ids, total = queue.popleft()
                if len(ids) > room:
                    queue.appendleft((doc_id, start + room, ids[room:], total))
                    ids = ids[:room]
                window.append((doc_id, start, ids, total))
                room -= len(ids)
            yield from self._sequence(window, size)
            left -= size

    def _sequence(self, window: list[tuple], length: int) -> Iterator[tuple]:
        group, tokens = self.groups.get(length, (None, self.step_tokens))
        if tokens + length > self.step_tokens:
            group, tokens = self.next_group, 0
            self.next_group += 1
        self.groups[length] = (group, tokens + length)
        offset = 0
        for doc_id, start, ids, total in window:
            yield doc_id, start, len(ids), ids.astype("<u4").tobytes(), total, self.next_sequence, offset, length, group
            offset += len(ids)
        self.next_sequence += 1


def pack_documents(documents: DataFrame, vocabulary: bytes, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Tokenise and pack (doc_id, text).

    One row per piece: ``start`` (tokens of its document before it), ``length``,
    ``ids`` (little-endian 32-bit), ``doc_tokens`` (with the end token),
    ``sequence_id``, ``offset`` in the sequence, ``sequence_length`` and
    ``step_group``. ``tiers`` are powers of two, longest first.
    """
    ensure_library_on_workers(documents.sparkSession)

    def run(batches):
        encode = encoder(vocabulary)
        packer = Packer(TaskContext.get().partitionId(), tiers, step_tokens)

        def rows():
            for batch in batches:
                for doc_id, text in zip(batch.column(0), batch.column(1)):
                    yield from packer.add(doc_id.as_py(), encode(text.as_py() or ""))
                    if packer.held > POOL_TOKENS:
                        yield from packer.pack()
            yield from packer.pack(last=True)

        held = []
        for row in rows():
            held.append(row)
            if len(held) == 8192:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), _SCHEMA.types)], schema=_SCHEMA)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), _SCHEMA.types)], schema=_SCHEMA)

    return documents.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, sequence_length long, step_group long"
    )
