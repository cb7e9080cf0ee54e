"""Chat logs folded into messages and rendered as training text.

A chat log is a table of events. Columns: ``conv_id``, ``message`` (place of the
message in its conversation), ``seq`` (order of the events), ``role``, ``kind``
and ``text``. Kinds:

* ``message``: a message begins, with this text
* ``delta``: streamed text that continues the message
* ``edit``: this text replaces the message's text
* ``regenerate``: the text so far is discarded; what follows takes its place

Rendered form of a message, with ``ROLE`` and ``TEXT`` escaped::

    ### ROLE
    TEXT</turn>

A backslash breaks up every ``##`` and ``</`` inside a text and doubles itself, so
a text can't hold a control string, and ``read_messages`` gives back exactly what
went in. The loss mask of a message is the span of its escaped text, for the
roles that the model learns to write.

Defined cases: a null text or role counts as empty; an event of an unknown or
null kind counts as ``message``; a repeated ``message`` event is a message of its
own; events with equal order are taken by role, then text; a null ``conv_id`` is
a conversation like any other; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.shipping import ensure_library_on_workers

OPEN, CLOSE = "### ", "</turn>\n"
LEARNED_ROLES = ("assistant",)

_RENDERED = "conv_id {id}, message long, part long, formatted string, loss_start long, loss_end long"
_OUT_CHARS = 8 << 20


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("##", "#\\#").replace("</", "<\\/")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A message as training text, and the span of its text in it."""
    head = OPEN + escape(role).replace("\n", "\\\n") + "\n"
    body = escape(text)
    return head + body + CLOSE, len(head), len(head) + len(body)


def read_messages(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of every message in a rendered text; the inverse of ``render``."""
    at = 0
    while at < len(formatted):
        head = re.compile(r"### ((?:\\.|[^\\\n])*)\n", re.DOTALL).match(formatted, at)
        end = formatted.index(CLOSE, head.end())
        yield unescape(head[1]), unescape(formatted[head.end() : end])
        at = end + len(CLOSE)


def _fold(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Sorted events to messages: (conv_id, message, part, role, text)."""
    key, part, role, text = None, 0, "", None
    for conv_id, message, kind, said_by, said in rows:
        said = said or ""
        new = key != (conv_id, message)
        if new or kind not in ("delta", "edit", "regenerate"):
            if text is not None:
                yield *key, part, role, "".join(text)
            part = 0 if new else part + 1
            key, role, text = (conv_id, message), said_by or "", [said]
        elif kind == "delta":
            text.append(said)
        else:
            text = [said]
    if text is not None:
        yield *key, part, role, "".join(text)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size=lambda row: 0) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded length and text size."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += size(row) + 100
        if chars > _OUT_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), schema.types)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), schema.types)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def format_chats(events: DataFrame, learned_roles: tuple[str, ...] = LEARNED_ROLES) -> DataFrame:
    """Fold a chat log into messages and render each.

    Events meet by conversation and message, so one endless conversation is
    folded by many tasks. Returns one row per message: ``conv_id``, ``message``,
    ``part`` (from 0, where several messages share a place), ``formatted``, and
    ``loss_start`` and ``loss_end``, its masked span in code points (null for
    other roles). A conversation's training text is its rows' ``formatted``,
    joined in the order of ``message`` and ``part``.
    """
    ensure_library_on_workers(events.sparkSession)
    kind = dict(events.dtypes)["conv_id"]
    id_type = pa.string() if kind == "string" else pa.int64()
    out = pa.schema([
        ("conv_id", id_type), ("message", pa.int64()), ("part", pa.int64()), ("formatted", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64()),
    ])

    def run(batches):
        def rendered():
            for conv_id, message, part, role, text in _fold(_rows(batches)):
                formatted, start, end = render(role, text)
                masked = role in learned_roles
                yield conv_id, message, part, formatted, start if masked else None, end if masked else None

        yield from _batches(rendered(), out, lambda row: len(row[3]))

    conv_id = F.col("conv_id") if kind == "string" else F.col("conv_id").cast("long")
    return (
        events.select(conv_id.alias("conv_id"), F.col("message").cast("long"), "kind", "role", "text", "seq")
        .repartition("conv_id", "message")
        .sortWithinPartitions("conv_id", "message", "seq", "role", "text")
        .drop("seq")
        .mapInArrow(run, _RENDERED.format(id="string" if kind == "string" else "long"))
    )


def digest_chats(rendered: DataFrame) -> DataFrame:
    """Read rendered conversations back and fingerprint what they say.

    Per conversation: ``n_turns``; ``turns_sha256`` over role, line feed, text,
    line feed of each message; ``loss_chars`` and ``loss_sha256`` of the text under
    the loss mask; ``formatted_chars``. A fingerprint runs over a conversation from
    front to back, so each is read by one task, message by message: its memory
    holds a few messages, however long the conversation.
    """
    id_type = dict(rendered.dtypes)["conv_id"]
    out = pa.schema([
        ("conv_id", pa.string() if id_type == "string" else pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ])

    def run(batches):
        def digests():
            key = None
            for conv_id, formatted, start, end in _rows(batches):
                if key is None or key[0] != conv_id:
                    if key:
                        yield conv, n, turns.hexdigest(), chars, loss.hexdigest(), length
                    key, conv = (conv_id,), conv_id
                    n, turns, chars, loss, length = 0, hashlib.sha256(), 0, hashlib.sha256(), 0
                for role, text in read_messages(formatted):
                    n += 1
                    turns.update(f"{role}\n{text}\n".encode())
                if start is not None:
                    learned = unescape(formatted[start:end])
                    chars += len(learned)
                    loss.update(learned.encode())
                length += len(formatted)
            if key:
                yield conv, n, turns.hexdigest(), chars, loss.hexdigest(), length

        yield from _batches(digests(), out)

    return (
        rendered.repartition("conv_id")
        .sortWithinPartitions("conv_id", "message", "part")
        .select("conv_id", "formatted", "loss_start", "loss_end")
        .mapInArrow(run, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    )
