"""Replay of the per-client request limiter over logged calls.

A window opens at a call and lasts a fixed time; the first call after it opens the
next. So where windows open depends on call times alone, not on which calls were
refused. All calls are dealt out by client and time into blocks of about equal
number, so a busy client fills many blocks and a block holds many quiet clients.

A block's windows depend on the window it begins in, which the blocks before it
decide. Each block therefore first gives a small table: for each possible window at
its begin, the window at its end. A block in which a client begins, or pauses for a
whole window, ends in the same window whatever came before. The other tables are
joined with the ones before them, over 1, 2, 4 ... blocks, until they too name one
window. Then each block places its own calls, and a call is refused if ``limit`` calls
came before it in its window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.shipping import ensure_library_on_workers
from shoplens.sources.storage import fresh_folder

DEFAULT_LIMIT = 60
DEFAULT_LENGTH_SECONDS = 60
NO_WINDOW = -(1 << 62)

_TABLE = "first_client string, last_client string, opens array<long>, ends array<long>, moves boolean"


def follow_windows(times: np.ndarray, first: int, length: int) -> np.ndarray:
    """Positions of the calls that open a window, if ``first`` opens one; ``times`` ascend."""
    after = np.searchsorted(times, times + length).tolist()
    opening = []
    while first < len(after):
        opening.append(first)
        first = after[first]
    return np.array(opening, np.int64)


class Block:
    """The calls of one block in the order of client, time and id, as one line of time.

    On that line a gap is never longer than a window, and so long where another client
    begins. No window reaches over such a gap, so the calls of all clients can be
    followed in one go.
    """

    def __init__(self, calls: pa.Table, length: int):
        self.calls = calls.sort_by([("client_ip", "ascending"), ("at", "ascending"), ("event_id", "ascending")]).combine_chunks()
        self.at, self.length = self.calls.column("at").to_numpy(), length
        clients = self.calls.column("client_ip").combine_chunks().dictionary_encode("encode").indices.to_numpy()
        changes = np.flatnonzero(np.diff(clients)) + 1
        self.first_calls = int(changes[0]) if len(changes) else len(clients)
        gaps = np.minimum(np.diff(self.at), length)
        gaps[changes - 1] = length
        self.line = np.concatenate([[0], np.cumsum(gaps)])

    def first_opening(self, window: int) -> int:
        """Position of the first call that opens a window, after one that the first client had opened before."""
        return int(np.searchsorted(self.at[: self.first_calls], window + self.length))

    def client(self, position: int) -> str | None:
        return self.calls.column("client_ip")[position].as_py()


def _end_table(length: int):
    """A block's last window by the call that opens its first one: ``ends`` of the first of ``opens`` past the window before.

    ``moves`` says that there always is one, so that the window before cannot last.
    """

    def run(calls: pa.Table) -> pa.Table:
        block = Block(calls, length)
        after = np.searchsorted(block.line, block.line + length)
        last = np.where(after < len(after), after, np.arange(len(after)))
        while (last[last] != last).any():
            last = last[last]
        n = block.first_opening(int(block.at[0]))  # the window before was open at the first call, or ended before it
        moves = n < len(last)
        ends = last[: n + moves]
        keep = np.append(ends[1:] != ends[:-1], True)  # of calls with one end, the latest stands for all
        opens = np.where(np.arange(len(ends)) < block.first_calls, block.at[: len(ends)], 1 << 62)[keep]
        row = [calls.column("block")[0].as_py()], [block.client(0)], [block.client(-1)], [opens], [block.at[ends[keep]]], [moves]
        return pa.table([pa.array(x, t) for x, t in zip(row, _TYPES)], names=_NAMES)

    return run


_NAMES = ["block", "first_client", "last_client", "opens", "ends", "moves"]
_TYPES = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.bool_()]


def _join_tables(length: int):
    """One table for two neighbouring stretches of blocks, from both tables in a row."""

    def join(row: dict) -> dict:
        opens, ends = np.array(row["opens"], np.int64), np.array(row["ends"], np.int64)
        if row["before_last_client"] != row["first_client"]:
            return {"first_client": row["before_first_client"], "last_client": row["last_client"], "opens": [1 << 62], "ends": ends[:1], "moves": True}
        before_opens, before_ends = (np.array(row[f"before_{c}"], np.int64) for c in ("opens", "ends"))
        at = np.searchsorted(opens, before_ends + length)
        after = np.where(at < len(opens), ends[np.minimum(at, len(ends) - 1)], before_ends)
        if not row["before_moves"]:  # a window may last through the stretch before
            before_opens, after = np.concatenate([before_opens, opens]), np.concatenate([after, ends])
        keep = np.append(after[1:] != after[:-1], True)
        return {
            "first_client": row["before_first_client"], "last_client": row["last_client"], "opens": before_opens[keep], "ends": after[keep],
            "moves": row["before_moves"] or row["moves"],
        }

    def run(batches):
        for batch in batches:
            rows = [{"block": row["block"]} | join(row) for row in batch.to_pylist()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in zip(_NAMES, _TYPES)], names=_NAMES)

    return run


def _settled(tables: DataFrame) -> DataFrame:
    return tables.filter(F.col("moves") & (F.size("ends") == 1))


def _last_windows(tables: DataFrame, length: int, folder: str) -> DataFrame:
    """(block, client_ip, begun): the last window of every block."""
    spark, reach = tables.sparkSession, 1
    while tables.count() > _settled(tables).count():
        before = tables.select(
            (F.col("block") + reach).alias("block"), *(F.col(c).alias(f"before_{c}") for c in _NAMES if c != "block")
        )
        joined = tables.join(_settled(tables).select("block"), "block", "left_anti").join(before, "block")
        joined = joined.mapInArrow(_join_tables(length), f"block long, {_TABLE}")
        _settled(tables).unionByName(joined).write.parquet(f"{folder}/reach-{reach}")
        tables, reach = spark.read.parquet(f"{folder}/reach-{reach}"), 2 * reach
    return tables.select("block", F.col("last_client").alias("client_ip"), F.col("ends")[0].alias("begun"))


def _place(length: int):
    """The window of each call in a block."""

    def run(calls: pa.Table) -> pa.Table:
        block, begun = Block(calls, length), calls.column("begun")[0].as_py()
        same = begun is not None and calls.column("begun_by")[0].as_py() == block.client(0)
        window = np.full(len(block.at), begun if same else NO_WINDOW)
        opening = follow_windows(block.line, block.first_opening(begun) if same else 0, length)
        if len(opening):
            window[opening[0] :] = np.repeat(block.at[opening], np.diff(opening, append=len(window)))
        return block.calls.select(["event_id", "client_ip", "at"]).append_column("window", pa.array(window))

    return run


def rate_window_audit(events: DataFrame, limit: int = DEFAULT_LIMIT, length_seconds: int = DEFAULT_LENGTH_SECONDS, blocks: int | None = None) -> DataFrame:
    """Which calls a window anchored at a client's first call would have refused.

    ``blocks`` is the number of blocks; without it, Spark's shuffle settings decide.
    """
    spark = events.sparkSession
    ensure_library_on_workers(spark)
    length, folder = length_seconds * 1_000_000, fresh_folder(spark, "limiter-replay")
    at = F.unix_micros("received_at")  # the same in every time zone
    calls = events.select("event_id", "client_ip", at.alias("at")).dropDuplicates(["event_id"])
    order = ["client_ip", "at", "event_id"]
    dealt = calls.repartitionByRange(blocks, *order) if blocks else calls.repartitionByRange(*order)
    dealt.withColumn("part", F.spark_partition_id()).write.parquet(f"{folder}/calls")
    saved = spark.read.parquet(f"{folder}/calls")
    numbers = saved.select("part").distinct().withColumn("block", F.row_number().over(Window.orderBy("part")).cast("long"))  # a row per block
    calls = saved.join(F.broadcast(numbers), "part").drop("part")

    calls.groupBy("block").applyInArrow(_end_table(length), f"block long, {_TABLE}").write.parquet(f"{folder}/reach-0")
    tables = spark.read.parquet(f"{folder}/reach-0")
    # Nothing comes before the first block: its first call opens a window.
    only = {c: F.when(F.col("block") == 1, F.slice(c, 1, 1)).otherwise(F.col(c)) for c in ("opens", "ends")}
    tables = tables.withColumns(only | {"moves": (F.col("block") == 1) | F.col("moves")})
    begun = _last_windows(tables, length, folder).select((F.col("block") + 1).alias("block"), F.col("client_ip").alias("begun_by"), "begun")
    placed = calls.join(begun, "block", "left").groupBy("block").applyInArrow(_place(length), "event_id long, client_ip string, at long, window long")
    turn = Window.partitionBy("client_ip", "window").orderBy("at", "event_id")
    return placed.withColumn("_n", F.row_number().over(turn)).select(
        "event_id", "client_ip", F.timestamp_micros("at").alias("received_at"), F.timestamp_micros("window").alias("window_start"),
        (F.col("_n") <= limit).alias("allowed"),
    )
