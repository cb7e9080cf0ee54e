"""The request limiter as a stream over call logs that arrive out of order.

A call waits in its client's state until the watermark has passed it; then nothing
earlier can come any more, and the calls are placed in the order of their times. What
stays of a client is its open window and the number of calls in it, until that window
too has passed. A call from before the watermark would change answers already given,
so it goes to a side table instead.

State lives in RocksDB, which the job sets for its own session.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from shoplens.functions.shipping import ensure_library_on_workers
from shoplens.streaming.events import event_stream, run_stream
from shoplens.streaming.limiter import DEFAULT_LENGTH_SECONDS, DEFAULT_LIMIT, NO_WINDOW, follow_windows

AUDIT_SCHEMA = "event_id long, client_ip string, received_at timestamp, window_start timestamp, allowed boolean"
LATE_SCHEMA = "event_id long, client_ip string, received_at timestamp"
_DECIDED = "event_id long, client_ip string, at long, window long, allowed boolean, late boolean"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Calls may arrive so much later than others; longer waits mean later answers.
DEFAULT_DELAY = "1 hour"
#: The time of the row that ends a log, in the year 2112.
END_OF_LOG = 1 << 52


def place_calls(at: np.ndarray, window: int, count: int, limit: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window, place in it (from 1) and answer of each call; ``at`` ascends and follows ``count`` calls of ``window``."""
    first = int(np.searchsorted(at, window + length))
    opening = follow_windows(at, first, length)
    windows = np.concatenate([np.full(first, window), np.repeat(at[opening], np.diff(opening, append=len(at)))]).astype(np.int64)
    begins = np.concatenate([np.full(first, -count), np.repeat(opening, np.diff(opening, append=len(at)))]).astype(np.int64)
    places = np.arange(len(at)) - begins + 1
    return windows, places, places <= limit


class ClientWindows(StatefulProcessor):
    """One client's waiting calls and open window."""

    def __init__(self, limit: int, length: int):
        self.limit, self.length = limit, length

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", "calls binary")  # pairs of time and id, as many in a row as came at once
        self.window = handle.getValueState("window", "start long, calls long")

    def _answer(self, client: str, calls: np.ndarray, **columns) -> pd.DataFrame:
        return pd.DataFrame({"event_id": calls[:, 1], "client_ip": client, "at": calls[:, 0], "window": 0, "allowed": False, "late": False} | columns)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        passed, added = timerValues.getCurrentWatermarkInMs() * 1000, False
        for part in rows:
            calls = part[["at", "event_id"]].to_numpy(np.int64)
            late = calls[:, 0] < passed
            if late.any():
                yield self._answer(key[0], calls[late], late=True)
            if not late.all():
                self.waiting.appendValue((calls[~late].tobytes(),))
                added = True
        if added and not any(True for _ in self.handle.listTimers()):
            self._wake(int(calls[~late][:, 0].min()) if not late.all() else passed)

    def _wake(self, at: int) -> None:
        self.handle.registerTimer(at // 1000 + 1)  # timers count milliseconds

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        parts = [np.frombuffer(row[0], np.int64).reshape(-1, 2) for row in self.waiting.get()] if self.waiting.exists() else []
        calls = np.unique(np.concatenate([*parts, np.empty((0, 2), np.int64)]), axis=0)  # in order of time and id; copies once
        ready, rest = calls[calls[:, 0] < passed], calls[calls[:, 0] >= passed]
        start, count = self.window.get() if self.window.exists() else (NO_WINDOW, 0)
        if len(ready):
            windows, places, allowed = place_calls(ready[:, 0], start, count, self.limit, self.length)
            start, count = int(windows[-1]), int(places[-1])
            self.window.update((start, count))
            yield self._answer(key[0], ready, window=windows, allowed=allowed)
        self.waiting.clear()
        if len(rest):
            self.waiting.put([(rest.tobytes(),)])
            self._wake(int(rest[0, 0]))
        elif start + self.length > passed:
            self._wake(start + self.length)
        else:
            self.window.clear()  # the next call opens a window in any case

    def close(self) -> None:
        pass


def replay_limiter_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, limit: int = DEFAULT_LIMIT,
    length_seconds: int = DEFAULT_LENGTH_SECONDS, delay: str = DEFAULT_DELAY, complete: bool = False,
) -> None:
    """Answer the calls of ``source`` under ``out/audit``, and list those that came too late under ``out/late``.

    Ends when all available files are read; calls that the watermark hasn't passed
    wait for the next run. With ``complete`` the log has ended and they are answered too.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKS_DB)
    ensure_library_on_workers(session)
    columns = ["event_id", "client_ip", "received_at"]
    marks = f"{out}/_end"  # a row here, later than all calls, lets the watermark pass them
    last = session.read.parquet(source).select(*columns).limit(0)
    last.write.mode("append").parquet(marks)

    def answer() -> None:
        calls = event_stream(session, source).select(*columns).unionByName(event_stream(session, marks)).withWatermark("received_at", delay)
        # As plain numbers the calls are not subject to the watermark, so that late ones reach the side table.
        calls = calls.select("event_id", "client_ip", F.unix_micros("received_at").alias("at")).filter(F.col("at") < END_OF_LOG)
        decided = calls.groupBy("client_ip").transformWithStateInPandas(
            ClientWindows(limit, length_seconds * 1_000_000), outputStructType=_DECIDED, outputMode="append", timeMode="eventTime"
        )
        run_stream(decided, checkpoint, write)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        received = F.timestamp_micros("at").alias("received_at")
        batch.filter("NOT late").select("event_id", "client_ip", received, F.timestamp_micros("window").alias("window_start"), "allowed").write.mode(
            "overwrite"
        ).parquet(f"{out}/audit/batch_id={batch_id}")
        batch.filter("late").select("event_id", "client_ip", received).write.mode("overwrite").parquet(f"{out}/late/batch_id={batch_id}")
        batch.unpersist()

    answer()
    if complete:
        end = session.createDataFrame([(0, None)], "event_id long, client_ip string")
        end.withColumn("received_at", F.timestamp_micros(F.lit(END_OF_LOG))).write.mode("append").parquet(marks)
        answer()
