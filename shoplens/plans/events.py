"""Event stream jobs and the limiter audit, as functions of (spark, folder).

The stream jobs read the stored ``app_events`` files as a stream, run until
all available files are processed, and return the final output tables.
Restarting a job with the same ``out_dir`` and checkpoint continues from the
checkpoint without reprocessing or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import visits
from shoplens.sources import tables
from shoplens.sources.storage import fresh_folder
from shoplens.streaming import events, limiter, live_limiter


def _source(folder: str) -> str:
    return tables.table_path(folder, "app_events")


def _dirs(spark: SparkSession, name: str, out_dir: str | None) -> tuple[str, str]:
    out = out_dir or fresh_folder(spark, name)
    return out, f"{out}/_checkpoint"


def event_ingest_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out, checkpoint = _dirs(spark, "event_ingest_stream", out_dir)
    events.ingest_events(spark, _source(folder), out, checkpoint)
    return events.read_batches(spark, f"{out}/valid", events.VALID_SCHEMA)


def event_counters_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out, checkpoint = _dirs(spark, "event_counters_stream", out_dir)
    events.count_signups(spark, _source(folder), out, checkpoint)
    return events.latest_counters(spark, out)


def calls_per_window(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out, checkpoint = _dirs(spark, "calls_per_window", out_dir)
    events.count_call_windows(spark, _source(folder), out, checkpoint)
    return events.final_windows(spark, out)


def rate_window_audit(spark: SparkSession, folder: str) -> DataFrame:
    return limiter.rate_window_audit(tables.read_table(spark, folder, "app_events"))


def rate_window_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out, checkpoint = _dirs(spark, "rate_window_stream", out_dir)
    live_limiter.replay_limiter_stream(spark, _source(folder), out, checkpoint, complete=True)
    return events.read_batches(spark, f"{out}/audit", live_limiter.AUDIT_SCHEMA)


def event_sessions(spark: SparkSession, folder: str, gap_seconds: int = visits.DEFAULT_GAP_SECONDS, out_dir: str | None = None) -> DataFrame:
    """Visits per client from the valid events; the share with a signup per day is written beside them."""
    out = out_dir or fresh_folder(spark, "event_sessions")
    valid = events.valid_rows(events.with_reason(tables.read_table(spark, folder, "app_events").dropDuplicates(["event_id"])))
    visits.visits(valid, gap_seconds).write.mode("overwrite").parquet(f"{out}/visits")
    found = spark.read.parquet(f"{out}/visits")
    visits.daily_conversion(found).write.mode("overwrite").parquet(f"{out}/days")
    return found
