"""Tracked app events as streams: validation, counters, call windows, rate limiting.

Every stream reads the event files with ``readStream`` and writes through
``foreachBatch`` into one folder per micro-batch (``batch_id=N``), overwritten
when a batch is replayed after a failure; together with the checkpoint this
makes each output exactly-once across restarts.

A redelivered event is an exact copy, so it has the same receipt time. Ids are
stored by day, and a batch is compared with the stored ids of its own days only.
That finds copies at any distance, in files of any order, without state in memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.sources.storage import path_exists
from shoplens.streaming.limiter import DEFAULT_LENGTH_SECONDS, DEFAULT_LIMIT

NAME_REQUIRED = "Event name is required"
BAD_PAYLOAD = "Invalid JSON payload"
BUSINESS_SIGNUP = "business_client_signup"
CLIENT_SIGNUP = "client_signup"

EVENT_COLUMNS = ["event_id", "received_at", "sent_at", "client_ip", "user_id", "event", "properties"]
VALID_SCHEMA = (
    "event_id long, received_at timestamp, sent_at timestamp, client_ip string, user_id string, "
    "event string, properties string"
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def event_stream(spark: SparkSession, source: str) -> DataFrame:
    """The event files of ``source`` as a stream, with the schema of the stored files.

    ``source`` is a folder of Parquet files, or one Parquet file (then its folder
    is watched for that name only).
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if not _is_dir(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()


def is_json_object(text: Column) -> Column:
    """Exactly one JSON object, with white space around it at most.

    Spark's parser stops at the end of the first value. So the text is parsed
    inside an array and inside an object: what follows a value breaks one or
    the other, or adds a second element.
    """
    body = F.btrim(text, F.lit(" \t\r\n"))
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>", _STRICT_JSON)
    nested = F.from_json(F.concat(F.lit('{"x":'), body, F.lit("}")), "map<string,map<string,string>>", _STRICT_JSON)
    one = (F.size(listed) == 1) & F.get(listed, F.lit(0)).isNotNull() & (F.size(nested) == 1)
    return body.startswith("{") & body.endswith("}") & F.coalesce(one, F.lit(False))


def with_reason(events: DataFrame) -> DataFrame:
    """Add ``reason``: why an event is rejected, or null for a valid one."""
    name, props = F.col("event"), F.col("properties")
    reason = F.when(name.isNull() | (name == ""), NAME_REQUIRED).when(props.isNotNull() & ~is_json_object(props), BAD_PAYLOAD)
    return events.withColumn("reason", reason)


def valid_rows(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNull()).select(
        *[F.coalesce(F.col("properties"), F.lit("{}")).alias("properties") if c == "properties" else F.col(c)
          for c in EVENT_COLUMNS]
    )


def _unseen(batch: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """The batch's distinct events that no earlier batch stored, with the day of their receipt."""
    spark = batch.sparkSession
    new = batch.dropDuplicates(["event_id"]).withColumn("day", F.floor(F.unix_seconds("received_at") / 86_400).cast("int"))
    if not path_exists(spark, seen):
        return new
    days = [row.day for row in new.select("day").distinct().collect()]  # one number per day
    stored = spark.read.parquet(seen).filter(F.col("day").isin(days) & (F.col("batch_id") < batch_id))
    return new.join(stored.select("event_id", "day"), ["event_id", "day"], "left_anti")


def _run_distinct(spark: SparkSession, source: str, out: str, checkpoint: str, parts: dict[str, Callable[[DataFrame], DataFrame]]) -> None:
    """Write every part of each batch's new events; ends when all available files are read."""

    def write(batch: DataFrame, batch_id: int) -> None:
        new = _unseen(batch, f"{out}/seen", batch_id).persist()
        try:
            for name, make in parts.items():
                make(new).write.mode("overwrite").parquet(f"{out}/{name}/batch_id={batch_id}")
            new.select("event_id", "day").write.mode("overwrite").partitionBy("day").parquet(f"{out}/seen/batch_id={batch_id}")
        finally:
            new.unpersist()

    run_stream(event_stream(spark, source), checkpoint, write)


def run_stream(stream: DataFrame, checkpoint: str, write) -> None:
    """Hand ``write`` every micro-batch; ends when all available files are read."""
    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Union of all written batch folders; an empty typed frame when none was written."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(folder).drop("batch_id")


def ingest_events(spark: SparkSession, source: str, out: str, checkpoint: str) -> None:
    """Validate events, drop redelivered ids, write both sides."""
    _run_distinct(spark, source, out, checkpoint, {
        "valid": lambda new: valid_rows(with_reason(new)),
        "rejected": lambda new: with_reason(new).filter(F.col("reason").isNotNull()).select(*EVENT_COLUMNS, "reason"),
    })


def count_signups(spark: SparkSession, source: str, out: str, checkpoint: str) -> None:
    """Count business and client signups over valid, distinct events, batch by batch."""
    name = F.lower(F.trim(F.col("event")))
    _run_distinct(spark, source, out, checkpoint, {
        "counters": lambda new: valid_rows(with_reason(new)).agg(
            F.count_if(name == BUSINESS_SIGNUP).alias("business_clients"), F.count_if(name == CLIENT_SIGNUP).alias("clients")
        )
    })


def latest_counters(spark: SparkSession, folder: str) -> DataFrame:
    """The counters over all batches; zeros when none was written."""
    batches = read_batches(spark, f"{folder}/counters", "business_clients long, clients long")
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("business_clients", "clients")]
    return batches.agg(*sums).withColumn("total_clients", F.col("business_clients") + F.col("clients"))


def count_call_windows(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    length_seconds: int = DEFAULT_LENGTH_SECONDS, limit: int = DEFAULT_LIMIT,
) -> None:
    """Distinct calls per client address and fixed window.

    Batches leave partial counts. When the input ends, each window that new
    calls fell into is final and is written once. Calls that come in a later run,
    however late, give their window a new row in that run.
    """
    start = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / length_seconds) * length_seconds)
    _run_distinct(spark, source, out, checkpoint, {
        "calls": lambda new: new.groupBy("client_ip", start.alias("window_start")).agg(F.count(F.lit(1)).alias("calls"))
    })
    if not path_exists(spark, f"{out}/calls"):
        return
    counts, written = spark.read.parquet(f"{out}/calls"), f"{out}/windows"
    run = counts.agg(F.max("batch_id")).first()[0]
    before = spark.read.parquet(written).agg(F.max("run")).first()[0] if path_exists(spark, written) else -1
    if run is None or (before is not None and before >= run):
        return
    window = ["client_ip", "window_start"]
    totals = counts.groupBy(*window).agg(F.sum("calls").alias("calls"), F.max("batch_id").alias("_last")).filter(F.col("_last") > before)
    totals.select(
        *window, (F.col("window_start") + F.make_dt_interval(secs=F.lit(length_seconds))).alias("window_end"),
        "calls", (F.col("calls") > limit).alias("over_limit"),
    ).write.mode("overwrite").parquet(f"{written}/run={run}")


def final_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Each window as the last run that had calls for it left it."""
    latest = Window.partitionBy("client_ip", "window_start").orderBy(F.col("run").desc())
    return (
        spark.read.parquet(f"{folder}/windows").withColumn("_rn", F.row_number().over(latest)).filter("_rn = 1")
        .select("client_ip", "window_start", "window_end", "calls", "over_limit")
    )
