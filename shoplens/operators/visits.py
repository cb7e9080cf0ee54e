"""Visits per client from tracked events, and what share of them reaches a signup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GAP_SECONDS = 1800
SIGNUPS = ["client_signup", "business_client_signup"]


def visits(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """One row per visit of (client_ip, received_at, event); a pause of the gap or more ends a visit.

    Events of one client in the same stretch of the gap's length lie in one visit.
    They are summed up first, so a busy client brings few rows to its window.
    """
    gap, at, name = gap_seconds * 1_000_000, F.unix_micros("received_at"), F.lower(F.trim("event"))
    stretches = events.groupBy("client_ip", F.floor(at / gap).alias("_stretch")).agg(
        F.min(at).alias("_first"), F.max(at).alias("_last"), F.count(F.lit(1)).alias("events"),
        F.count_if(name == "page_view").alias("page_views"), F.max(F.coalesce(name.isin(SIGNUPS), F.lit(False))).alias("signup"),
    )
    order = Window.partitionBy("client_ip").orderBy("_stretch")
    begins = F.coalesce(F.col("_first") - F.lag("_last").over(order) >= gap, F.lit(True))
    numbered = stretches.withColumn("_begins", begins.cast("int")).withColumn("_visit", F.sum("_begins").over(order))
    summed = numbered.groupBy("client_ip", "_visit").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), *(F.sum(c).alias(c) for c in ("events", "page_views")), F.max("signup").alias("signup")
    )
    return summed.select(
        "client_ip", F.timestamp_micros("_first").alias("visit_start"), F.timestamp_micros("_last").alias("visit_end"),
        ((F.col("_last") - F.col("_first")) / 1_000_000).alias("length_seconds"), "events", "page_views", "signup",
    )


def daily_conversion(visits: DataFrame) -> DataFrame:
    """Per UTC day on which visits began: visits, those with a signup, and their share."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("visit_start") / 86_400_000_000).cast("int"))
    days = visits.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("visits"), F.count_if("signup").alias("with_signup"))
    return days.withColumn("share", F.col("with_signup") / F.col("visits"))
