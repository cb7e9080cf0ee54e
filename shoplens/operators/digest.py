"""Weekly store digest: revenue and change, orders, customers at risk, alerts, subject line.

Customers at risk on a week end E are those whose last purchase up to E is
30 or more days before E. Between two consecutive purchase days d < d' of a
customer that holds for every E in [d + 30, d' - 1] (open-ended after the
last purchase). Each such interval becomes +1 on its first week end and -1
after its last; a running sum over each shop's week ends gives the count, so
no customer x week grid is ever built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import round_half_even
from shoplens.operators import health, series

AT_RISK_DAYS = 30
SUBJECT_PREFIX = "Your store this week — $"


def _first_sunday_on_or_after(day):
    return F.next_day(F.date_sub(day, 1), "Sun")


def _last_sunday_on_or_before(day):
    return F.next_day(F.date_sub(day, 7), "Sun")


def weekly_totals(clean: DataFrame) -> DataFrame:
    week = F.date_trunc("week", F.col("sale_date")).cast("date")
    return clean.groupBy("shop_id", week.alias("week_start")).agg(
        F.sum("line_total").alias("total_revenue"), F.countDistinct("transaction_id").alias("total_orders"),
        # Line totals are in cents: the exact sum decides the whole-unit rounding of the subject.
        F.sum(F.col("line_total").cast("decimal(22,2)")).alias("_exact_revenue"),
    ).withColumn("week_end", F.date_add("week_start", 6))


def at_risk_by_week_end(clean: DataFrame, week_ends: DataFrame, days: int = AT_RISK_DAYS) -> DataFrame:
    """(shop_id, week_end, at_risk_customers) for the given week ends."""
    bought = clean.filter(F.col("customer_id").isNotNull()).select("shop_id", "customer_id", "sale_date").distinct()
    next_day = F.lead("sale_date").over(Window.partitionBy("shop_id", "customer_id").orderBy("sale_date"))
    gaps = bought.withColumn("_next", next_day).select(
        "shop_id",
        _first_sunday_on_or_after(F.date_add("sale_date", days)).alias("_from"),
        F.when(F.col("_next").isNotNull(), _last_sunday_on_or_before(F.date_sub("_next", 1))).alias("_to"),
    ).filter(F.col("_to").isNull() | (F.col("_from") <= F.col("_to")))
    starts = gaps.select("shop_id", F.col("_from").alias("week_end"), F.lit(1).alias("_delta"))
    ends = gaps.filter(F.col("_to").isNotNull()).select(
        "shop_id", F.date_add("_to", 7).alias("week_end"), F.lit(-1).alias("_delta")
    )
    marks = week_ends.select("shop_id", "week_end", F.lit(0).alias("_delta"))
    deltas = starts.unionByName(ends).unionByName(marks).groupBy("shop_id", "week_end").agg(
        F.sum("_delta").alias("_delta")
    )
    running = Window.partitionBy("shop_id").orderBy("week_end").rowsBetween(Window.unboundedPreceding, 0)
    counted = deltas.withColumn("at_risk_customers", F.sum("_delta").over(running).cast("long"))
    return counted.join(week_ends.select("shop_id", "week_end"), ["shop_id", "week_end"]).select(
        "shop_id", "week_end", "at_risk_customers"
    )


def subject_line(revenue, alerts):
    plural = F.when(alerts == 1, F.lit("")).otherwise(F.lit("s"))
    return F.concat(
        F.lit(SUBJECT_PREFIX), F.format_number(revenue, 0), F.lit(" revenue, "), alerts.cast("string"),
        F.lit(" alert"), plural,
    )


def weekly_digest(clean: DataFrame, shops: DataFrame, alert_counts: DataFrame) -> DataFrame:
    """One digest record per shop and calendar week (Monday to Sunday) with clean lines."""
    weeks = weekly_totals(clean)
    prior = weeks.select(
        "shop_id", F.date_add("week_start", 7).alias("week_start"), F.col("total_revenue").alias("_prior")
    )
    with_prior = weeks.join(prior, ["shop_id", "week_start"], "left").withColumn(
        "_prior", F.coalesce("_prior", F.lit(0.0))
    )
    change = F.when(
        F.col("_prior") != 0,
        round_half_even((F.col("total_revenue") - F.col("_prior")) / F.col("_prior") * 100, 1),
    )
    risk = at_risk_by_week_end(clean, weeks.select("shop_id", "week_end"))
    names = shops.select("shop_id", "store_name")
    joined = (
        with_prior.join(risk, ["shop_id", "week_end"], "left")
        .join(alert_counts, "shop_id", "left")
        .join(names, "shop_id", "left")
        .withColumn("alert_count", F.coalesce("alert_count", F.lit(0)).cast("long"))
    )
    return joined.select(
        "shop_id", "store_name", "week_start", "week_end", "total_revenue",
        change.alias("revenue_change_pct"), "total_orders",
        F.coalesce("at_risk_customers", F.lit(0)).cast("long").alias("at_risk_customers"),
        "alert_count", subject_line(F.col("_exact_revenue"), F.col("alert_count")).alias("subject"),
    )


def alert_counts(health: DataFrame, statuses=("CRISIS", "CRITICAL", "LOW")) -> DataFrame:
    return health.filter(F.col("health_status").isin(list(statuses))).groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("alert_count")
    )


def send_log(digests: DataFrame, shops: DataFrame) -> DataFrame:
    """One send record per digest: the rows appended to the digest log table."""
    return digests.join(shops.select("shop_id", "digest_email"), "shop_id", "left").select(
        "shop_id", "week_start", F.col("digest_email").alias("sent_to"), "subject",
        F.current_timestamp().alias("logged_at"),
    )


# ---- parts of the complete digest of one week, one row per shop each --------------------------


def week_totals(clean: DataFrame, week_end: dt.date) -> DataFrame:
    """Revenue and orders of the week up to ``week_end``, and the week before's revenue."""
    days_back = F.datediff(F.lit(week_end), "sale_date")
    this, before = days_back < 7, (days_back >= 7) & (days_back < 14)
    cents = F.col("line_total").cast("decimal(22,2)")
    return clean.filter(days_back < 14).groupBy("shop_id").agg(
        F.sum(F.when(this, F.col("line_total"))).alias("total_revenue"), F.sum(F.when(this, cents)).alias("_exact_revenue"),
        F.countDistinct(F.when(this, F.col("transaction_id"))).alias("total_orders"), F.sum(F.when(before, F.col("line_total"))).alias("_prior"),
    )


def wellness(scored: DataFrame) -> DataFrame:
    return health.wellness_index(scored).select(
        "shop_id", round_half_even("wellness_score", 0).cast("int").alias("wellness_score"), F.col("interpretation").alias("wellness_interpretation")
    )


def alert_lines(alerts: DataFrame) -> DataFrame:
    """The few lines of ``health.digest_alerts`` in their order."""
    lines = F.array_sort(F.collect_list(F.struct("priority", "line")))
    return alerts.groupBy("shop_id").agg(F.transform(lines, lambda x: x["line"]).alias("priority_alerts"))


def next_week_forecast(clean: DataFrame, week_end: dt.date) -> DataFrame:
    """Projected revenue of the seven days after ``week_end``; a shop's silent days up to it count as zero."""
    lines = clean.select("shop_id", "sale_date", "line_total")
    ended = lines.select("shop_id").distinct().withColumns({"sale_date": F.lit(week_end), "line_total": F.lit(0.0)})
    daily = series.daily_revenue(lines.unionByName(ended))
    ahead = series.ema_forecast(series.with_ema(daily, (14,)), 14, horizon=7)
    return ahead.groupBy("shop_id").agg(F.sum("ema_forecast").alias("forecast_next_7d"))


def keyword_tip(results: DataFrame) -> DataFrame:
    """Advice on the worst keyword of each shop's audited texts (rows of ``text_audit.keyword_results``)."""
    scored = F.col("error").isNull() & F.col("keyword").isNotNull() & ~F.col("blank") & ~F.col("empty_phrase")
    worst = results.groupBy("shop_id").agg(
        F.min(F.when(scored, F.struct("score", "normalized_phrase", "density_pct", "zone"))).alias("w")
    )
    advice = F.when(F.col("w.density_pct") < 1, "use it more often").when(F.col("w.density_pct") > 3.5, "use it less often").otherwise("keep it so")
    tip = F.format_string("'%s' makes up %.1f%% of your text (%s): %s.", "w.normalized_phrase", "w.density_pct", "w.zone", advice)
    return worst.select("shop_id", F.coalesce(F.when(F.col("w").isNotNull(), tip), F.lit("Add text and keywords to have your page checked.")).alias("seo_tip"))


def full_digest(shops: DataFrame, parts: list[DataFrame], week_end: dt.date) -> DataFrame:
    """Join the parts to the shop list; a part that has nothing on a shop counts as none."""
    rows = shops.select("shop_id", F.col("digest_email").alias("recipient_email"), "store_name")
    for part in parts:
        rows = rows.join(part, "shop_id", "left")
    rows = rows.withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ("total_orders", "alert_count", "at_risk_customers")})
    revenue, prior = F.coalesce("total_revenue", F.lit(0.0)), F.coalesce("_prior", F.lit(0.0))
    return rows.select(
        "shop_id", "recipient_email", "store_name", F.lit(week_end - dt.timedelta(days=6)).alias("week_start"), F.lit(week_end).alias("week_end"),
        revenue.alias("total_revenue"), F.when(prior != 0, round_half_even((revenue - prior) / prior * 100, 1)).alias("revenue_change_pct"),
        "total_orders", "wellness_score", "wellness_interpretation", "alert_count",
        F.coalesce("priority_alerts", F.array().cast("array<string>")).alias("priority_alerts"), "at_risk_customers", "top_combo",
        "forecast_next_7d", "seo_tip", subject_line(F.coalesce("_exact_revenue", F.lit(0).cast("decimal(22,2)")), F.col("alert_count")).alias("subject"),
    )
