"""Daily revenue series per shop and the features built on them.

A series has one row per calendar day of the shop, so after the first
aggregate a shop holds days, not sale lines: windows ordered by day inside a
shop partition touch at most a few thousand rows each. Recursive smoothing
(EMA) is not a window frame; it is folded over blocks of days.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import round_half_even

EMA_SPANS = (7, 14, 30)
DAYS_PER_BLOCK = 32
LAGS = tuple(range(1, 15))
ROLLING = (7, 14)


def _by_day() -> Window:
    return Window.partitionBy("shop_id").orderBy("day")


def daily_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per shop and day from the first to the last sale day, 0 on silent days.

    One aggregate per (shop, day); each sale day then unfolds into itself and the
    silent days up to the next one.
    """
    sold = clean.groupBy("shop_id", F.col("sale_date").alias("day")).agg(F.sum("line_total").alias("revenue"))
    until = F.coalesce(F.date_sub(F.lead("day").over(_by_day()), 1), F.col("day"))
    days = sold.withColumn("_until", until).select("shop_id", "revenue", F.posexplode(F.sequence("day", "_until")).alias("_gap", "day"))
    return days.select("shop_id", "day", F.when(F.col("_gap") == 0, F.col("revenue")).otherwise(F.lit(0.0)).alias("revenue"))


def _alpha(span: int) -> float:
    return 2.0 / (span + 1)


def with_ema(daily: DataFrame, spans: tuple[int, ...] = EMA_SPANS) -> DataFrame:
    """Add ema_<span>: e(1) = first revenue, e(t) = a x revenue(t) + (1 - a) x e(t - 1).

    A block of days turns the average before it, e, into decay x e + sum. These pairs
    are combined over the blocks before a day's own, which then counts day by day.
    """
    def average(days: Column, span: int, before: Column) -> Column:
        return F.aggregate(days, before, lambda e, d: e * (1 - _alpha(span)) + d["revenue"] * _alpha(span))

    def carried(sums: Column, span: int) -> Column:
        return F.aggregate(sums, F.col("_first"), lambda e, b: e * F.pow(F.lit(1 - _alpha(span)), b["days"]) + b[f"sum_{span}"])

    block = F.floor(F.unix_date("day") / DAYS_PER_BLOCK)
    blocks = daily.groupBy("shop_id", block.alias("_block")).agg(F.sort_array(F.collect_list(F.struct("day", "revenue"))).alias("_days"))
    blocks = blocks.withColumn("_sums", F.struct(F.size("_days").alias("days"), *(average(F.col("_days"), s, F.lit(0.0)).alias(f"sum_{s}") for s in spans)))
    so_far = Window.partitionBy("shop_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, 0)
    blocks = blocks.select("shop_id", "_days", F.collect_list("_sums").over(so_far).alias("_sums"), F.first("_days").over(so_far)[0]["revenue"].alias("_first"))
    earlier = F.slice("_sums", 1, F.size("_sums") - 1)
    blocks = blocks.select("shop_id", "_days", *(carried(earlier, s).alias(f"_before_{s}") for s in spans))
    days = blocks.select("*", F.posexplode("_days").alias("_at", "_day"))
    return days.select("shop_id", "_day.day", "_day.revenue", *(average(F.slice("_days", 1, F.col("_at") + 1), s, F.col(f"_before_{s}")).alias(f"ema_{s}") for s in spans))


def ema_forecast(ema: DataFrame, span: int = 14, horizon: int = 14) -> DataFrame:
    """Carry the span EMA forward from the last day: c(i) = a x last + (1 - a) x c(i - 1).

    Closed form: c(i) = last + (1 - a)^i x (c(0) - last).
    """
    a = _alpha(span)
    last = ema.groupBy("shop_id").agg(F.max_by(F.struct("day", "revenue", F.col(f"ema_{span}").alias("e")), "day").alias("l"))
    steps = last.select("shop_id", "l", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("day_ahead"))
    value = F.col("l.revenue") + F.pow(F.lit(1 - a), F.col("day_ahead")) * (F.col("l.e") - F.col("l.revenue"))
    return steps.select(
        "shop_id", F.date_add("l.day", F.col("day_ahead")).alias("day"), F.col("day_ahead").cast("int").alias("day_ahead"),
        round_half_even(value, 2).alias("ema_forecast"), F.lit(round(a, 4)).alias("alpha"),
        F.lit(span).cast("int").alias("span"),
    )


def with_normalization(daily: DataFrame) -> DataFrame:
    """Z-score (sample deviation) and min-max scaled revenue, outliers beyond |z| > 2."""
    shop = Window.partitionBy("shop_id")
    rev = F.col("revenue")
    mean, sd = F.avg(rev).over(shop), F.stddev_samp(rev).over(shop)
    lo, hi = F.min(rev).over(shop), F.max(rev).over(shop)
    z = F.when((sd.isNotNull()) & (sd != 0), round_half_even((rev - mean) / sd, 4))
    mm = F.when(hi != lo, round_half_even((rev - lo) / (hi - lo), 4))
    return daily.withColumn("revenue_zscore", z).withColumn("revenue_minmax", mm).withColumn(
        "is_outlier", F.coalesce(F.abs(F.col("revenue_zscore")) > 2, F.lit(False))
    )


def _cyc(value: Column, period: int, fn) -> Column:
    return round_half_even(fn(F.lit(2 * math.pi) * value / F.lit(float(period))), 6)


def calendar_columns(day: Column) -> dict[str, Column]:
    dow, month, woy = F.weekday(day), F.month(day), F.weekofyear(day)
    return {
        "day_of_week": dow.cast("int"),
        "sin_dow": _cyc(dow, 7, F.sin), "cos_dow": _cyc(dow, 7, F.cos),
        "month": month.cast("int"),
        "sin_month": _cyc(month, 12, F.sin), "cos_month": _cyc(month, 12, F.cos),
        "week_of_year": woy.cast("int"),
        "sin_woy": _cyc(woy, 52, F.sin), "cos_woy": _cyc(woy, 52, F.cos),
        "is_weekend": (dow >= 5).cast("int"),
        "is_month_end": (day == F.last_day(day)).cast("int"),
        "is_month_start": (F.dayofmonth(day) == 1).cast("int"),
    }


def with_calendar(daily: DataFrame) -> DataFrame:
    return daily.withColumns(calendar_columns(F.col("day")))


def with_lags(daily: DataFrame, lags: tuple[int, ...] = LAGS) -> DataFrame:
    return daily.withColumns({f"lag_{i}": F.lag("revenue", i).over(_by_day()) for i in lags})


def with_rolling(daily: DataFrame, sizes: tuple[int, ...] = ROLLING) -> DataFrame:
    cols = {}
    for n in sizes:
        frame = _by_day().rowsBetween(-(n - 1), 0)
        cols[f"rolling_mean_{n}"] = F.avg("revenue").over(frame)
        cols[f"rolling_std_{n}"] = F.coalesce(F.stddev_samp("revenue").over(frame), F.lit(0.0))
    return daily.withColumns(cols)


def with_sma(daily: DataFrame, window: int = 7) -> DataFrame:
    """Trailing mean over the day and up to window - 1 earlier days."""
    return daily.withColumn("sma", F.avg("revenue").over(_by_day().rowsBetween(-(window - 1), 0)))


def with_differences(daily: DataFrame) -> DataFrame:
    rev = F.col("revenue")
    return daily.withColumns({
        "revenue_diff1": F.coalesce(rev - F.lag(rev, 1).over(_by_day()), F.lit(0.0)),
        "revenue_diff7": F.coalesce(rev - F.lag(rev, 7).over(_by_day()), F.lit(0.0)),
    })


CALENDAR_COLUMNS = [
    "day_of_week", "sin_dow", "cos_dow", "month", "sin_month", "cos_month", "week_of_year",
    "sin_woy", "cos_woy", "is_weekend", "is_month_end", "is_month_start",
]

FEATURE_COLUMNS = (
    ["shop_id", "day", "revenue"] + [f"ema_{s}" for s in EMA_SPANS]
    + ["revenue_zscore", "revenue_minmax", "is_outlier"]
    + CALENDAR_COLUMNS
    + [f"lag_{i}" for i in LAGS]
    + ["rolling_mean_7", "rolling_std_7", "rolling_mean_14", "rolling_std_14", "revenue_diff1", "revenue_diff7"]
)


def feature_matrix(daily: DataFrame) -> DataFrame:
    """All features side by side; rows with any null (first 14 days, constant series) dropped."""
    features = with_differences(with_rolling(with_lags(with_calendar(with_normalization(with_ema(daily))))))
    return features.select(*FEATURE_COLUMNS).dropna(how="any")


def lag_correlation(features: DataFrame, lags: tuple[int, ...] = LAGS) -> DataFrame:
    """Pearson r of revenue with each lag per shop, and the strongest lag by |r|."""
    def corr(i: int) -> Column:
        r = F.corr("revenue", f"lag_{i}")
        return F.when(F.isnan(r), F.lit(None).cast("double")).otherwise(r)

    per_shop = features.groupBy("shop_id").agg(
        F.array(*[F.struct(F.lit(i).alias("lag"), corr(i).alias("r")) for i in lags]).alias("_rs")
    )
    rows = per_shop.select("shop_id", F.inline("_rs"))
    best = rows.filter(F.col("r").isNotNull()).groupBy("shop_id").agg(
        F.max_by("lag", F.struct(F.abs("r"), -F.col("lag"))).alias("_best")
    )
    return rows.join(best, "shop_id", "left").select(
        "shop_id", F.col("lag").cast("int").alias("lag"), "r",
        F.coalesce(F.col("lag") == F.col("_best"), F.lit(False)).alias("is_strongest"),
    )


def weekday_profile(features: DataFrame) -> DataFrame:
    """Mean revenue and day count per weekday, with the weekday's point on the unit circle."""
    agg = features.groupBy("shop_id", "day_of_week").agg(
        F.avg("revenue").alias("mean_revenue"), F.count(F.lit(1)).alias("days")
    )
    dow = F.col("day_of_week")
    return agg.select(
        "shop_id", "day_of_week", "mean_revenue", "days", _cyc(dow, 7, F.sin).alias("sin_dow"),
        _cyc(dow, 7, F.cos).alias("cos_dow"),
    )


def series_tail(daily: DataFrame, n: int = 30) -> DataFrame:
    """The n latest days per shop; row_number <= n runs as a per-task group limit first."""
    latest = Window.partitionBy("shop_id").orderBy(F.col("day").desc())
    return (
        daily.withColumn("_rn", F.row_number().over(latest))
        .filter(F.col("_rn") <= n)
        .select("shop_id", "day", (F.col("_rn") - 1).cast("int").alias("days_back"), "revenue")
    )
