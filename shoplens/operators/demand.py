"""Demand variability, safety stock and reorder points.

Demand statistics run over every day of the shop's sales calendar, zero days
included, without materialising a product x day table: with N calendar days,
n sale days and daily sums d, the mean is S/N, the mean absolute deviation is
(sum|d - mean| + (N - n) * mean) / N and the squared deviations get
(N - n) * mean^2 for the silent days. Only sale days are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import round_half_even, safe_div
from shoplens.functions.ranking import exact_rank

# Service-level factors of the low and high bands next to the chosen one.
LOW_SERVICE_Z = 1.28
HIGH_SERVICE_Z = 2.05


def shop_calendar(daily_or_clean: DataFrame) -> DataFrame:
    """First and last clean sale day per shop and the number of calendar days.

    Takes the daily demand rows (or clean lines): both carry sale_date, and the
    daily rows are far fewer, so reports derive the calendar from them.
    """
    return (
        daily_or_clean.groupBy("shop_id")
        .agg(F.min("sale_date").alias("first_day"), F.max("sale_date").alias("last_day"))
        .withColumn("total_days", F.datediff("last_day", "first_day") + 1)
    )


def daily_demand(clean: DataFrame) -> DataFrame:
    """Units, revenue and line count per (shop, product, day) with sales."""
    return clean.groupBy("shop_id", "product_id", "sale_date").agg(
        F.sum("quantity").cast("long").alias("units"),
        F.sum("line_total").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )


def padded_demand(daily: DataFrame, stock_rows: DataFrame) -> DataFrame:
    """Daily units per stock item over its shop's whole calendar, 0 on silent days.

    ``daily`` are the rows of ``daily_demand``.
    """
    by_day = Window.partitionBy("shop_id", "product_id").orderBy("sale_date")
    sold = daily.select(
        "shop_id", "product_id", "sale_date", "units",
        F.lag("sale_date").over(by_day).alias("_last_sold"), F.lead("sale_date").over(by_day).alias("_next_sold"),
    )
    items = stock_rows.select("shop_id", "product_id").join(shop_calendar(daily), "shop_id")
    # A sale day unfolds into itself and the silent days up to the next one, the first also into those
    # before it. So only sale days are shuffled, and an item never sold unfolds into the whole calendar.
    start = F.when(F.col("_last_sold").isNull(), F.col("first_day")).otherwise(F.col("sale_date"))
    end = F.coalesce(F.date_sub("_next_sold", 1), "last_day")
    return items.join(sold, ["shop_id", "product_id"], "left").select(
        "shop_id", "product_id", "sale_date", "units", F.explode(F.sequence(start, end)).alias("day")
    ).select(
        "shop_id", "product_id", "day",
        F.coalesce(F.when(F.col("day") == F.col("sale_date"), F.col("units")), F.lit(0)).cast("long").alias("units"),
    )


def demand_mad(daily_units: DataFrame, repaired: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Mean, MAD, sample deviation, peak and CV of daily demand per stock item.

    ``carried`` names further stock columns to keep.

    ``daily_units`` are the rows of ``daily_demand``; the calendar comes from
    the same rows, so the sale lines are aggregated once.
    """
    calendar = shop_calendar(daily_units).select("shop_id", "total_days")
    per_product = Window.partitionBy("shop_id", "product_id")
    daily = (
        daily_units.select("shop_id", "product_id", "sale_date", F.col("units").cast("double").alias("d"))
        .join(calendar, "shop_id")
        .withColumn("mean_d", F.sum("d").over(per_product) / F.col("total_days"))
    )
    stats = daily.groupBy("shop_id", "product_id").agg(
        F.first("total_days").alias("n_days"),
        F.first("mean_d").alias("mean_d"),
        F.count(F.lit(1)).alias("sale_days"),
        F.max("d").alias("peak"),
        F.sum(F.abs(F.col("d") - F.col("mean_d"))).alias("abs_dev"),
        F.sum((F.col("d") - F.col("mean_d")) * (F.col("d") - F.col("mean_d"))).alias("sq_dev"),
    )
    items = repaired.select("shop_id", "product_id", "product_name", "category", *carried)
    joined = items.join(calendar, "shop_id", "left").join(
        stats.drop("n_days"), ["shop_id", "product_id"], "left"
    )
    n_total = F.coalesce("total_days", F.lit(0))
    n_sale = F.coalesce("sale_days", F.lit(0))
    mean = F.coalesce("mean_d", F.lit(0.0))
    silent = (n_total - n_sale).cast("double")
    mad_raw = F.coalesce(safe_div(F.coalesce("abs_dev", F.lit(0.0)) + silent * mean, n_total), F.lit(0.0))
    var = safe_div(F.coalesce("sq_dev", F.lit(0.0)) + silent * mean * mean, n_total - 1)
    std = F.when(n_total >= 2, F.sqrt(var))
    cv = F.when(mean == 0, F.lit(0.0)).otherwise(round_half_even(safe_div(mad_raw, mean), 3))
    return joined.select(
        "shop_id", "product_id", "product_name", "category",
        round_half_even(mean, 3).alias("avg_daily_demand"),
        round_half_even(mad_raw, 3).alias("mad"),
        round_half_even(std, 3).alias("std_demand"),
        F.coalesce("peak", F.lit(0.0)).cast("long").alias("max_daily_demand"),
        n_sale.cast("int").alias("days_with_sales"),
        n_total.cast("int").alias("total_days"),
        cv.alias("demand_cv"),
        *carried,
    )


def _safety_columns(lead_time_days: int, service_level_z: float) -> dict:
    root = F.sqrt(F.lit(float(lead_time_days)))

    def band(z: float):
        return round_half_even(F.lit(z) * F.col("mad") * root, 1)

    return {
        "lead_time_days": F.lit(lead_time_days).cast("int"),
        "service_level_z": F.lit(float(service_level_z)),
        "safety_stock": band(service_level_z),
        "safety_stock_low": band(LOW_SERVICE_Z),
        "safety_stock_high": band(HIGH_SERVICE_Z),
    }


def safety_stock(mad: DataFrame, lead_time_days: int = 7, service_level_z: float = 1.65) -> DataFrame:
    """Safety stock = Z x MAD x sqrt(lead time) for the chosen and the two side bands."""
    return mad.withColumns(_safety_columns(lead_time_days, service_level_z)).select(
        "shop_id", "product_id", "mad", "lead_time_days", "service_level_z", "safety_stock",
        "safety_stock_low", "safety_stock_high",
    )


#: Stock columns that ``reorder_point`` needs beside the demand measures.
STOCK_STATE = ("current_stock", "reorder_level")


def reorder_point(mad: DataFrame, lead_time_days: int = 7, service_level_z: float = 1.65) -> DataFrame:
    """Reorder points for three service levels, order-now flag and shortfall.

    ``mad`` are rows of ``demand_mad`` that carry STOCK_STATE, so nothing is joined.
    """
    base = mad.withColumns(_safety_columns(lead_time_days, service_level_z))
    lead = F.lit(float(lead_time_days))

    def rop(ss_col: str):
        return round_half_even(F.col("avg_daily_demand") * lead + F.col(ss_col), 1)

    with_rop = base.withColumns(
        {"rop": rop("safety_stock"), "rop_low": rop("safety_stock_low"), "rop_high": rop("safety_stock_high")}
    )
    stock_col = F.col("current_stock")
    return with_rop.select(
        "shop_id", "product_id", "product_name", "category", "avg_daily_demand", "mad",
        "std_demand", "demand_cv", "safety_stock", "safety_stock_low", "safety_stock_high",
        "rop", "rop_low", "rop_high", "lead_time_days", "service_level_z", "current_stock",
        "reorder_level",
        F.when(stock_col.isNotNull() & (stock_col <= F.col("rop")), 1).otherwise(0).alias("order_now"),
        F.when(
            stock_col.isNotNull(),
            round_half_even(F.greatest(F.col("rop") - stock_col, F.lit(0.0)), 1),
        ).alias("units_below_rop"),
    )


def cover_days(rop: DataFrame, daily: DataFrame) -> DataFrame:
    """Days that the stock of each reorder-point row lasts, ranked within the shop.

    ``daily`` are the rows of ``daily_demand``. The quotient of two whole numbers is
    rounded once, so equal fractions give equal doubles and tie as they should.
    """
    units = daily.groupBy("shop_id", "product_id").agg(F.sum("units").alias("_units"))
    days = shop_calendar(daily).select("shop_id", "total_days")
    cover = safe_div(F.col("current_stock").cast("long") * F.col("total_days"), "_units")
    rows = rop.join(units, ["shop_id", "product_id"], "left").join(days, "shop_id", "left").withColumn("cover_days", cover)
    ranked = exact_rank(rows, ["shop_id"], [F.col("cover_days").asc_nulls_last(), F.col("product_id")], "urgency_rank")
    return ranked.select(
        "shop_id", "product_id", "product_name", "current_stock", "avg_daily_demand", "cover_days", "rop", "order_now",
        F.col("urgency_rank").cast("int").alias("urgency_rank"),
    )


def demand_extremes(mad: DataFrame) -> DataFrame:
    """Most and least volatile item per shop by MAD; ties go to the smallest id."""
    item = F.struct("product_id", "product_name", "mad")
    agg = mad.groupBy("shop_id").agg(
        F.max_by(item, F.struct(F.col("mad"), -F.col("product_id"))).alias("hi"),
        F.min_by(item, F.struct("mad", "product_id")).alias("lo"),
    )
    return agg.select(
        "shop_id",
        F.col("hi.product_id").alias("most_volatile_id"),
        F.col("hi.product_name").alias("most_volatile_name"),
        F.col("hi.mad").alias("max_mad"),
        F.col("lo.product_id").alias("least_volatile_id"),
        F.col("lo.product_name").alias("least_volatile_name"),
        F.col("lo.mad").alias("min_mad"),
    )


def reorder_summary(rop: DataFrame) -> DataFrame:
    """How many items per shop must be ordered now, how many are safe."""
    return rop.groupBy("shop_id").agg(
        F.sum("order_now").cast("long").alias("order_now_count"),
        F.sum(1 - F.col("order_now")).cast("long").alias("safe_count"),
        F.count(F.lit(1)).alias("total_items"),
        F.coalesce(F.sum("units_below_rop"), F.lit(0.0)).alias("units_below_total"),
    )
