"""Product metrics, margins, shop headline figures and revenue breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import round_half_even, safe_div
from shoplens.functions.ranking import exact_rank
from shoplens.operators.demand import shop_calendar


def product_sales(daily: DataFrame) -> DataFrame:
    """Units, revenue and receipts per (shop, product) from the daily demand rows.

    Clean lines hold one line per (shop, receipt, product), so the line count
    is the number of distinct receipts - no distinct aggregate is needed.
    """
    return daily.groupBy("shop_id", "product_id").agg(
        F.sum("units").cast("long").alias("total_units_sold"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("lines").cast("long").alias("num_transactions"),
    )


def _sell_through(units: F.Column, stock: F.Column) -> F.Column:
    den = units + stock
    return F.when(den == 0, F.lit(0.0)).otherwise(round_half_even(safe_div(units, den) * 100, 1))


def product_metrics(daily: DataFrame, repaired: DataFrame) -> DataFrame:
    """Per stock item: sales, margin, profit per unit, daily rates and sell-through.

    ``daily`` are the rows of ``daily_demand``: the sales and the shop calendar
    both come from that one aggregate of the sale lines.
    """
    days = shop_calendar(daily).select("shop_id", "total_days")
    sales = product_sales(daily)
    base = (
        repaired.select(
            "shop_id", "product_id", "product_name", "category", "cost_price",
            "retail_price", "current_stock",
        )
        .join(sales, ["shop_id", "product_id"], "left")
        .join(days, "shop_id", "left")
    )
    units = F.coalesce("total_units_sold", F.lit(0)).cast("long")
    revenue = F.coalesce("total_revenue", F.lit(0.0))
    stock = F.coalesce("current_stock", F.lit(0))
    retail, cost = F.col("retail_price"), F.col("cost_price")
    margin = F.when(retail.isNotNull() & (retail != 0), round_half_even(safe_div(retail - cost, retail) * 100, 1))
    n_days = F.col("total_days")
    return base.select(
        "shop_id", "product_id", "product_name", "category", "cost_price", "retail_price",
        margin.alias("gross_margin_pct"),
        F.when(retail.isNotNull(), round_half_even(retail - cost, 2)).alias("gross_profit_per_unit"),
        stock.cast("int").alias("current_stock"),
        units.alias("total_units_sold"),
        revenue.alias("total_revenue"),
        F.coalesce(round_half_even(safe_div(revenue, n_days), 2), F.lit(0.0)).alias("revenue_per_day"),
        F.coalesce(round_half_even(safe_div(units, n_days), 2), F.lit(0.0)).alias("units_per_day"),
        _sell_through(units, stock).alias("sell_through_pct"),
        F.coalesce("num_transactions", F.lit(0)).cast("long").alias("num_transactions"),
    )


def product_metrics_filtered(working_set: DataFrame, repaired_shop: DataFrame) -> DataFrame:
    """Dashboard product metrics over a filtered set: zero price and one-day safe.

    One aggregate per product carries its first and last day; the day span is that
    of the whole set, products without a stock row included.
    """
    sales = working_set.groupBy("shop_id", "product_id").agg(
        F.sum("quantity").cast("long").alias("units"), F.sum("line_total").alias("revenue"),
        F.min("sale_date").alias("_first"), F.max("sale_date").alias("_last"),
    )
    span = sales.groupBy("shop_id").agg((F.datediff(F.max("_last"), F.min("_first")) + 1).alias("_span"))
    base = (
        repaired_shop.join(sales.drop("_first", "_last"), ["shop_id", "product_id"], "left").join(span, "shop_id", "left")
        .withColumn("days", F.coalesce("_span", F.lit(1)))
    )
    units = F.coalesce("units", F.lit(0)).cast("long")
    revenue = F.coalesce("revenue", F.lit(0.0))
    stock = F.coalesce("current_stock", F.lit(0))
    retail, cost = F.col("retail_price"), F.col("cost_price")
    divisor = F.when(retail == 0, F.lit(1.0)).otherwise(retail)
    return base.select(
        "shop_id", "product_id", "product_name", "category", "cost_price", "retail_price",
        F.when(retail.isNotNull(), round_half_even(safe_div(retail - cost, divisor) * 100, 1)).alias("gross_margin_pct"),
        stock.cast("int").alias("current_stock"),
        units.alias("total_units_sold"),
        revenue.alias("total_revenue"),
        round_half_even(safe_div(revenue, F.col("days")), 2).alias("revenue_per_day"),
        _sell_through(units, stock).alias("sell_through_pct"),
    )


def product_leaders(metrics: DataFrame) -> DataFrame:
    """Best item per shop by margin and by revenue; ties go to the smallest id."""
    margin_item = F.struct("product_id", "product_name", "gross_margin_pct")
    revenue_item = F.struct("product_id", "product_name", "total_revenue")
    with_margin = F.when(F.col("gross_margin_pct").isNotNull(), F.struct(F.col("gross_margin_pct"), -F.col("product_id")))
    agg = metrics.groupBy("shop_id").agg(
        F.max_by(margin_item, with_margin).alias("m"),
        F.max_by(revenue_item, F.struct(F.col("total_revenue"), -F.col("product_id"))).alias("r"),
    )
    return agg.select(
        "shop_id",
        F.col("m.product_id").alias("best_margin_id"),
        F.col("m.product_name").alias("best_margin_name"),
        F.col("m.gross_margin_pct").alias("best_margin_pct"),
        F.col("r.product_id").alias("best_revenue_id"),
        F.col("r.product_name").alias("best_revenue_name"),
        F.col("r.total_revenue").alias("best_revenue"),
    )


def margin_bands(metrics: DataFrame) -> DataFrame:
    """Rank items by gross margin within each shop and band them high/medium/low.

    The rank is exact and distributed (a large shop is split over tasks).
    """
    m = F.col("gross_margin_pct")
    rows = metrics.filter(m.isNotNull()).select("shop_id", "product_id", "product_name", "gross_margin_pct")
    ranked = exact_rank(rows, ["shop_id"], [F.col("gross_margin_pct").desc(), F.col("product_id")], "margin_rank")
    return ranked.select(
        "shop_id", "product_id", "product_name", "gross_margin_pct",
        F.col("margin_rank").cast("int").alias("margin_rank"),
        F.when(m >= 40, "high").when(m >= 20, "medium").otherwise("low").alias("band"),
    )


def dead_stock(metrics: DataFrame) -> DataFrame:
    """Items with sell-through under 10 % and the capital tied up in them."""
    rows = metrics.filter(F.col("sell_through_pct") < 10).withColumn(
        "capital_tied", round_half_even(F.col("current_stock") * F.col("cost_price"), 2)
    )
    totals = rows.groupBy("shop_id").agg(F.sum("capital_tied").alias("shop_capital"))
    return rows.join(totals, "shop_id").select(
        "shop_id", "product_id", "product_name", "current_stock", "cost_price",
        "sell_through_pct", "capital_tied", "shop_capital",
    )


def margin_summary(metrics: DataFrame) -> DataFrame:
    """Average margin per shop and the item with the best margin."""
    rows = metrics.filter(F.col("gross_margin_pct").isNotNull())
    best = F.max_by(
        F.struct("product_id", "product_name"), F.struct(F.col("gross_margin_pct"), -F.col("product_id"))
    )
    agg = rows.groupBy("shop_id").agg(
        F.avg("gross_margin_pct").alias("avg_margin_pct"),
        F.max("gross_margin_pct").alias("best_margin_pct"),
        best.alias("b"),
        F.count(F.lit(1)).alias("items"),
    )
    return agg.select(
        "shop_id", "avg_margin_pct", "best_margin_pct",
        F.col("b.product_id").alias("best_product_id"),
        F.col("b.product_name").alias("best_product_name"),
        "items",
    )


def price_what_if(repaired: DataFrame, low: float = 2.0, high: float = 10.0, step: float = 0.25) -> DataFrame:
    """Margin and price change for every stock item at each candidate price."""
    steps = int(round((high - low) / step))
    items = repaired.filter(F.col("retail_price").isNotNull() & (F.col("retail_price") > 0))
    with_price = items.select(
        "shop_id", "product_id", "cost_price", "retail_price",
        F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("_step"),
    ).withColumn("new_price", F.lit(low) + F.col("_step") * F.lit(step))
    p = F.col("new_price")
    return with_price.select(
        "shop_id", "product_id", "new_price", "cost_price", "retail_price",
        round_half_even(safe_div(p - F.col("cost_price"), p) * 100, 1).alias("new_margin_pct"),
        round_half_even(safe_div(p, F.col("retail_price")) * 100 - 100, 0).alias("price_change_pct"),
    )


def product_names(clean: DataFrame) -> DataFrame:
    """One display name per (shop, product): the smallest non-null name of its lines."""
    return clean.groupBy("shop_id", "product_id").agg(F.min("product_name").alias("product_name"))


def top_products(clean: DataFrame, n: int = 10) -> DataFrame:
    """The n best-selling products of each shop by revenue; ties by smallest id."""
    per_product = clean.groupBy("shop_id", "product_id").agg(
        F.sum("line_total").alias("revenue"), F.min("product_name").alias("product_name")
    )
    rank = Window.partitionBy("shop_id").orderBy(F.col("revenue").desc(), "product_id")
    return (
        per_product.withColumn("rank", F.row_number().over(rank))
        .filter(F.col("rank") <= n)
        .select("shop_id", "rank", "product_id", "product_name", "revenue")
    )


def receipt_totals(clean: DataFrame) -> DataFrame:
    """One row per receipt with its total; clean lines are already clustered by receipt."""
    return clean.groupBy("shop_id", "transaction_id").agg(F.sum("line_total").alias("receipt_total"))


def shop_kpis(clean: DataFrame) -> DataFrame:
    """Revenue, receipts and mean receipt value per shop (two-level aggregate)."""
    return receipt_totals(clean).groupBy("shop_id").agg(
        F.sum("receipt_total").alias("total_revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.avg("receipt_total").alias("avg_order_value"),
    )


def revenue_by_channel(clean_with_channel: DataFrame) -> DataFrame:
    """Revenue, lines and receipts per shop and channel (null channel is a group)."""
    per_receipt = clean_with_channel.groupBy("shop_id", "channel", "transaction_id").agg(
        F.sum("line_total").alias("rev"), F.count(F.lit(1)).alias("n")
    )
    return per_receipt.groupBy("shop_id", "channel").agg(
        F.sum("rev").alias("revenue"),
        F.sum("n").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
    )


def revenue_by_category(clean: DataFrame) -> DataFrame:
    """Revenue and units per shop and category."""
    return clean.groupBy("shop_id", "category").agg(
        F.sum("line_total").alias("revenue"), F.sum("quantity").cast("long").alias("units")
    )


def sales_profile(clean_with_channel: DataFrame) -> DataFrame:
    """Line and receipt counts, date span, revenue and channel list per shop."""
    per_receipt = clean_with_channel.groupBy("shop_id", "transaction_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("sale_date").alias("lo"),
        F.max("sale_date").alias("hi"),
        F.sum("line_total").alias("rev"),
        F.collect_set("channel").alias("ch"),
    )
    agg = per_receipt.groupBy("shop_id").agg(
        F.sum("n").cast("long").alias("line_count"),
        F.count(F.lit(1)).alias("order_count"),
        F.min("lo").alias("first_date"),
        F.max("hi").alias("last_date"),
        F.sum("rev").alias("total_revenue"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("ch")))).alias("channels"),
    )
    return agg.select(
        "shop_id", "line_count", "order_count", "first_date", "last_date",
        (F.datediff("last_date", "first_date") + 1).alias("day_count"),
        "total_revenue", "channels",
    )
