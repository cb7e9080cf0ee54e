"""Mapping of the marketplace and point-of-sale feeds into one USD transaction form.

Each feed has one settlement currency; its rate is read from the currency
table as a scalar subquery, so a rate change needs no code change and the
feed rows are never joined. Each output value is
computed from its own source row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import round_half_even, strict_stamp_parts
from shoplens.functions.ranking import exact_quantile

UNIFIED_COLUMNS = [
    "shop_id", "store_type", "transaction_id", "customer_id", "product_id", "source_price",
    "source_currency", "item_price_usd", "quantity", "line_total_usd", "transaction_date",
    "transaction_time", "category", "country",
]

MARKET_CURRENCY = "BRL"
RETAIL_CURRENCY = "GBP"


def usd_rate_of(rates: DataFrame, currency: str):
    """The rate of one currency as a scalar subquery: computed once, and an error if
    the rate table ever holds the currency twice; null when it is missing."""
    return rates.filter(F.col("currency") == F.lit(currency)).select("usd_rate").scalar()


def _priced(rows: DataFrame, rates: DataFrame, currency: str) -> DataFrame:
    item = round_half_even(F.col("source_price") * usd_rate_of(rates, currency), 2)
    return rows.withColumn("item_price_usd", item).withColumn(
        "line_total_usd", round_half_even(F.col("item_price_usd") * F.col("quantity"), 2)
    ).select(*UNIFIED_COLUMNS)


def map_marketplace(feed: DataFrame, rates: DataFrame) -> DataFrame:
    """Every marketplace row in the unified form (the item sequence number is read as quantity)."""
    day, clock = strict_stamp_parts(F.col("order_purchase_timestamp"))
    rows = feed.select(
        "shop_id", F.lit("E-Commerce").alias("store_type"), F.col("order_id").alias("transaction_id"),
        "customer_id", F.col("product_id").cast("string").alias("product_id"),
        F.col("price").alias("source_price"), F.lit(MARKET_CURRENCY).alias("source_currency"),
        F.col("order_item_id").cast("int").alias("quantity"), day.alias("transaction_date"),
        clock.alias("transaction_time"), F.col("product_category_name").alias("category"),
        F.lit("Brazil").alias("country"),
    )
    return _priced(rows, rates, MARKET_CURRENCY)


def map_retail(feed: DataFrame, rates: DataFrame) -> DataFrame:
    """Point-of-sale rows with a positive quantity in the unified form (returns dropped)."""
    day, clock = strict_stamp_parts(F.col("invoice_date"))
    rows = feed.filter(F.col("quantity") > 0).select(
        "shop_id", F.lit("Brick-and-Mortar").alias("store_type"), F.col("invoice").alias("transaction_id"),
        "customer_id", F.col("stock_code").alias("product_id"), F.col("price").alias("source_price"),
        F.lit(RETAIL_CURRENCY).alias("source_currency"), F.col("quantity").cast("int").alias("quantity"),
        day.alias("transaction_date"), clock.alias("transaction_time"),
        F.col("description").alias("category"), "country",
    )
    return _priced(rows, rates, RETAIL_CURRENCY)


def unify_feeds(market: DataFrame, retail: DataFrame, rates: DataFrame) -> DataFrame:
    """Union both feeds, drop undated rows, impute prices by category median, drop repeats."""
    mapped = map_marketplace(market, rates).withColumn("_feed", F.lit(0)).unionByName(
        map_retail(retail, rates).withColumn("_feed", F.lit(1))
    )
    dated = mapped.filter(F.col("transaction_date").isNotNull())
    medians = exact_quantile(dated, ["category"], "item_price_usd", 0.5, "_median").select("category", "_median")
    filled = dated.join(medians, "category", "left").withColumn(
        "item_price_usd", F.coalesce(F.col("item_price_usd"), F.col("_median"))
    )
    first = Window.partitionBy("shop_id", "transaction_id", "product_id").orderBy(
        "_feed", "quantity", F.col("source_price").asc_nulls_last()
    )
    return (
        filled.withColumn("_rn", F.row_number().over(first))
        .filter(F.col("_rn") == 1)
        .select(*UNIFIED_COLUMNS)
    )


def unify_report(market: DataFrame, retail: DataFrame, rates: DataFrame, unified: DataFrame) -> DataFrame:
    """Rows mapped per feed and rows dropped per rule, one row per (step, count).

    One aggregate per feed counts everything; repeats are the dated rows that the
    unified table no longer holds.
    """
    undated = F.col("transaction_date").isNull()

    def steps(rows: DataFrame, **counts) -> DataFrame:
        row = rows.agg(*[n.cast("long").alias(step) for step, n in counts.items()])
        return row.select(F.explode(F.array(*[F.struct(F.lit(s).alias("step"), F.col(s).alias("n")) for s in counts])).alias("s")).select("s.*")

    out = steps(unified, unified_rows=F.count(F.lit(1)), repeats_dropped=-F.count(F.lit(1)))
    out = out.unionByName(steps(retail.select("quantity"), retail_returns_dropped=F.count_if(~(F.col("quantity") > 0))))
    for name, mapped in (("market", map_marketplace(market, rates)), ("retail", map_retail(retail, rates))):
        out = out.unionByName(steps(
            mapped, **{f"{name}_rows_mapped": F.count(F.lit(1))}, undated_dropped=F.count_if(undated),
            prices_imputed=F.count_if(~undated & F.col("item_price_usd").isNull()), repeats_dropped=F.count_if(~undated),
        ))
    return out.groupBy("step").agg(F.sum("n").alias("n"))


# ---- all sales of a shop, from its uploads and both feeds ------------------------------------


def uploaded_sales(clean_with_channel: DataFrame, rates: DataFrame) -> DataFrame:
    """Clean sale lines in the combined form; ``amount_usd`` is null where the currency has no rate."""
    return clean_with_channel.join(rates.select("currency", "usd_rate"), "currency", "left").select(
        F.lit("upload").alias("source"), "shop_id", F.col("sale_date").alias("day"), "channel", "transaction_id",
        F.col("product_id").cast("string").alias("product_id"), "quantity", "currency", (F.coalesce("line_total", F.lit(0.0)) * F.col("usd_rate")).alias("amount_usd"),
    )


def feed_sales(unified: DataFrame) -> DataFrame:
    """Rows of ``unify_feeds`` in the combined form."""
    return unified.select(
        F.lit("feed").alias("source"), "shop_id", F.col("transaction_date").alias("day"), F.col("store_type").alias("channel"),
        "transaction_id", "product_id", "quantity", F.lit("USD").alias("currency"), F.coalesce("line_total_usd", F.lit(0.0)).alias("amount_usd"),
    )


def daily_channel_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, units and orders per shop, day and channel over combined sales."""
    keys = ["shop_id", "day", "channel"]
    orders = sales.groupBy(*keys, "source", "transaction_id").agg(F.sum("amount_usd").alias("amount"), F.sum("quantity").alias("units"))
    return orders.groupBy(*keys).agg(
        F.sum("amount").alias("revenue_usd"), F.sum("units").cast("long").alias("units"), F.count("transaction_id").alias("orders")
    )
