"""Row-level repair of uploaded sale lines and stock lists.

``clean_lines`` is the shared starting point of almost every sales metric:
trimmed text, a strictly parsed sale date, no returns or undated rows, and one
line per (shop, receipt, product) - the first upload wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import round_half_even, strict_date, trim_space, trim_strings
from shoplens.sources.tables import SALE_LINE_COLUMNS, STOCK_COLUMNS

CLEAN_LINE_COLUMNS = [
    "line_id", "shop_id", "transaction_id", "customer_id", "sale_date",
    "transaction_time", "product_id", "sku", "product_name", "category",
    "quantity", "unit_price", "discount", "line_total", "currency",
    "store_type", "payment_method", "store_id", "uploaded_at",
]

# Sales channel implied by the settlement currency when the upload has none.
CURRENCY_CHANNEL = {"BRL": "E-Commerce", "GBP": "Brick-and-Mortar"}


def clean_lines(lines: DataFrame) -> DataFrame:
    """Clean sale lines: trim, parse, drop returns and undated rows, keep first upload.

    The quantity filter sits on an untouched column, so Catalyst pushes it into
    the Parquet scan. Lines are clustered by (shop, receipt) once; the
    first-upload window and every later per-receipt aggregate reuse that
    partitioning.
    """
    trimmed = trim_strings(lines.select(*SALE_LINE_COLUMNS))
    dated = (
        trimmed.filter(F.col("quantity") > 0)
        .withColumn("sale_date", strict_date("transaction_date"))
        .filter(F.col("sale_date").isNotNull())
    )
    first_upload = Window.partitionBy("shop_id", "transaction_id", "product_id").orderBy(
        "uploaded_at", "line_id"
    )
    return (
        dated.repartition("shop_id", "transaction_id")
        .withColumn("_upload_rank", F.row_number().over(first_upload))
        .filter(F.col("_upload_rank") == 1)
        .select(*CLEAN_LINE_COLUMNS)
    )


def with_channel(clean: DataFrame) -> DataFrame:
    """Add ``channel``: the stored channel, else the one implied by the currency."""
    currency = trim_space("currency")
    implied = F.lit(None).cast("string")
    for code, channel in CURRENCY_CHANNEL.items():
        implied = F.when(currency == code, F.lit(channel)).otherwise(implied)
    return clean.withColumn("channel", F.coalesce(F.col("store_type"), implied))


def current_stock(stock: DataFrame) -> DataFrame:
    """Latest upload per product_id; replaying or reordering uploads changes nothing."""
    latest = Window.partitionBy("product_id").orderBy(F.col("updated_at").desc())
    return (
        stock.select(*STOCK_COLUMNS)
        .withColumn("_rank", F.row_number().over(latest))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def repair_stock(current: DataFrame) -> DataFrame:
    """Trim text, clip negative stock to 0, reprice items sold at or below cost."""
    trimmed = trim_strings(current.select(*STOCK_COLUMNS))
    inverted = F.col("retail_price") <= F.col("cost_price")
    return trimmed.withColumns(
        {
            "current_stock": F.when(F.col("current_stock") < 0, F.lit(0)).otherwise(
                F.col("current_stock")
            ),
            "retail_price": F.when(
                inverted, round_half_even(F.col("cost_price") * F.lit(1.5), 2)
            ).otherwise(F.col("retail_price")),
        }
    ).select(*STOCK_COLUMNS)


def lines_in_usd(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Price and total of every stored line (returns included) converted to USD."""
    distinct_lines = lines.select(
        "line_id", "shop_id", "currency", "unit_price", "quantity", "line_total"
    ).dropDuplicates(["line_id"])
    # The rate table is tiny; Spark broadcasts it by its measured size.
    lookup = rates.select("currency", "usd_rate")
    unit_usd = round_half_even(F.col("unit_price") * F.col("usd_rate"), 2)
    joined = distinct_lines.join(lookup, "currency", "left").withColumn("unit_price_usd", unit_usd)
    total_usd = F.when(
        F.col("unit_price").isNotNull(),
        round_half_even(F.col("unit_price_usd") * F.col("quantity"), 2),
    ).otherwise(round_half_even(F.col("line_total") * F.col("usd_rate"), 2))
    return joined.select(
        "line_id", "shop_id", "currency", "usd_rate", "unit_price_usd",
        total_usd.alias("line_total_usd"),
    )


def tenant_lines(lines: DataFrame, shop_id: int) -> DataFrame:
    """Row security: only the given tenant's rows, repeated rows kept."""
    return lines.filter(F.col("shop_id") == F.lit(shop_id)).select(
        "line_id", "shop_id", "transaction_id", "customer_id", "transaction_date",
        "product_id", "quantity", "unit_price", "line_total", "uploaded_at",
    )


def filtered_sales(
    clean: DataFrame, shop_id: int, channel: str, date_from: str, date_to: str
) -> DataFrame:
    """The dashboard's working set: one shop, a channel (or 'All'), a closed date range."""
    cond = (F.col("shop_id") == F.lit(shop_id)) & F.col("sale_date").between(
        F.lit(date_from).cast("date"), F.lit(date_to).cast("date")
    )
    if channel != "All":
        cond = cond & (F.col("channel") == F.lit(channel))
    return with_channel(clean).filter(cond).select(
        "line_id", "shop_id", "transaction_id", "customer_id", "sale_date",
        "product_id", "product_name", "category", "quantity", "unit_price",
        "line_total", "channel",
    )
