"""Sales and stock reports, each a function of (spark, folder) over the stored tables.

``folder`` holds one Parquet dataset per table (``shop_lines.parquet``,
``stock_levels.parquet``, ...). Each function reads what it needs, builds one
lazy plan and returns it; nothing is collected. ``stock_upsert`` also writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import demand, product, repair
from shoplens.sources import tables
from shoplens.sources.storage import ensure_checkpoint_dir, fresh_folder, path_exists

# Dashboard defaults: the large tenant over the whole stored period.
DEFAULT_SHOP = 1
DEFAULT_FROM = "2023-01-01"
DEFAULT_TO = "2024-12-31"


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sale lines: the shared input of the sales reports."""
    return repair.clean_lines(tables.sale_lines(spark, folder))


def stock_upsert(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Merge the uploaded stock rows into the stored stock table; the latest upload of a product wins.

    ``store`` is the table's folder. Only rows newer than the stored ones are added,
    so a replay adds none. Returns the current table.
    """
    return merge_stock(current_stock(spark, folder), store or fresh_folder(spark, "stock_upsert"))


def merge_stock(new: DataFrame, target: str) -> DataFrame:
    """Add the rows that are newer than the stored ones of their product; returns the current table."""
    spark = new.sparkSession
    if path_exists(spark, target):
        stored = repair.current_stock(spark.read.parquet(target)).select("product_id", F.col("updated_at").alias("_stored_at"))
        new = new.join(stored, "product_id", "left").filter("_stored_at IS NULL OR updated_at > _stored_at").drop("_stored_at")
    new.select(*tables.STOCK_COLUMNS).write.mode("append").parquet(target)
    return repair.current_stock(spark.read.parquet(target))


def current_stock(spark: SparkSession, folder: str) -> DataFrame:
    return repair.current_stock(tables.stock_levels(spark, folder))


def repaired_stock(spark: SparkSession, folder: str) -> DataFrame:
    return repair.repair_stock(current_stock(spark, folder))


def channel_from_currency(spark: SparkSession, folder: str) -> DataFrame:
    return repair.with_channel(clean_lines(spark, folder)).select("line_id", "shop_id", "currency", "channel")


def currency_to_usd(spark: SparkSession, folder: str) -> DataFrame:
    return repair.lines_in_usd(tables.sale_lines(spark, folder), tables.currency_rates(spark, folder))


def tenant_filter(spark: SparkSession, folder: str, shop_id: int = DEFAULT_SHOP) -> DataFrame:
    return repair.tenant_lines(tables.sale_lines(spark, folder), shop_id)


def filtered_sales(
    spark: SparkSession, folder: str, shop_id: int = DEFAULT_SHOP, channel: str = "All",
    date_from: str = DEFAULT_FROM, date_to: str = DEFAULT_TO,
) -> DataFrame:
    return repair.filtered_sales(clean_lines(spark, folder), shop_id, channel, date_from, date_to)


def daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    return demand.daily_demand(clean_lines(spark, folder))


def shared_daily(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Daily demand, or the given columns of it, saved once to the shared folder.

    Reports that read the daily rows in several branches (calendar, statistics,
    sales) read this copy, so the sale lines are scanned and shuffled once.
    """
    ensure_checkpoint_dir(spark)
    return daily_demand(spark, folder).select(*columns or "*").checkpoint(eager=True)


def padded_demand(spark: SparkSession, folder: str) -> DataFrame:
    daily = shared_daily(spark, folder, "shop_id", "product_id", "sale_date", "units")
    return demand.padded_demand(daily, current_stock(spark, folder))


def demand_mad(spark: SparkSession, folder: str) -> DataFrame:
    return demand.demand_mad(shared_daily(spark, folder), repaired_stock(spark, folder))


def safety_stock(spark: SparkSession, folder: str, lead_time_days: int = 7, service_level_z: float = 1.65) -> DataFrame:
    return demand.safety_stock(demand_mad(spark, folder), lead_time_days, service_level_z)


def reorder_point(spark: SparkSession, folder: str, lead_time_days: int = 7, service_level_z: float = 1.65) -> DataFrame:
    mad = demand.demand_mad(shared_daily(spark, folder), repaired_stock(spark, folder), demand.STOCK_STATE)
    return demand.reorder_point(mad, lead_time_days, service_level_z)


def stock_cover_days(spark: SparkSession, folder: str) -> DataFrame:
    """How many days each stock item lasts at its average demand, most urgent first."""
    daily = shared_daily(spark, folder)
    mad = demand.demand_mad(daily, repaired_stock(spark, folder), demand.STOCK_STATE)
    return demand.cover_days(demand.reorder_point(mad), daily)


def demand_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return demand.demand_extremes(demand_mad(spark, folder))


def reorder_summary(spark: SparkSession, folder: str) -> DataFrame:
    return demand.reorder_summary(reorder_point(spark, folder))


def product_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return product.product_metrics(shared_daily(spark, folder), repaired_stock(spark, folder))


def product_metrics_filtered(
    spark: SparkSession, folder: str, shop_id: int = DEFAULT_SHOP, channel: str = "All",
    date_from: str = DEFAULT_FROM, date_to: str = DEFAULT_TO,
) -> DataFrame:
    working = filtered_sales(spark, folder, shop_id, channel, date_from, date_to)
    stock = repaired_stock(spark, folder).filter(f"shop_id = {int(shop_id)}")
    return product.product_metrics_filtered(working, stock)


def product_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return product.product_leaders(product_metrics(spark, folder))


def margin_bands(spark: SparkSession, folder: str) -> DataFrame:
    return product.margin_bands(product_metrics(spark, folder))


def dead_stock(spark: SparkSession, folder: str) -> DataFrame:
    return product.dead_stock(product_metrics(spark, folder))


def margin_summary(spark: SparkSession, folder: str) -> DataFrame:
    return product.margin_summary(product_metrics(spark, folder))


def price_what_if(spark: SparkSession, folder: str) -> DataFrame:
    return product.price_what_if(repaired_stock(spark, folder))


def top_products(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return product.top_products(clean_lines(spark, folder), n)


def shop_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return product.shop_kpis(clean_lines(spark, folder))


def revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return product.revenue_by_channel(repair.with_channel(clean_lines(spark, folder)))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return product.revenue_by_category(clean_lines(spark, folder))


def sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    return product.sales_profile(repair.with_channel(clean_lines(spark, folder)))
