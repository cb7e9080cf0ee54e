"""Data-quality and feed-mapping reports and jobs, as functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import mapping, quality
from shoplens.operators.repair import with_channel
from shoplens.plans.sales import clean_lines
from shoplens.sources import tables
from shoplens.sources.storage import ensure_checkpoint_dir, fresh_folder


def _stock(spark: SparkSession, folder: str) -> DataFrame:
    return tables.stock_levels(spark, folder)


def clean_stock_run(spark: SparkSession, folder: str, as_of: str = quality.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Clean every shop's stock list, write it with the cleaning report (one JSON record per shop).

    The report carries the verdict per shop: clean rows equal the distinct
    (product, sku) pairs of the input. Returns the written clean list.
    """
    out = out_dir or fresh_folder(spark, "clean_stock_run")
    stock = _stock(spark, folder)
    # The ordered rules run once; the clean list and the report read the flagged rows.
    quality.flagged_rows(stock, as_of).write.mode("overwrite").parquet(f"{out}/flagged_rows")
    flagged = spark.read.parquet(f"{out}/flagged_rows")
    quality.clean_stock(stock, as_of, flagged).write.mode("overwrite").parquet(f"{out}/clean_stock")
    quality.clean_report(stock, as_of, flagged).write.mode("overwrite").json(f"{out}/clean_report")
    return spark.read.parquet(f"{out}/clean_stock")


def clean_report(spark: SparkSession, folder: str, as_of: str = quality.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """The cleaning report alone, written as one JSON record per shop."""
    out = out_dir or fresh_folder(spark, "clean_report")
    report = quality.clean_report(_stock(spark, folder), as_of)
    report.write.mode("overwrite").json(out)
    return spark.read.schema(report.schema).json(out)


def anomaly_audit(spark: SparkSession, folder: str, as_of: str = quality.DEFAULT_AS_OF) -> DataFrame:
    return quality.anomaly_audit(_stock(spark, folder), as_of)


def approx_stock_p99(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_stock_p99(_stock(spark, folder))


def _priced_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Saved once: the medians and the filled lines both read these columns."""
    ensure_checkpoint_dir(spark)
    return clean_lines(spark, folder).select("line_id", "shop_id", "category", "unit_price").checkpoint()


def impute_category_median(spark: SparkSession, folder: str) -> DataFrame:
    return quality.impute_category_median(_priced_lines(spark, folder))


def approx_category_median(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_category_median(_priced_lines(spark, folder))


def _feeds(spark: SparkSession, folder: str):
    return (
        tables.read_table(spark, folder, "market_feed"),
        tables.read_table(spark, folder, "retail_feed"),
        tables.currency_rates(spark, folder),
    )


def map_marketplace(spark: SparkSession, folder: str) -> DataFrame:
    market, _, rates = _feeds(spark, folder)
    return mapping.map_marketplace(market, rates)


def map_retail(spark: SparkSession, folder: str) -> DataFrame:
    _, retail, rates = _feeds(spark, folder)
    return mapping.map_retail(retail, rates)


def unify_feeds(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the unified transaction table and its step report; return the written table."""
    out = out_dir or fresh_folder(spark, "unify_feeds")
    market, retail, rates = _feeds(spark, folder)
    mapping.unify_feeds(market, retail, rates).write.mode("overwrite").parquet(f"{out}/unified")
    unified = spark.read.parquet(f"{out}/unified")
    mapping.unify_report(market, retail, rates, unified).write.mode("overwrite").parquet(f"{out}/report")
    return unified


def all_sales_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One table of all sales of every shop in USD, and daily revenue per channel from it.

    Uploaded lines whose currency has no rate can't be added up; they are listed
    beside the combined table.
    """
    out = out_dir or fresh_folder(spark, "all_sales_run")
    ensure_checkpoint_dir(spark)
    market, retail, rates = _feeds(spark, folder)
    uploads = mapping.uploaded_sales(with_channel(clean_lines(spark, folder)), rates).checkpoint()
    uploads.filter("amount_usd IS NULL").write.mode("overwrite").parquet(f"{out}/without_rate")
    feeds = mapping.feed_sales(mapping.unify_feeds(market, retail, rates))
    uploads.filter("amount_usd IS NOT NULL").unionByName(feeds).write.mode("overwrite").parquet(f"{out}/sales")
    return mapping.daily_channel_revenue(spark.read.parquet(f"{out}/sales"))
