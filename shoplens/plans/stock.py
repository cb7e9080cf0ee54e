"""Inventory health reports and the nightly health job, as functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import health, purchasing
from shoplens.plans import sales
from shoplens.sources.storage import fresh_folder

SEARCH_SHOP = 1
SEARCH_TEXT = "loaf"


def health_vector(spark: SparkSession, folder: str) -> DataFrame:
    return health.health_vector(sales.current_stock(spark, folder))


def wellness_index(spark: SparkSession, folder: str) -> DataFrame:
    return health.wellness_index(health_vector(spark, folder))


def health_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return health.health_status_counts(health_vector(spark, folder))


def priority_alerts(spark: SparkSession, folder: str, statuses=health.DEFAULT_ALERT_STATUSES) -> DataFrame:
    return health.priority_alerts(health_vector(spark, folder), tuple(statuses))


def health_search(
    spark: SparkSession, folder: str, shop_id: int = SEARCH_SHOP, q: str = SEARCH_TEXT, status: str = "All"
) -> DataFrame:
    return health.health_search(health_vector(spark, folder), shop_id, q, status)


def stock_vs_rop(spark: SparkSession, folder: str) -> DataFrame:
    return health.stock_vs_rop(sales.reorder_point(spark, folder))


def digest_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return health.digest_alerts(health_vector(spark, folder))


def health_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Score all current stock, then write health, wellness and alert tables.

    The health rows are written once; wellness and alerts are computed from
    the written table, so all three outputs agree on every score and status.
    Returns the written health rows.
    """
    out = out_dir or fresh_folder(spark, "health_run")
    health_vector(spark, folder).write.mode("overwrite").parquet(f"{out}/health_vector")
    scored = spark.read.parquet(f"{out}/health_vector")
    health.wellness_index(scored).write.mode("overwrite").parquet(f"{out}/wellness_index")
    health.priority_alerts(scored).write.mode("overwrite").parquet(f"{out}/priority_alerts")
    return scored


def purchase_orders_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """What every shop should buy from which supplier; one order per shop and supplier is written beside the items."""
    out = out_dir or fresh_folder(spark, "purchase_orders_run")
    lines = purchasing.purchase_lines(sales.reorder_point(spark, folder), sales.repaired_stock(spark, folder))
    lines.write.mode("overwrite").parquet(f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")
    purchasing.orders(lines).write.mode("overwrite").parquet(f"{out}/orders")
    return lines
