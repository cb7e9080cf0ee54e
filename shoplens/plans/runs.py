"""Composed jobs: weekly digest, dashboard refresh and the nightly replenishment batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import require_columns
from shoplens.operators import basket, demand, digest, health, peers, product, repair, rfm, series, text_audit
from shoplens.plans import quality, sales, stock
from shoplens.sources import ingest, tables
from shoplens.sources.storage import ensure_checkpoint_dir, fresh_folder, shared_folder

DEFAULT_SHOP = 1
DEFAULT_FROM = "2023-01-01"
DEFAULT_TO = "2024-12-31"

def _log_folder(spark: SparkSession, name: str) -> str:
    """A log that all runs append to."""
    return f"{shared_folder(spark)}/shoplens/{name}"


def weekly_digest(spark: SparkSession, folder: str, out_dir: str | None = None, log: str | None = None) -> DataFrame:
    """Build every shop's weekly digest records and append one send record each to the digest log.

    ``log`` is the folder of the log, which grows from run to run.
    """
    out = out_dir or fresh_folder(spark, "weekly_digest")
    ensure_checkpoint_dir(spark)
    # One row per customer and receipt is all that the digest needs of the sale lines.
    receipts = sales.clean_lines(spark, folder).groupBy("shop_id", "customer_id", "transaction_id", "sale_date").agg(
        F.sum("line_total").alias("line_total")
    ).checkpoint()
    shops = tables.shops(spark, folder)
    alerts = digest.alert_counts(health.health_vector(sales.current_stock(spark, folder)))
    digest.weekly_digest(receipts, shops, alerts).write.mode("overwrite").parquet(f"{out}/digests")
    digests = spark.read.parquet(f"{out}/digests")
    digest.send_log(digests, shops).write.mode("append").parquet(log or _log_folder(spark, "digest_log"))
    return digests


def full_digest_run(
    spark: SparkSession, folder: str, as_of: str = "2025-01-01", out_dir: str | None = None, log: str | None = None
) -> DataFrame:
    """Every shop's complete digest of the last full week before ``as_of``.

    Sales, wellness, alerts, customers at risk, the top product pair, next week's
    forecast and a tip from the keyword audits. Digests with a recipient are logged.
    """
    out = out_dir or fresh_folder(spark, "full_digest_run")
    ensure_checkpoint_dir(spark)
    last_day = dt.date.fromisoformat(as_of) - dt.timedelta(days=1)
    week_end = last_day - dt.timedelta(days=(last_day.weekday() + 1) % 7)
    columns = ["shop_id", "transaction_id", "customer_id", "product_id", "product_name", "sale_date", "line_total"]
    clean = sales.clean_lines(spark, folder).filter(F.col("sale_date") <= F.lit(week_end)).select(*columns).checkpoint()
    scored = health.health_vector(sales.current_stock(spark, folder)).checkpoint()
    audit = text_audit.audited(tables.read_table(spark, folder, "audit_requests"), tables.read_table(spark, folder, "stop_words"))
    parts = [
        digest.week_totals(clean, week_end),
        digest.wellness(scored),
        digest.alert_counts(scored),
        digest.alert_lines(health.digest_alerts(scored)),
        rfm.at_risk_customers(clean, week_end.isoformat()).groupBy("shop_id").agg(F.count(F.lit(1)).alias("at_risk_customers")),
        basket.basket_top(basket.basket_pairs(clean), clean, 1).select("shop_id", F.col("pair_label").alias("top_combo")),
        digest.next_week_forecast(clean, week_end),
        digest.keyword_tip(text_audit.keyword_results(audit)),
    ]
    shops = tables.shops(spark, folder)
    digest.full_digest(shops, parts, week_end).write.mode("overwrite").parquet(f"{out}/digests")
    digests = spark.read.parquet(f"{out}/digests")
    digest.send_log(digests, shops).filter("sent_to IS NOT NULL").write.mode("append").parquet(log or _log_folder(spark, "full_digest_log"))
    return digests


def dashboard_refresh(
    spark: SparkSession, folder: str, shop_id: int = DEFAULT_SHOP, channel: str = "All",
    date_from: str = DEFAULT_FROM, date_to: str = DEFAULT_TO, out_dir: str | None = None,
) -> DataFrame:
    """Filter the stored sales once, then recompute the dashboard's outputs on that working set.

    The working set is written once and every output reads it: headline
    figures (returned), product metrics, customer segments, product pairs and
    the daily series (written beside it). An empty set gives zeros and nulls.
    """
    out = out_dir or fresh_folder(spark, "dashboard_refresh")
    working = repair.filtered_sales(sales.clean_lines(spark, folder), shop_id, channel, date_from, date_to)
    working.write.mode("overwrite").parquet(f"{out}/working_set")
    ws = spark.read.parquet(f"{out}/working_set")
    stock = sales.repaired_stock(spark, folder).filter(F.col("shop_id") == F.lit(shop_id))
    product.product_metrics_filtered(ws, stock).write.mode("overwrite").parquet(f"{out}/product_metrics")
    rfm.rfm_recency_by_value(rfm.rfm_base(ws)).write.mode("overwrite").parquet(f"{out}/segments")
    basket.basket_pairs(ws).write.mode("overwrite").parquet(f"{out}/pairs")
    series.daily_revenue(ws).write.mode("overwrite").parquet(f"{out}/daily_revenue")
    totals = ws.groupBy("transaction_id").agg(F.sum("line_total").alias("_t"), F.count(F.lit(1)).alias("_n"),
                                               F.min("sale_date").alias("_lo"), F.max("sale_date").alias("_hi"))
    head = totals.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("_t"), F.lit(0.0)).alias("total_revenue"),
        F.min("_lo").alias("first_date"), F.max("_hi").alias("last_date"),
    )
    return head.select(
        F.lit(shop_id).cast("long").alias("shop_id"), "lines", "orders", "total_revenue",
        F.when(F.col("orders") > 0, F.col("total_revenue") / F.col("orders")).otherwise(F.lit(0.0)).alias("avg_order_value"),
        "first_date", "last_date",
    )


def replenishment_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Nightly batch: repair sales and stock, then write reorder points, product metrics,
    customer segments and product pairs. Returns the reorder-point rows as written.

    The columns of both tables are checked before anything runs; the customer list
    is optional, and its absence is not an error. With it, the scored customers on the
    list are written to a table of their own.
    """
    lines = tables.sale_lines(spark, folder)
    stock = tables.stock_levels(spark, folder)
    require_columns(lines, tables.SALE_LINE_COLUMNS, "shop_lines")
    require_columns(stock, tables.STOCK_COLUMNS, "stock_levels")
    customers = tables.optional_table(spark, folder, "shoppers")
    out = out_dir or fresh_folder(spark, "replenishment_run")
    clean = repair.clean_lines(lines)
    clean.write.mode("overwrite").parquet(f"{out}/clean_lines")
    clean = spark.read.parquet(f"{out}/clean_lines")
    repaired = repair.repair_stock(repair.current_stock(stock))
    daily = demand.daily_demand(clean).checkpoint(eager=True)
    demand.reorder_point(demand.demand_mad(daily, repaired, demand.STOCK_STATE)).write.mode("overwrite").parquet(
        f"{out}/inventory_metrics"
    )
    product.product_metrics(daily, repaired).write.mode("overwrite").parquet(f"{out}/product_metrics")
    base = rfm.rfm_base(clean)
    rfm.rfm_segments(rfm.rfm_scored(base)).write.mode("overwrite").parquet(f"{out}/customer_segments")
    if customers is not None:
        segments = spark.read.parquet(f"{out}/customer_segments")
        rfm.customer_contacts(segments, customers).write.mode("overwrite").parquet(f"{out}/customer_contacts")
    basket.basket_pairs(clean).write.mode("overwrite").parquet(f"{out}/product_pairs")
    return spark.read.parquet(f"{out}/inventory_metrics")


def peer_benchmark_run(spark: SparkSession, folder: str, min_peers: int = peers.MIN_PEERS, out_dir: str | None = None) -> DataFrame:
    """Every shop's revenue, order value, margin and stock wellness against other shops of its kind.

    Shops without a valid store type can't be compared; they are listed beside the result.
    """
    out = out_dir or fresh_folder(spark, "peer_benchmark_run")
    profiles = ingest.shop_profile_check(tables.shops(spark, folder))
    of_a_kind = F.col("valid") & F.col("store_type").isNotNull()
    profiles.filter(~of_a_kind).select("shop_id", "store_type").write.mode("overwrite").parquet(f"{out}/without_type")
    figures = peers.shop_figures(
        profiles.filter(of_a_kind), quality.all_sales_run(spark, folder), sales.margin_summary(spark, folder), stock.wellness_index(spark, folder)
    )
    figures.write.mode("overwrite").parquet(f"{out}/figures")
    return peers.compare_with_peers(spark.read.parquet(f"{out}/figures"), min_peers)
