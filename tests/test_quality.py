"""Stock cleaning rules in their order, the cleaning report, and the anomaly audit, on built rows."""

from __future__ import annotations

import datetime as dt

from shoplens.operators import demand, mapping, quality
from shoplens.sources.store import stored_rows

SCHEMA = (
    "product_id long, shop_id long, sku string, product_name string, category string, supplier string, "
    "cost_price double, retail_price double, current_stock int, reorder_level int, last_sold_date string, "
    "active string, updated_at timestamp"
)


def _stock(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
    rows = [
        (1, 7, "A", "Mug", "Kitchen", "s", 2.0, 5.0, -3, None, "2024-12-01", "YES", t1),
        (2, 7, "B", "", "Kitchen", "s", 2.0, None, 4, 5, "2025-06-01", "YES", t1),
        (3, 7, "C", None, "Kitchen", "s", 4.0, 3.0, 5, 5, "bad", "no", t1),
        (4, 7, "D", "Jar", "Kitchen", "s", 1.0, 9.0, 99999, 5, None, "YES", t1),
        (4, 7, "D", "Jar", "Kitchen", "s", 1.0, 9.0, 6, 5, None, "YES", t2),
        (5, 7, "E", "Cup", "Kitchen", "s", 1.0, 2.0, 8, 5, "2024-10-01", "YES", t1),
        (5, 7, "E", "Cup", "Kitchen", "s", 1.0, 2.0, 8, 5, "2024-10-01", "YES", t1),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_cleaning_rules_in_order(spark):
    clean = {r["product_id"]: r for r in quality.clean_stock(_stock(spark), "2025-01-01").collect()}
    assert len(clean) == 5
    assert clean[1]["current_stock"] == 0 and clean[1]["low_stock_flag"] == 1
    # C2 fills from the category median of the dirty prices (5, 3, 9, 9, 2, 2) -> 4.0, then C3 sees 4.0 > 2.0.
    assert clean[2]["retail_price"] == 4.0 and clean[2]["product_name"] == "UNKNOWN_2"
    assert clean[2]["last_sold_date"] == dt.date(2025, 1, 1) and clean[2]["days_since_sale"] == 0
    assert clean[3]["retail_price"] == 6.0 and clean[3]["last_sold_date"] is None
    assert clean[3]["days_since_sale"] == 999 and clean[3]["dead_stock_flag"] == 1
    assert clean[4]["current_stock"] == 6  # the later upload of the (product, sku) wins
    assert clean[5]["margin_pct"] == 50.0


def test_cleaning_report_counts(spark):
    report = quality.clean_report(_stock(spark), "2025-01-01").collect()[0]
    assert report["input_rows"] == 7 and report["clean_rows"] == 5 and report["distinct_products"] == 5
    assert report["c01_negative_stock"] == 1 and report["c02_null_price"] == 1
    assert report["c03_price_inversion"] == 1 and report["c04_future_dates"] == 1
    assert report["c06_duplicates"] == 2 and report["c07_blank_names"] == 2 and report["passed"]


def test_anomaly_audit_counts_copies_beyond_the_first(spark):
    hits = [(r["product_id"], r["anomaly"]) for r in quality.anomaly_audit(_stock(spark), "2025-01-01").collect()]
    assert hits.count((5, "double_row")) == 1
    assert (1, "negative_stock") in hits and (2, "null_price") in hits and (3, "price_inversion") in hits
    assert (2, "future_date") in hits and (3, "blank_name") in hits and (2, "blank_name") in hits
    # With seven rows the interpolated p99 lies near the 99999 row itself, so it is no outlier.
    assert (4, "stock_outlier") not in hits


def test_feed_rows_keep_their_own_values(spark):
    # Made-up point-of-sale rows: a cancellation between sales must not shift later prices.
    feed = spark.createDataFrame(
        [("1", 1, "X", "MUG", 2, "2024-01-02 10:00:00", 1.0, "c1", "UK"),
         ("C2", 1, "Y", "JAR", -1, "2024-01-02 11:00:00", 2.0, "c1", "UK"),
         ("3", 1, "Z", "CUP", 3, "02/01/2024 12:00", 3.0, None, "UK")],
        "invoice string, shop_id long, stock_code string, description string, quantity int, invoice_date string, "
        "price double, customer_id string, country string")
    rates = spark.createDataFrame([("GBP", 1.27), ("BRL", 0.2)], "currency string, usd_rate double")
    rows = {r["transaction_id"]: r for r in mapping.map_retail(feed, rates).collect()}
    assert set(rows) == {"1", "3"}
    assert rows["3"]["item_price_usd"] == 3.81 and rows["3"]["line_total_usd"] == 11.43
    assert rows["3"]["transaction_date"] is None and rows["1"]["transaction_time"] == "10:00"


def test_unify_report_counts_each_step(spark, tiny_dir, tmp_path):
    from shoplens.plans import quality as quality_plans

    out = str(tmp_path / "unify")
    unified = quality_plans.unify_feeds(spark, tiny_dir, out_dir=out)
    report = {r["step"]: r["n"] for r in spark.read.parquet(f"{out}/report").collect()}
    market = spark.read.parquet(f"{tiny_dir}/market_feed.parquet")
    retail = spark.read.parquet(f"{tiny_dir}/retail_feed.parquet")
    assert report["market_rows_mapped"] == market.count()
    assert report["retail_rows_mapped"] == retail.filter("quantity > 0").count()
    assert report["retail_returns_dropped"] == retail.filter("NOT (quantity > 0)").count()
    assert report["unified_rows"] == unified.count()
    assert report["repeats_dropped"] == report["market_rows_mapped"] + report["retail_rows_mapped"] - report["undated_dropped"] - report["unified_rows"]


def test_upload_job_is_idempotent_and_reports_per_shop(spark, tiny_dir, tmp_path):
    from shoplens.plans import ingest as ingest_plans

    table = str(tmp_path / "stored")
    first = ingest_plans.sale_upload_ingest(spark, tiny_dir, table=table, out_dir=str(tmp_path / "a"))
    n = first.count()
    assert dict(first.dtypes)["shop_id"] == "bigint"
    again = ingest_plans.sale_upload_ingest(spark, tiny_dir, table=table, out_dir=str(tmp_path / "b"))
    assert again.count() == n == stored_rows(spark, table).count()
    report = spark.read.parquet(str(tmp_path / "b" / "report"))
    assert report.agg({"rows_accepted": "sum"}).collect()[0][0] == n
    rejected = spark.read.parquet(str(tmp_path / "b" / "rejected")).count()
    distinct_lines = spark.read.parquet(f"{tiny_dir}/shop_lines.parquet").select("line_id").distinct().count()
    assert n + rejected == distinct_lines


def test_replenishment_stops_before_writing_when_columns_are_missing(spark, tiny_dir, tmp_path):
    import os

    import pytest

    from shoplens.plans import runs

    tables = tmp_path / "tables"
    lines = spark.read.parquet(f"{tiny_dir}/shop_lines.parquet").drop("uploaded_at", "quantity")
    lines.write.parquet(str(tables / "shop_lines.parquet"))
    spark.read.parquet(f"{tiny_dir}/stock_levels.parquet").write.parquet(str(tables / "stock_levels.parquet"))
    out = tmp_path / "out"
    with pytest.raises(ValueError, match="quantity, uploaded_at|uploaded_at"):
        runs.replenishment_run(spark, str(tables), out_dir=str(out))
    stock = tmp_path / "stock"
    spark.read.parquet(f"{tiny_dir}/shop_lines.parquet").write.parquet(str(stock / "shop_lines.parquet"))
    spark.read.parquet(f"{tiny_dir}/stock_levels.parquet").drop("category").write.parquet(str(stock / "stock_levels.parquet"))
    with pytest.raises(ValueError, match="stock_levels.*category"):
        runs.replenishment_run(spark, str(stock), out_dir=str(out))
    assert not os.path.exists(out)
    # Without the optional customer list the job runs.
    full = tmp_path / "full"
    for name in ["shop_lines", "stock_levels"]:
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").write.parquet(str(full / f"{name}.parquet"))
    assert runs.replenishment_run(spark, str(full), out_dir=str(tmp_path / "ok")).count() > 0


def test_dashboard_refresh_on_an_empty_set(spark, tiny_dir, tmp_path):
    from shoplens.plans import runs

    row = runs.dashboard_refresh(spark, tiny_dir, shop_id=1, channel="No Such Channel",
                                 out_dir=str(tmp_path / "dash")).collect()[0]
    assert (row["lines"], row["orders"], row["total_revenue"], row["avg_order_value"]) == (0, 0, 0.0, 0.0)
    assert row["first_date"] is None and row["last_date"] is None
    assert spark.read.parquet(str(tmp_path / "dash" / "product_metrics")).count() > 0


def test_health_job_outputs_agree(spark, tiny_dir, tmp_path):
    from pyspark.sql import functions as F

    from shoplens.plans import stock

    out = str(tmp_path / "health")
    scored = stock.health_run(spark, tiny_dir, out_dir=out)
    wellness = spark.read.parquet(f"{out}/wellness_index")
    alerts = spark.read.parquet(f"{out}/priority_alerts")
    n = {r["shop_id"]: r["n"] for r in wellness.collect()}
    assert n == {r["shop_id"]: r["count"] for r in scored.groupBy("shop_id").count().collect()}
    expected = scored.filter(F.col("health_status").isin("CRISIS", "CRITICAL", "LOW")).count()
    assert alerts.count() == expected


def test_cover_of_a_huge_stock_does_not_overflow(spark):
    day = dt.date(2022, 1, 1)
    rop = spark.createDataFrame([(1, 1, "x", 2_000_000, 1.0, 5.0, False)], "shop_id long, product_id long, product_name string, current_stock int, avg_daily_demand double, rop double, order_now boolean")
    daily = spark.createDataFrame([(1, 1, day, 4, 1.0), (1, 1, day + dt.timedelta(days=1999), 4, 1.0)], "shop_id long, product_id long, sale_date date, units long, revenue double")
    assert demand.cover_days(rop, daily).first()["cover_days"] == 2_000_000 * 2000 / 8
