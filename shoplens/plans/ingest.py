"""Upload and profile checks, as functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import repair, shop_report
from shoplens.plans import sales
from shoplens.sources import ingest, sale_csv, store, tables
from shoplens.sources.storage import ensure_checkpoint_dir, fresh_folder


def sale_upload_ingest(spark: SparkSession, folder: str, table: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Check uploaded lines, quarantine rejects, replace each uploading shop's stored lines.

    ``table`` is the folder of the stored sale lines (``store.stored_rows`` reads them).
    Every shop in the upload gets its accepted rows, even if there are none; the
    others keep theirs. Returns this upload's accepted rows.
    """
    out = out_dir or fresh_folder(spark, "sale_upload_ingest")
    lines = tables.sale_lines(spark, folder)
    ingest.ingest_rejects(lines).write.mode("overwrite").parquet(f"{out}/rejected")
    accepted = store.replace_shops(ingest.accepted_lines(lines), lines.select("shop_id"), table or f"{out}/stored_lines")
    ingest.upload_report(accepted, spark.read.parquet(f"{out}/rejected")).write.mode("overwrite").parquet(f"{out}/report")
    return accepted


def csv_upload_run(spark: SparkSession, folder: str, table: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Load the uploaded sale files: check each, unify column names, replace each shop's stored sales.

    Only a shop's last accepted file counts. A report of all files and the refused
    records with their reason are written beside the result.
    """
    return load_sale_files(tables.read_table(spark, folder, "sale_files"), table, out_dir or fresh_folder(spark, "csv_upload_run"))


def load_sale_files(files: DataFrame, table: str | None, out: str) -> DataFrame:
    spark = files.sparkSession
    ensure_checkpoint_dir(spark)
    parsed = sale_csv.parse_files(files).checkpoint()
    sale_csv.file_report(files, parsed).write.mode("overwrite").parquet(f"{out}/files")
    report = spark.read.parquet(f"{out}/files")
    records = sale_csv.check_records(parsed).join(report.filter("accepted").select("file_id"), "file_id", "left_semi")
    records.filter("reason IS NOT NULL").write.mode("overwrite").parquet(f"{out}/refused_records")
    latest = sale_csv.latest_files(report)
    sales = records.filter("reason IS NULL").join(latest, "file_id").select(
        "file_id", "row_number", "shop_id", "transaction_id", "transaction_date", "customer_id", "product_id", "product_name",
        "category", "quantity", "unit_price", "line_total",
    )
    return store.replace_shops(sales, latest, table or f"{out}/stored_sales")


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_rejects(tables.sale_lines(spark, folder))


def shop_profile_check(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """All profiles with their verdict; the invalid ones are also written to a side table."""
    out = out_dir or fresh_folder(spark, "shop_profile_check")
    checked = ingest.shop_profile_check(tables.shops(spark, folder))
    checked.filter("NOT valid").write.mode("overwrite").parquet(f"{out}/invalid_profiles")
    return checked


def quoted_csv_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Export the current stock table as fully quoted CSV; returns the written lines."""
    out = out_dir or fresh_folder(spark, "quoted_csv_export")
    ingest.export_quoted_csv(sales.current_stock(spark, folder), out)
    return spark.read.text(out)


def stock_upload_ingest(spark: SparkSession, folder: str, table: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Check uploaded stock rows, quarantine those that can't be stored, and update the stored stock table.

    ``table`` is that table's folder. Returns the current row of every stored product.
    """
    out = out_dir or fresh_folder(spark, "stock_upload_ingest")
    checked = ingest.check_stock(tables.stock_levels(spark, folder))
    checked.filter("reason IS NOT NULL").write.mode("overwrite").parquet(f"{out}/refused")
    accepted = repair.current_stock(checked.filter("reason IS NULL"))
    return sales.merge_stock(accepted, table or f"{out}/stored_stock")


def first_report_run(spark: SparkSession, folder: str, fallback: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Headline figures of every shop from its uploaded file, else from the lines stored before.

    A table that is absent is looked for in ``fallback``, and else counts as empty.
    """
    out = out_dir or fresh_folder(spark, "first_report_run")
    folders = [f for f in (folder, fallback) if f]
    files = tables.first_table(spark, folders, "sale_files", tables.SALE_FILE_SCHEMA)
    lines = tables.first_table(spark, folders, "shop_lines", tables.SALE_LINE_SCHEMA)
    uploaded = load_sale_files(files, None, out)
    named = spark.read.parquet(f"{out}/files").filter("accepted").select("shop_id").distinct()
    stored = repair.clean_lines(lines).join(named, "shop_id", "left_anti")
    found = shop_report.uploaded_sales(uploaded).unionByName(shop_report.stored_sales(stored))
    found.write.mode("overwrite").parquet(f"{out}/sales")
    return shop_report.headline_figures(tables.shops(spark, folder), named, spark.read.parquet(f"{out}/sales"))
