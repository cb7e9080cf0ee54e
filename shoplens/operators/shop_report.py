"""Headline figures of a shop from whatever sales it has: an uploaded file or stored lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_COLUMNS = ["shop_id", "transaction_id", "customer_id", "day", "product_id", "product_name", "revenue"]


def _sales(rows: DataFrame, day: str) -> DataFrame:
    """The common columns; an absent amount counts as 0."""
    return rows.withColumns({
        "day": F.col(day), "product_id": F.col("product_id").cast("string"), "revenue": F.coalesce("line_total", F.lit(0.0))
    }).select(*_COLUMNS)


def uploaded_sales(records: DataFrame) -> DataFrame:
    """Sales of uploaded files without returns; of a product repeated in a receipt the first record counts."""
    first = Window.partitionBy("shop_id", "transaction_id", "product_id").orderBy("row_number")
    sold = records.filter("quantity IS NULL OR quantity > 0").withColumn("_n", F.row_number().over(first)).filter("_n = 1")
    return _sales(sold, "transaction_date")


def stored_sales(clean: DataFrame) -> DataFrame:
    return _sales(clean, "sale_date")


def headline_figures(shops: DataFrame, uploaders: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per shop: lines, orders, customers, revenue, first and last day, and its best product."""
    figures = sales.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("transaction_id").alias("orders"), F.countDistinct("customer_id").alias("customers"),
        F.sum("revenue").alias("revenue"), F.min("day").alias("first_date"), F.max("day").alias("last_date"),
    )
    products = sales.filter("product_id IS NOT NULL").groupBy("shop_id", "product_id").agg(F.sum("revenue").alias("revenue"), F.min("product_name").alias("name"))
    best = products.groupBy("shop_id").agg(F.min(F.struct((-F.col("revenue")).alias("less"), "product_id", "name")).alias("_best"))
    source = uploaders.withColumn("source", F.lit("upload"))
    joined = shops.select("shop_id").join(source, "shop_id", "left").join(figures, "shop_id", "left").join(best, "shop_id", "left")
    return joined.select(
        "shop_id", F.coalesce("source", F.lit("stored")).alias("source"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("lines", "orders", "customers")),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"), "first_date", "last_date", F.col("_best.product_id").alias("top_product_id"),
        F.coalesce("_best.name", "_best.product_id").alias("top_product_name"),
    )
