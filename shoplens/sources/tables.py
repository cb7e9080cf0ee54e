"""Reading the stored shop tables.

Every table is one Parquet dataset per name inside a folder. Reads select only
the columns an operator needs, so Catalyst prunes the scan, and filters on the
returned frames are pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALE_LINE_COLUMNS = [
    "line_id", "shop_id", "transaction_id", "customer_id", "transaction_date",
    "transaction_time", "product_id", "sku", "product_name", "category",
    "quantity", "unit_price", "discount", "line_total", "currency",
    "store_type", "payment_method", "store_id", "uploaded_at",
]

STOCK_COLUMNS = [
    "product_id", "shop_id", "sku", "product_name", "category", "supplier",
    "cost_price", "retail_price", "current_stock", "reorder_level",
    "last_sold_date", "active", "updated_at",
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_lines")


def stock_levels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stock_levels")


def shops(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shops")


def currency_rates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "currency_rates")


def optional_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read a table that may be absent (the customer list); None when missing."""
    try:
        return read_table(spark, folder, name)
    except Exception as err:  # Spark raises AnalysisException for a missing path
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


SALE_LINE_SCHEMA = (
    "line_id long, shop_id long, transaction_id string, customer_id string, transaction_date string, transaction_time string, "
    "product_id long, sku string, product_name string, category string, quantity int, unit_price double, discount double, "
    "line_total double, currency string, store_type string, payment_method string, store_id string, uploaded_at timestamp"
)
SALE_FILE_SCHEMA = "file_id long, shop_id long, file_name string, uploaded_at timestamp, content string"


def first_table(spark: SparkSession, folders: list[str], name: str, schema: str) -> DataFrame:
    """The table from the first folder that has it; an empty one of ``schema`` if none does."""
    for folder in folders:
        table = optional_table(spark, folder, name)
        if table is not None:
            return table
    return spark.createDataFrame([], schema)
