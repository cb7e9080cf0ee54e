"""Ingest of uploaded data: sale-line uploads, shop profiles, JSON request rows, CSV files.

Checks are column expressions on the typed rows; rejected rows go to a side
table with their reason instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.columns import round_half_even, strict_date, trim_space, trim_strings
from shoplens.sources.storage import ensure_checkpoint_dir
from shoplens.sources.tables import SALE_LINE_COLUMNS, STOCK_COLUMNS

# Stored amounts are numeric(10, 2): at most 8 digits before the decimal point.
AMOUNT_LIMIT = 10.0**8

ALLOWED_STORE_TYPES = ["Retail", "Food", "Service", "E-Commerce"]
DEFAULT_DIGEST_DAY = 1
DEFAULT_DIGEST_TIME = "08:00"

MAX_UPLOAD_BYTES = 10 * 1024 * 1024

STORED_LINE_COLUMNS = [
    "line_id", "shop_id", "transaction_id", "customer_id", "sale_date", "transaction_time", "product_id",
    "sku", "product_name", "category", "quantity", "unit_price", "discount", "line_total", "currency",
    "store_type", "payment_method", "store_id", "uploaded_at",
]


def _reject_reason(lines: DataFrame) -> DataFrame:
    raw = trim_space("transaction_date")
    cents = round_half_even(F.col("line_total"), 2)
    reason = (
        F.when(F.col("transaction_date").isNull() | (raw == ""), "missing date")
        .when(strict_date(raw).isNull(), "bad date")
        .when(F.abs(cents) >= AMOUNT_LIMIT, "amount out of range")
    )
    return lines.withColumn("_reason", reason)


def ingest_rejects(lines: DataFrame) -> DataFrame:
    """Distinct uploaded lines that break the stored schema, with the first failing reason."""
    checked = _reject_reason(lines.select(*SALE_LINE_COLUMNS).dropDuplicates(["line_id"]))
    return checked.filter(F.col("_reason").isNotNull()).select(
        "line_id", "shop_id", F.col("transaction_date").alias("raw_date"), F.col("_reason").alias("reason")
    )


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Lines that fit the stored schema: trimmed, dated, amounts in cents, one row per line_id."""
    checked = _reject_reason(lines.select(*SALE_LINE_COLUMNS).dropDuplicates(["line_id"]))
    ok = trim_strings(checked.filter(F.col("_reason").isNull()).drop("_reason"))
    return ok.withColumn("sale_date", strict_date("transaction_date")).withColumn(
        "line_total", round_half_even("line_total", 2)
    ).select(*STORED_LINE_COLUMNS)


def upload_report(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per shop: accepted rows, rejected rows and the number of stored columns."""
    acc = accepted.groupBy("shop_id").agg(F.count(F.lit(1)).alias("rows_accepted"))
    rej = rejected.groupBy("shop_id").agg(F.count(F.lit(1)).alias("rows_rejected"))
    return acc.join(rej, "shop_id", "full").select(
        "shop_id", F.coalesce("rows_accepted", F.lit(0)).alias("rows_accepted"),
        F.coalesce("rows_rejected", F.lit(0)).alias("rows_rejected"),
        F.lit(len(STORED_LINE_COLUMNS)).alias("columns"),
    )


def shop_profile_check(shops: DataFrame) -> DataFrame:
    """Validate store types against the allowed list; default the digest settings."""
    store_type = F.col("store_type")
    bad = store_type.isNotNull() & ~store_type.isin(ALLOWED_STORE_TYPES)
    return shops.select(
        "shop_id", "store_type",
        F.coalesce(F.col("digest_day"), F.lit(DEFAULT_DIGEST_DAY)).cast("int").alias("digest_day"),
        F.coalesce(F.col("digest_time"), F.lit(DEFAULT_DIGEST_TIME)).alias("digest_time"),
        (~bad).alias("valid"),
        F.when(bad, F.lit("store_type not allowed")).alias("reason"),
    )


def check_stock(stock: DataFrame) -> DataFrame:
    """Uploaded stock rows as the stored table takes them, and ``reason`` where it refuses one.

    Prices are rounded to cents; absent counts and reorder levels get their defaults.
    """
    prices = {c: round_half_even(c, 2) for c in ("cost_price", "retail_price")}
    fits = {c: price.isNull() | (F.abs(price) < AMOUNT_LIMIT) for c, price in prices.items()}  # NaN is above any limit
    reason = F.when(F.col("product_id").isNull(), "no product id")
    for name, ok in fits.items():
        reason = reason.when(~ok, f"{name} out of range")
    return stock.select(*STOCK_COLUMNS, reason.alias("reason")).withColumns(
        prices | {"current_stock": F.coalesce("current_stock", F.lit(0)), "reorder_level": F.coalesce("reorder_level", F.lit(int(DEFAULT_REORDER_LEVEL)))}
    )


# Stock rows as sent in JSON request bodies: {"rows": [{"Product_ID": ..., ...}]}. Rows are
# read as maps, since a map tells a field that is JSON null from one that is absent.
STOCK_REQUEST_SCHEMA = "shop_id long, rows array<map<string,string>>"
REQUIRED_STOCK_FIELDS = ["Product_ID", "Product_Name", "Current_Stock"]
DEFAULT_REORDER_LEVEL = 10.0


def read_stock_requests(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(rows, refused): stock rows of JSON requests read with a declared schema.

    A request is refused when a required field is absent from all of its rows;
    the rows of the other requests are returned with the reorder default applied.
    """
    requests = spark.read.schema(STOCK_REQUEST_SCHEMA).option("mode", "PERMISSIVE").json(path)

    def absent(field: str):
        return ~F.coalesce(F.exists("rows", lambda row: F.map_contains_key(row, field)), F.lit(False))

    missing = F.array_compact(F.array(*[F.when(absent(f), F.lit(f)) for f in REQUIRED_STOCK_FIELDS]))
    checked = requests.withColumn("_file", F.input_file_name()).withColumn("_missing", missing)
    refused = checked.filter(F.size("_missing") > 0).select(
        "shop_id", F.col("_file").alias("request"), F.array_join("_missing", ", ").alias("missing_fields")
    )
    row = checked.filter(F.size("_missing") == 0).select("shop_id", F.explode("rows").alias("row"))
    return row.select(
        "shop_id", F.col("row.Product_ID").try_cast("long").alias("product_id"), F.col("row.Product_Name").alias("product_name"),
        F.col("row.Current_Stock").try_cast("int").alias("current_stock"),
        F.coalesce(F.col("row.Reorder_Level").try_cast("double"), F.lit(DEFAULT_REORDER_LEVEL)).alias("reorder_level"),
    ), refused


def check_files(spark: SparkSession, folder: str, max_bytes: int = MAX_UPLOAD_BYTES) -> list[tuple[str, str, int, str | None]]:
    """(path, name, bytes, reason to refuse or None) of the files directly in ``folder``, empty ones included.

    Only file-system metadata is read (as Spark's own file index does); data
    sources skip zero-length files, so they cannot list them.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(hpath):
        path, name, size = status.getPath().toString(), status.getPath().getName(), int(status.getLen())
        if status.isFile() and not name.startswith((".", "_")):
            reason = (
                "Only CSV files are accepted" if not name.lower().endswith(".csv")
                else "File is empty" if size <= 0 else "File exceeds size limit" if size > max_bytes else None
            )
            found.append((path, name, size, reason))
    return found


def audit_upload_folder(spark: SparkSession, folder: str, max_bytes: int = MAX_UPLOAD_BYTES) -> DataFrame:
    """Per file of an upload folder: size, accepted or the reason, rows and columns of accepted CSVs.

    Only accepted files are opened.
    """
    checked = check_files(spark, folder, max_bytes)
    files = spark.createDataFrame(checked, "path string, file_name string, size_bytes long, reason string")
    accepted = [path for path, _, _, reason in checked if reason is None]
    counts = _count_records(spark, accepted) if accepted else spark.createDataFrame([], "path string, records long, columns int")
    ok = F.col("reason").isNull()
    return files.join(counts, "path", "left").select(
        "file_name", "size_bytes", ok.alias("accepted"), "reason",
        F.when(ok, F.coalesce("records", F.lit(0))).alias("row_count"), F.when(ok, F.col("columns")).alias("column_count"),
    )


def _count_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Data records and header fields of each CSV file."""
    path = F.col("_metadata.file_path").alias("path")
    lines = spark.read.text(paths).select("value", path, F.monotonically_increasing_id().alias("_n"))
    fields = F.size(F.split(F.regexp_replace("value", '"[^"]*"', ""), ","))  # commas in quotes separate nothing
    # The number is aggregated, not the header's text: for a text, Spark would sort all lines of a task by file.
    headers = lines.groupBy("path").agg(F.min_by(fields, "_n").alias("columns"))
    records = spark.read.option("header", True).option("multiLine", True).csv(paths).select(path)
    return headers.join(records.groupBy("path").agg(F.count(F.lit(1)).alias("records")), "path", "left")


# Declared types of an uploaded sale-line CSV (header line, columns by name).
SALE_LINE_CSV_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("shop_id", T.LongType()),
    T.StructField("transaction_id", T.StringType()), T.StructField("customer_id", T.StringType()),
    T.StructField("transaction_date", T.StringType()), T.StructField("transaction_time", T.StringType()),
    T.StructField("product_id", T.LongType()), T.StructField("sku", T.StringType()),
    T.StructField("product_name", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("quantity", T.IntegerType()), T.StructField("unit_price", T.DoubleType()),
    T.StructField("discount", T.DoubleType()), T.StructField("line_total", T.DoubleType()),
    T.StructField("currency", T.StringType()), T.StructField("store_type", T.StringType()),
    T.StructField("payment_method", T.StringType()), T.StructField("store_id", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
])
CORRUPT = "_corrupt_record"


def read_uploaded_lines(spark: SparkSession, folder: str, max_bytes: int = MAX_UPLOAD_BYTES) -> tuple[DataFrame, DataFrame]:
    """(rows, unreadable): the sale lines of the accepted CSV files in ``folder`` with declared types.

    Rows whose fields do not parse as their declared types are not dropped
    silently: they come back in ``unreadable`` with the file and the raw text.
    """
    ensure_checkpoint_dir(spark)
    schema = T.StructType(SALE_LINE_CSV_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType())])
    # The parse is saved once (Spark cannot query the corrupt-record column of raw
    # files on its own); rows and unreadable lines both read the saved parse.
    raw = (
        spark.read.schema(schema)
        .option("header", True).option("multiLine", True).option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .csv([path for path, _, _, reason in check_files(spark, folder, max_bytes) if reason is None])
        .withColumn("_file", F.col("_metadata.file_path"))
        .checkpoint(eager=True)
    )
    bad = F.col(CORRUPT).isNotNull()
    rows = raw.filter(~bad).select(*[f.name for f in SALE_LINE_CSV_SCHEMA.fields])
    unreadable = raw.filter(bad).select(
        F.col("_file").alias("file"), "line_id", F.col(CORRUPT).alias("raw_line")
    )
    return rows, unreadable


def quarantine_uploads(spark: SparkSession, folder: str, quarantine: str, max_bytes: int = MAX_UPLOAD_BYTES) -> DataFrame:
    """Audit an upload folder and write the refused files (path, size, reason) to ``quarantine``.

    The files themselves stay where they are: a refused file may be far larger
    than any accepted one. ``read_uploaded_lines`` skips the same files.
    Returns the audit of every file.
    """
    refused = [row for row in check_files(spark, folder, max_bytes) if row[3] is not None]
    spark.createDataFrame(refused, "path string, file_name string, size_bytes long, reason string").write.mode("overwrite").parquet(quarantine)
    return audit_upload_folder(spark, folder, max_bytes)


def quoted_csv(df: DataFrame) -> DataFrame:
    """Nested columns (arrays, maps, structs) turned into JSON text, ready for a quoted CSV."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def export_quoted_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header, every field quoted and inner quotes doubled."""
    (
        quoted_csv(df).write.mode("overwrite")
        .option("header", True).option("quoteAll", True).option("quote", '"').option("escape", '"')
        .csv(path)
    )
