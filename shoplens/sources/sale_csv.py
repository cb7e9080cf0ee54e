"""Sale files that shops upload as CSV, stored one file per row.

Files differ in column order, in which columns they have, and in whether amounts
are named with their currency. Each file is read with its own header; records
that don't fit are kept aside with the reason.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import strict_date
from shoplens.functions.shipping import ensure_library_on_workers

DATE = "Transaction_Date"
#: Column of the result, and the header names that it is read from, the first that is there.
FIELDS = {
    "transaction_id": ("Transaction_ID",), "transaction_date": (DATE,), "customer_id": ("Customer_ID",),
    "product_id": ("Product_ID",), "product_name": ("Product_Name",), "category": ("Category",),
    "quantity": ("Quantity",), "unit_price": ("Unit_Price_USD", "Unit_Price"), "line_total": ("Line_Total_USD", "Line_Total"),
}
NOT_CSV, EMPTY, NO_DATE = "Only CSV files are accepted", "File is empty", f"Column {DATE} is missing"
_WHOLE, _DECIMAL = r"^[+-]?[0-9]+$", r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def read_records(content: str) -> Iterator[tuple]:
    """(row_number, columns, fits, *fields) per record; number 0 is the header, which fits if it has a date column."""
    csv.field_size_limit(sys.maxsize)
    records = (r for r in csv.reader(io.StringIO(content.removeprefix("﻿"), newline="")) if r)
    header = next(records, [])
    yield 0, len(header), DATE in header, *[None] * len(FIELDS)
    at = [next((header.index(n) for n in names if n in header), None) for names in FIELDS.values()]
    for number, record in enumerate(records, 1):
        fits = len(record) == len(header)
        yield number, len(record), fits, *[record[i].strip() or None if fits and i is not None else None for i in at]


def parse_files(files: DataFrame) -> DataFrame:
    """Every record of the files with a CSV name: file_id, row_number, columns, fits, and the fields as text."""
    ensure_library_on_workers(files.sparkSession)
    names = ["file_id", "row_number", "columns", "fits", *FIELDS]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.bool_(), *[pa.string()] * len(FIELDS)]

    def run(batches):
        for batch in batches:
            for file_id, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = [(file_id, *record) for record in read_records(content.as_py() or "")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    source = files.filter(F.lower("file_name").endswith(".csv")).select("file_id", "content")
    return source.mapInArrow(run, "file_id long, row_number long, columns int, fits boolean, " + ", ".join(f"{c} string" for c in FIELDS))


def file_report(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per file: accepted or the reason, records and columns."""
    found = parsed.groupBy("file_id").agg(
        F.max(F.when(F.col("row_number") == 0, F.col("columns"))).alias("columns"),
        F.max(F.when(F.col("row_number") == 0, F.col("fits"))).alias("_dated"),
        F.count(F.when(F.col("row_number") > 0, 1)).alias("rows"),
    )
    joined = files.select("file_id", "shop_id", "file_name", "uploaded_at").join(found, "file_id", "left")
    reason = F.when(F.col("columns").isNull(), NOT_CSV).when(F.col("columns") == 0, EMPTY).when(~F.col("_dated"), NO_DATE)
    return joined.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).drop("_dated")


def latest_files(report: DataFrame) -> DataFrame:
    """(file_id, shop_id) of each shop's last accepted file."""
    newest = Window.partitionBy("shop_id").orderBy(F.desc("uploaded_at"), F.desc("file_id"))
    accepted = report.filter("accepted").withColumn("_n", F.row_number().over(newest))
    return accepted.filter("_n = 1").select("file_id", "shop_id")


def check_records(parsed: DataFrame) -> DataFrame:
    """Records with typed fields, and ``reason`` where one can't be stored."""
    typed = {
        "transaction_date": strict_date("transaction_date"),
        "quantity": F.when(F.col("quantity").rlike(_WHOLE), F.col("quantity").try_cast("int")),
        "unit_price": F.when(F.col("unit_price").rlike(_DECIMAL), F.col("unit_price").try_cast("double")),
        "line_total": F.when(F.col("line_total").rlike(_DECIMAL), F.col("line_total").try_cast("double")),
    }
    reason = F.when(~F.col("fits"), "field count differs from the header").when(typed["transaction_date"].isNull(), "no valid date")
    for name in ("quantity", "unit_price", "line_total"):
        reason = reason.when(F.col(name).isNotNull() & typed[name].isNull(), f"{name} is no number")
    return parsed.filter("row_number > 0").withColumn("reason", reason).withColumns(typed)
