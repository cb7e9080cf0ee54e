"""A stored table that uploads replace shop by shop.

An upload adds a folder with its rows and then one with the shops it speaks for;
nothing that is stored is changed or deleted. A shop's current rows are those of
the last upload that names it, so an upload without a valid row clears the shop,
and one that stops halfway leaves the table as it was.

Rows lie in folders by group of shops, so a reader of one shop opens its group only.
``compact`` writes the current rows once more as a new base. Readers start from the
last base, so reading costs as much as what is current, whatever was uploaded before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.storage import path_exists

#: Folders that the shops of an upload are dealt into.
SHOP_GROUPS = 64


def _group(shop_id: Column) -> Column:
    return F.pmod(F.hash(shop_id.cast("long")), F.lit(SHOP_GROUPS))


def _write_rows(rows: DataFrame, folder: str) -> None:
    """Rows by group of shops; adaptive execution splits the group of a large shop over several files."""
    rows.withColumn("shop_group", _group(F.col("shop_id"))).hint("rebalance", "shop_group").write.partitionBy("shop_group").parquet(folder)


def _uploads(spark: SparkSession, store: str) -> DataFrame | None:
    """(shop_id, upload) of every finished upload since the last base; None before the first."""
    path = f"{store}/shops"
    if not path_exists(spark, path):
        return None
    uploads = spark.read.schema("shop_id long, upload string").parquet(path)
    if not path_exists(spark, f"{store}/bases"):
        return uploads
    base = spark.read.schema("upload string").parquet(f"{store}/bases").agg(F.max("upload")).first()[0]
    return uploads.filter(F.col("upload") >= base) if base else uploads


def replace_shops(rows: DataFrame, shops: DataFrame, store: str) -> DataFrame:
    """Store ``rows`` as the new content of every shop in ``shops``; returns them as stored."""
    spark = rows.sparkSession
    earlier = _uploads(spark, store)
    number = 0 if earlier is None else int((earlier.agg(F.max("upload")).first()[0] or "0").split("-")[0]) + 1
    upload = f"{number:010d}-{uuid.uuid4().hex[:8]}"
    folder = f"{store}/rows/upload={upload}"
    _write_rows(rows, folder)
    shops.select(F.col("shop_id").cast("long")).distinct().write.parquet(f"{store}/shops/upload={upload}")
    return spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)


def stored_rows(spark: SparkSession, store: str, shop_id: int | None = None) -> DataFrame:
    """The current rows of all shops, or of one."""
    uploads = _uploads(spark, store)
    last = uploads.groupBy("shop_id").agg(F.max("upload").alias("upload"))
    rows = spark.read.option("basePath", f"{store}/rows").parquet(f"{store}/rows").filter(F.col("upload") >= (uploads.agg(F.min("upload")).first()[0] or ""))
    if shop_id is not None:
        group = spark.range(1).select(_group(F.lit(shop_id))).first()[0]
        rows, last = rows.filter((F.col("shop_group") == group) & (F.col("shop_id") == shop_id)), last.filter(F.col("shop_id") == shop_id)
    return rows.join(last, ["shop_id", "upload"]).select(*[c for c in rows.columns if c not in ("upload", "shop_group")])


def compact(spark: SparkSession, store: str) -> None:
    """Write the current rows as a new base.

    The base counts only once its name is written, last of all, so a run that stops
    halfway changes nothing. It sorts behind the uploads it holds and before later ones.
    """
    uploads = _uploads(spark, store)
    last = uploads.agg(F.max("upload")).first()[0] if uploads is not None else None
    if last is None:
        return
    base = f"{last.split('-')[0]}-z{uuid.uuid4().hex[:8]}"
    _write_rows(stored_rows(spark, store), f"{store}/rows/upload={base}")
    uploads.select("shop_id").distinct().write.parquet(f"{store}/shops/upload={base}")
    spark.createDataFrame([(base,)], "upload string").write.mode("append").parquet(f"{store}/bases")
