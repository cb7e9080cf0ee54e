"""Stock-list data quality: the seven ordered cleaning rules, their report, anomaly audit.

Rules run in a fixed order and each count is taken when its rule runs, on
the rows as the earlier rules left them. Category medians and the per-shop
99th percentile are exact quantiles found by counting, without a sort, so
a shop or category of any size is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import round_half_even, strict_date
from shoplens.functions.ranking import exact_quantile

DEFAULT_AS_OF = "2025-01-01"
LOW_STOCK = 10
DEAD_AFTER_DAYS = 60
NO_SALE_DAYS = 999
APPROX_ACCURACY = 10_000  # rank error at most n / accuracy, well inside one percent

RAW_STOCK_COLUMNS = [
    "product_id", "shop_id", "sku", "product_name", "category", "supplier", "cost_price",
    "retail_price", "current_stock", "reorder_level", "last_sold_date", "active", "updated_at",
]

CLEAN_STOCK_COLUMNS = [
    "shop_id", "product_id", "sku", "product_name", "category", "supplier", "cost_price",
    "retail_price", "current_stock", "reorder_level", "last_sold_date", "active", "updated_at",
    "margin_pct", "low_stock_flag", "days_since_sale", "dead_stock_flag",
]


def shop_stock_p99(stock: DataFrame) -> DataFrame:
    """Exact 0.99 quantile (linear interpolation) of each shop's non-null stock counts."""
    return exact_quantile(stock, ["shop_id"], "current_stock", 0.99, "p99").select("shop_id", "p99")


def _flagged(stock: DataFrame, as_of: str) -> DataFrame:
    """Apply C1-C5 row by row, keeping one flag per rule as it fires."""
    day = F.lit(as_of).cast("date")
    raw = stock.select(*RAW_STOCK_COLUMNS)
    medians = exact_quantile(raw, ["shop_id", "category"], "retail_price", 0.5, "_median").select(
        "shop_id", "category", "_median"
    )
    p99 = shop_stock_p99(raw)
    rows = raw.join(medians, ["shop_id", "category"], "left").join(p99, "shop_id", "left")
    # C1 negative stock
    rows = rows.withColumn("_c01", F.col("current_stock") < 0).withColumn(
        "current_stock", F.when(F.col("_c01"), F.lit(0)).otherwise(F.col("current_stock"))
    )
    # C2 missing price -> category median of the shop (dirty rows included)
    rows = rows.withColumn("_c02", F.col("retail_price").isNull()).withColumn(
        "retail_price", F.coalesce(F.col("retail_price"), F.col("_median"))
    )
    # C3 price at or below cost -> cost x 1.5
    rows = rows.withColumn("_c03", F.coalesce(F.col("retail_price") <= F.col("cost_price"), F.lit(False))).withColumn(
        "retail_price",
        F.when(F.col("_c03"), round_half_even(F.col("cost_price") * 1.5, 2)).otherwise(F.col("retail_price")),
    )
    # C4 unreadable dates -> null, future dates -> as_of
    rows = rows.withColumn("_sold", strict_date("last_sold_date"))
    rows = rows.withColumn("_c04", F.coalesce(F.col("_sold") > day, F.lit(False))).withColumn(
        "last_sold_date", F.when(F.col("_c04"), day).otherwise(F.col("_sold"))
    )
    # C5 stock beyond twice the input p99 -> floor(p99)
    rows = rows.withColumn(
        "_c05", F.coalesce(F.col("current_stock") > F.col("p99") * 2, F.lit(False))
    ).withColumn(
        "current_stock", F.when(F.col("_c05"), F.floor("p99").cast("int")).otherwise(F.col("current_stock"))
    )
    return rows.drop("_sold", "_median", "p99")


def _deduplicated(flagged: DataFrame) -> DataFrame:
    """C6: one row per (shop, product, sku), the latest upload."""
    latest = Window.partitionBy("shop_id", "product_id", "sku").orderBy(F.col("updated_at").desc())
    return flagged.withColumn("_keep", F.row_number().over(latest) == 1)


def _finished(kept: DataFrame, as_of: str) -> DataFrame:
    """C7 blank names and C8 derived columns on the kept rows."""
    day = F.lit(as_of).cast("date")
    name = F.col("product_name")
    rows = kept.withColumn("_c07", name.isNull() | (name == "")).withColumn(
        "product_name",
        F.when(F.col("_c07"), F.concat(F.lit("UNKNOWN_"), F.col("product_id").cast("string"))).otherwise(name),
    )
    retail, cost = F.col("retail_price"), F.col("cost_price")
    days = F.coalesce(F.datediff(day, "last_sold_date"), F.lit(NO_SALE_DAYS))
    return rows.withColumns({
        "margin_pct": F.when(retail != 0, round_half_even((retail - cost) / retail * 100, 1)),
        "low_stock_flag": F.coalesce((F.col("current_stock") < LOW_STOCK).cast("int"), F.lit(0)),
        "days_since_sale": days.cast("int"),
        "dead_stock_flag": (days > DEAD_AFTER_DAYS).cast("int"),
    })


def flagged_rows(stock: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every input row after C1-C5, with one flag per rule and the C6 keep flag.

    Both the clean list and the cleaning report derive from these rows, so a
    job that writes both applies the rules once.
    """
    return _deduplicated(_flagged(stock, as_of))


def clean_stock(stock: DataFrame, as_of: str = DEFAULT_AS_OF, flagged: DataFrame | None = None) -> DataFrame:
    """The clean stock list: C1-C8 applied in order."""
    rows = flagged_rows(stock, as_of) if flagged is None else flagged
    return _finished(rows.filter(F.col("_keep")), as_of).select(*CLEAN_STOCK_COLUMNS)


def clean_report(stock: DataFrame, as_of: str = DEFAULT_AS_OF, flagged: DataFrame | None = None) -> DataFrame:
    """Per shop: rows changed or removed by each rule, and the one-row-per-product verdict."""
    rows = flagged_rows(stock, as_of) if flagged is None else flagged
    rows = rows.withColumn(
        "_c07", F.col("_keep") & (F.col("product_name").isNull() | (F.col("product_name") == ""))
    )

    def count(flag: str):
        return F.count(F.when(F.col(flag), 1))

    per_shop = rows.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("input_rows"),
        count("_keep").alias("clean_rows"),
        F.count_distinct("product_id", "sku").alias("distinct_products"),
        count("_c01").alias("c01_negative_stock"),
        count("_c02").alias("c02_null_price"),
        count("_c03").alias("c03_price_inversion"),
        count("_c04").alias("c04_future_dates"),
        count("_c05").alias("c05_stock_outlier"),
        F.count(F.when(~F.col("_keep"), 1)).alias("c06_duplicates"),
        count("_c07").alias("c07_blank_names"),
    )
    return per_shop.withColumn("passed", F.col("clean_rows") == F.col("distinct_products"))


ANOMALY_CLASSES = [
    "negative_stock", "null_price", "price_inversion", "future_date", "stock_outlier", "blank_name", "double_row",
]


def anomaly_audit(stock: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every raw stock row showing one of the seven anomaly classes, one row per (row, class)."""
    day = F.lit(as_of).cast("date")
    raw = stock.select(*RAW_STOCK_COLUMNS)
    with_p99 = raw.join(shop_stock_p99(raw), "shop_id", "left")
    name = F.col("product_name")
    checks = {
        "negative_stock": F.col("current_stock") < 0,
        "null_price": F.col("retail_price").isNull(),
        "price_inversion": F.col("retail_price") <= F.col("cost_price"),
        "future_date": strict_date("last_sold_date") > day,
        "stock_outlier": F.col("current_stock") > F.col("p99") * 2,
        "blank_name": name.isNull() | (F.regexp_replace(name, r"(?U)\s", "") == ""),
    }
    hits = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(label)) for label, cond in checks.items()])
    per_row = with_p99.select(
        "shop_id", "product_id", "updated_at", F.explode(F.array_compact(hits)).alias("anomaly")
    )
    copies = raw.groupBy(*RAW_STOCK_COLUMNS).agg(F.count(F.lit(1)).alias("_k")).filter(F.col("_k") > 1)
    doubles = copies.select(
        "shop_id", "product_id", "updated_at", F.explode(F.sequence(F.lit(2), F.col("_k"))).alias("_copy")
    ).select("shop_id", "product_id", "updated_at", F.lit("double_row").alias("anomaly"))
    return per_row.unionByName(doubles)


def approx_stock_p99(stock: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate per-shop 99th percentile of stock counts, its cap and the outliers above 2 x p99.

    ``percentile_approx`` keeps a bounded sketch per shop (partial aggregation,
    no value list), so it works for stock lists of any size.
    """
    known = stock.filter(F.col("current_stock").isNotNull())
    p99 = known.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("current_stock", 0.99, accuracy).cast("double").alias("p99"),
    )
    outliers = known.join(p99.select("shop_id", "p99"), "shop_id").groupBy("shop_id").agg(
        F.count(F.when(F.col("current_stock") > F.col("p99") * 2, 1)).alias("outliers")
    )
    return p99.join(outliers, "shop_id").select(
        "shop_id", "n", "p99", F.floor("p99").cast("long").alias("cap"), "outliers"
    )


def impute_category_median(clean: DataFrame) -> DataFrame:
    """Missing unit prices of clean lines filled with the exact shop-and-category median."""
    medians = exact_quantile(clean, ["shop_id", "category"], "unit_price", 0.5, "_median").select(
        "shop_id", "category", "_median"
    )
    return _filled(clean, medians)


def approx_category_median(clean: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As impute_category_median with an approximate median sketch per group."""
    medians = clean.groupBy("shop_id", "category").agg(
        F.percentile_approx("unit_price", 0.5, accuracy).alias("_median")
    )
    return _filled(clean, medians)


def _filled(clean: DataFrame, medians: DataFrame) -> DataFrame:
    joined = clean.select("line_id", "shop_id", "category", "unit_price").join(
        medians, ["shop_id", "category"], "left"
    )
    return joined.select(
        "line_id", "shop_id", "category",
        F.coalesce(F.col("unit_price"), F.col("_median")).alias("unit_price"),
        F.col("unit_price").isNull().alias("imputed"),
    )
