"""Inventory health: a 0-100 score and status per stock item, shop wellness and alerts.

The scoring rule is a chain of column expressions evaluated in double
precision in the order written, with ``int()`` truncating toward zero, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import round_half_even, trunc_int
from shoplens.functions.ranking import exact_rank

DEFAULT_REORDER_LEVEL = 10
DEFAULT_ALERT_STATUSES = ("CRISIS", "CRITICAL", "LOW")

# Order in which statuses need attention; anything else sorts last (9).
SEVERITY = {"CRISIS": 0, "CRITICAL": 1, "LOW": 2, "WARNING": 3, "HEALTHY": 4, "OPTIMAL": 5, "OVERSTOCK": 6}
UNKNOWN_SEVERITY = 9

# Wellness verdicts by lower bound of the mean score, checked from the top.
WELLNESS_BANDS = [
    (88, "Store is Thriving"),
    (70, "Store is Healthy"),
    (50, "Store Needs Attention"),
    (30, "Store is At Risk"),
]
WELLNESS_ELSE = "Store is in Crisis"


def score_and_status(stock: Column, reorder: Column) -> tuple[Column, Column]:
    """(health_score, health_status) of a stock level x and reorder level r."""
    x = F.greatest(F.coalesce(stock.cast("double"), F.lit(0.0)), F.lit(0.0))
    r = F.coalesce(reorder.cast("double"), F.lit(float(DEFAULT_REORDER_LEVEL)))
    low_span = F.greatest(r - 5, F.lit(1.0))
    warn_span = F.greatest(F.lit(20.0) - r, F.lit(1.0))
    # The score never falls below 50, so a larger penalty may stop at 100 before it overflows.
    over = F.greatest(F.lit(50), F.lit(100) - trunc_int(F.least((x - 100) / 10 * F.lit(0.15) * 100, F.lit(100.0))))
    score = (
        F.when(x == 0, F.lit(0))
        .when(x <= 5, trunc_int(x / 5 * 20))
        .when(x <= r, trunc_int(F.lit(20.0) + (x - 5) / low_span * 25))
        .when(x <= 20, trunc_int(F.lit(45.0) + (x - r) / warn_span * 25))
        .when(x <= 50, trunc_int(F.lit(70.0) + (x - 20) / 30 * 18))
        .when(x <= 100, F.lit(100))
        .otherwise(over)
    )
    status = (
        F.when(x == 0, "CRISIS")
        .when(x <= 5, "CRITICAL")
        .when(x <= r, "LOW")
        .when(x <= 20, "WARNING")
        .when(x <= 50, "HEALTHY")
        .when(x <= 100, "OPTIMAL")
        .otherwise("OVERSTOCK")
    )
    return score.cast("int"), status


def explanation(stock: Column, reorder: Column, status: Column, score: Column) -> Column:
    x = F.greatest(F.coalesce(stock, F.lit(0)), F.lit(0))
    return F.format_string("%s: %d units against reorder level %d gives health %d of 100", status, x, reorder, score)


def health_vector(current: DataFrame) -> DataFrame:
    """Score every current stock row; a null reorder level means the default of 10."""
    reorder = F.coalesce(F.col("reorder_level"), F.lit(DEFAULT_REORDER_LEVEL)).cast("int")
    score, status = score_and_status(F.col("current_stock"), F.col("reorder_level"))
    scored = current.select(
        "shop_id", "product_id", "product_name", "current_stock",
        reorder.alias("reorder_level"), score.alias("health_score"), status.alias("health_status"),
    )
    return scored.withColumn(
        "health_explanation",
        explanation(F.col("current_stock"), F.col("reorder_level"), F.col("health_status"), F.col("health_score")),
    )


def wellness_index(health: DataFrame) -> DataFrame:
    """Mean health score per shop, rounded to one decimal, with a five-band verdict."""
    agg = health.groupBy("shop_id").agg(F.count(F.lit(1)).alias("n"), F.avg("health_score").alias("mu"))
    verdict = None
    for edge, text in WELLNESS_BANDS:
        cond = F.col("mu") >= edge
        verdict = F.when(cond, text) if verdict is None else verdict.when(cond, text)
    score = round_half_even("mu", 1)
    return agg.select(
        "shop_id", "n", score.alias("wellness_score"), verdict.otherwise(WELLNESS_ELSE).alias("interpretation"),
        F.format_string("μ = (1/%d) × Σ h_i = %.1f", F.col("n"), score).alias("formula"),
    )


def health_status_counts(health: DataFrame) -> DataFrame:
    return health.groupBy("shop_id", "health_status").agg(F.count(F.lit(1)).alias("items"))


def severity_of(status: Column) -> Column:
    out = None
    for name, rank in SEVERITY.items():
        out = F.when(status == name, rank) if out is None else out.when(status == name, rank)
    return out.otherwise(UNKNOWN_SEVERITY)


def priority_alerts(health: DataFrame, statuses: tuple[str, ...] = DEFAULT_ALERT_STATUSES) -> DataFrame:
    """Items in the alert statuses, numbered per shop by severity, score, then id."""
    alerts = health.filter(F.col("health_status").isin(list(statuses))).withColumn(
        "_severity", severity_of(F.col("health_status"))
    )
    ranked = exact_rank(alerts, ["shop_id"], ["_severity", "health_score", "product_id"], rank_col="priority")
    return ranked.select(
        "shop_id", F.col("priority").cast("int").alias("priority"), "product_id", "product_name",
        "current_stock", "health_score", "health_status",
    )


def health_search(health: DataFrame, shop_id: int, q: str, status: str = "All") -> DataFrame:
    """A shop's scored items whose name contains q (case-blind), optionally of one status."""
    needle = q.lower()
    cond = F.col("shop_id") == F.lit(shop_id)
    if needle:
        cond = cond & F.lower(F.col("product_name")).contains(F.lit(needle))
    if status != "All":
        cond = cond & (F.col("health_status") == F.lit(status))
    return health.filter(cond).select(
        "shop_id", "product_id", "product_name", "current_stock", "health_score", "health_status"
    )


def stock_vs_rop(rop: DataFrame) -> DataFrame:
    """Reorder point, safety stock and current stock side by side with the health status."""
    _, status = score_and_status(F.col("current_stock"), F.col("reorder_level"))
    return rop.select(
        "shop_id", "product_id", "product_name", "current_stock", "safety_stock", "rop",
        (F.col("current_stock") - F.col("rop")).alias("gap"), status.alias("health_status"),
    )


def digest_alerts(health: DataFrame, top: int = 5) -> DataFrame:
    """The first alerts of each shop as the weekly digest lists them.

    ``row_number() <= top`` is planned as a group limit: each task keeps only its
    own first rows before the shuffle.
    """
    order = Window.partitionBy("shop_id").orderBy(severity_of(F.col("health_status")), "health_score", "product_id")
    alerts = health.filter(F.col("health_status").isin(list(DEFAULT_ALERT_STATUSES)))
    name = F.coalesce(F.col("product_name"), F.col("product_id").cast("string"))
    return alerts.withColumn("priority", F.row_number().over(order)).filter(F.col("priority") <= top).select(
        "shop_id", "priority", "product_id", name.alias("display_name"), "health_status",
        F.concat(name, F.lit(" — "), F.col("health_status")).alias("line"),
    )
