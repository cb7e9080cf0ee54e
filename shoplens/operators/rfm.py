"""Customer recency, frequency and spend (RFM): base measures, scores, segments.

Scores are rank thirds inside a shop. The ranks come from ``exact_rank``, which
splits a large shop over many tasks, so a tenant with a third of all customers
is not scored by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import round_half_even, trim_space
from shoplens.functions.ranking import exact_quantiles, exact_rank
from shoplens.sources.storage import ensure_checkpoint_dir

SEGMENT_EDGES = [(8, "Champion"), (6, "Loyal"), (4, "Potential")]
SEGMENT_ELSE = "At Risk"


def rfm_base(clean: DataFrame) -> DataFrame:
    """Last purchase, receipts, spend and days since the last purchase per shop customer.

    The snapshot is the shop's last clean sale day (guests included) plus one.
    Receipts are counted in two aggregation levels (customer and receipt,
    then customer), which is what a distinct count plans to anyway. The customer
    rows are saved, and the snapshot comes from them, so the lines are read once.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    per_receipt = clean.groupBy("shop_id", "customer_id", "transaction_id").agg(
        F.max("sale_date").alias("last_day"), F.sum("line_total").alias("spend")
    )
    per_customer = per_receipt.groupBy("shop_id", "customer_id").agg(
        F.max("last_day").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("spend").alias("monetary"),
    ).checkpoint()
    snapshot = per_customer.groupBy("shop_id").agg(F.date_add(F.max("last_purchase"), 1).alias("snapshot"))
    return per_customer.filter(F.col("customer_id").isNotNull()).join(snapshot, "shop_id").select(
        "shop_id", "customer_id", "last_purchase", "frequency", "monetary",
        F.datediff("snapshot", "last_purchase").alias("recency_days"),
    )


def third_of(rank: Column, n: Column) -> Column:
    """Rank-third 1..3 of 1-based rank k among n: 3(k-1) < n-1 -> 1, < 2(n-1) -> 2, else 3."""
    k3 = (rank - 1) * 3
    return F.when(k3 < n - 1, 1).when(k3 < (n - 1) * 2, 2).otherwise(3)


def _ranked(base: DataFrame) -> DataFrame:
    out = exact_rank(base, ["shop_id"], ["recency_days", "customer_id"], rank_col="_k_r", size_col="_n")
    out = exact_rank(out, ["shop_id"], ["frequency", "customer_id"], rank_col="_k_f")
    return exact_rank(out, ["shop_id"], ["monetary", "customer_id"], rank_col="_k_m")


def segment_of(score: Column) -> Column:
    out = None
    for edge, name in SEGMENT_EDGES:
        out = F.when(score >= edge, name) if out is None else out.when(score >= edge, name)
    return out.otherwise(SEGMENT_ELSE)


SCORE_COLUMNS = ["shop_id", "customer_id", "r_score", "f_score", "m_score", "rfm_score"]


def rfm_scores(base: DataFrame) -> DataFrame:
    """Scores 1-3 by rank thirds; recency reversed; a one-customer shop scores 2."""
    return rfm_scored(base).select(*SCORE_COLUMNS)


def rfm_scored(base: DataFrame) -> DataFrame:
    """The base measures with the three scores and their sum (no join back to the base)."""
    ranked = _ranked(base)
    n = F.col("_n")
    single = n == 1
    r = F.when(single, 2).otherwise(4 - third_of(F.col("_k_r"), n))
    f = F.when(single, 2).otherwise(third_of(F.col("_k_f"), n))
    m = F.when(single, 2).otherwise(third_of(F.col("_k_m"), n))
    scored = ranked.select(
        "shop_id", "customer_id", "last_purchase", "frequency", "monetary", "recency_days",
        r.cast("int").alias("r_score"), f.cast("int").alias("f_score"), m.cast("int").alias("m_score"),
    )
    return scored.withColumn("rfm_score", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int"))


def rfm_recency_by_value(base: DataFrame) -> DataFrame:
    """Dashboard scoring: recency by value cut points, the others by rank thirds.

    Cut points are the 1/3 and 2/3 quantiles of recency (linear interpolation),
    computed exactly per shop. Fewer than three customers, or two equal cut
    points among min, e1, e2, max, score everyone 2.
    """
    edges = exact_quantiles(base, ["shop_id"], "recency_days", [0.0, 1 / 3, 2 / 3, 1.0], ["e0", "e1", "e2", "e3"])
    ranked = exact_rank(base, ["shop_id"], ["frequency", "customer_id"], rank_col="_k_f", size_col="_n")
    ranked = exact_rank(ranked, ["shop_id"], ["monetary", "customer_id"], rank_col="_k_m")
    joined = ranked.join(edges, "shop_id")
    e = [F.col(f"e{i}") for i in range(4)]
    degenerate = (F.col("_n") < 3) | F.lit(False)
    for i in range(4):
        for j in range(i + 1, 4):
            degenerate = degenerate | (e[i] == e[j])
    rec = F.col("recency_days")
    r = F.when(degenerate, 2).when(rec <= e[1], 3).when(rec <= e[2], 2).otherwise(1)
    f = F.when(degenerate, 2).otherwise(third_of(F.col("_k_f"), F.col("_n")))
    m = F.when(degenerate, 2).otherwise(third_of(F.col("_k_m"), F.col("_n")))
    total = (r + f + m).cast("int")
    return joined.select(
        "shop_id", "customer_id", r.cast("int").alias("r_score"), f.cast("int").alias("f_score"),
        m.cast("int").alias("m_score"), total.alias("rfm_score"), segment_of(total).alias("segment"),
    )


def rfm_segments(scored: DataFrame) -> DataFrame:
    """Every scored customer (rows of ``rfm_scored``) with the segment label and the measures behind it."""
    return scored.select(
        "shop_id", "customer_id", "last_purchase", "recency_days", "frequency",
        round_half_even("monetary", 2).alias("monetary"),
        "r_score", "f_score", "m_score", "rfm_score", segment_of(F.col("rfm_score")).alias("segment"),
    )


def rfm_segment_summary(scored: DataFrame) -> DataFrame:
    """Customers, revenue (unrounded spend) and average spend per shop and segment."""
    joined = scored.withColumn("segment", segment_of(F.col("rfm_score")))
    return joined.groupBy("shop_id", "segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("revenue")
    ).withColumn("avg_spend", F.col("revenue") / F.col("customers"))


def at_risk_customers(clean: DataFrame, as_of: str = "2025-01-01", days: int = 30) -> DataFrame:
    """Customers whose last purchase up to as_of is at least ``days`` days before it."""
    day = F.lit(as_of).cast("date")
    last = (
        clean.filter(F.col("customer_id").isNotNull() & (F.col("sale_date") <= day))
        .groupBy("shop_id", "customer_id")
        .agg(F.max("sale_date").alias("last_purchase"))
    )
    return last.withColumn("days_since", F.datediff(day, "last_purchase")).filter(F.col("days_since") >= days)


def customer_contacts(segments: DataFrame, shoppers: DataFrame) -> DataFrame:
    """One row per listed shopper: contact data as given, and segment and measures if they ever bought."""
    measures = segments.select(
        "shop_id", F.col("customer_id").alias("_id"), "segment", "last_purchase", "recency_days", "frequency", "monetary"
    )
    listed = shoppers.withColumn("_id", trim_space("customer_id"))
    return listed.join(measures, ["shop_id", "_id"], "left").select(
        "customer_id", "shop_id", "first_name", "last_name", "email", "loyalty_tier", "segment", "last_purchase", "recency_days",
        F.coalesce("frequency", F.lit(0)).cast("long").alias("frequency"), F.coalesce("monetary", F.lit(0.0)).alias("monetary"),
    )


def missing_buyers(segments: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Customers with purchases who are not on their shop's list."""
    listed = shoppers.select("shop_id", trim_space("customer_id").alias("customer_id"))
    return segments.join(listed, ["shop_id", "customer_id"], "left_anti")
