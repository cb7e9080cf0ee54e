"""Shops compared with others of their kind, without showing any single competitor's figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.ranking import exact_rank

MIN_PEERS = 3


def shop_figures(shops: DataFrame, sales: DataFrame, margins: DataFrame, wellness: DataFrame) -> DataFrame:
    """(shop_id, store_type, metric, value): four figures of every shop, null where it has none.

    ``sales`` holds revenue and orders per shop, day and channel.
    """
    totals = sales.groupBy("shop_id").agg(F.sum("revenue_usd").alias("revenue_usd"), F.sum("orders").alias("_orders"))
    wide = (
        shops.select("shop_id", "store_type").join(totals, "shop_id", "left")
        .join(margins.select("shop_id", F.col("avg_margin_pct").alias("margin_pct")), "shop_id", "left")
        .join(wellness.select("shop_id", F.col("wellness_score").alias("wellness")), "shop_id", "left")
        .withColumn("order_value_usd", F.try_divide("revenue_usd", "_orders"))
    )
    return wide.unpivot(["shop_id", "store_type"], ["revenue_usd", "order_value_usd", "margin_pct", "wellness"], "metric", "value")


def compare_with_peers(figures: DataFrame, min_peers: int = MIN_PEERS) -> DataFrame:
    """Each figure's rank in its kind of shop, and the median of the other shops' values.

    Values are ranked by a distributed sort. A group's median without one of its shops
    lies among the three values in its middle, so no group is gathered in one task.
    """
    group = ["store_type", "metric"]
    ranked = exact_rank(figures.filter("value IS NOT NULL"), group, [F.desc("value"), "shop_id"], rank_col="_at", size_col="_n")
    middle = F.floor(F.col("_n") / 2)
    middles = ranked.filter(F.col("_at").between(middle, middle + 2)).groupBy(*group).agg(
        F.first("_n").alias("_n"), F.map_from_entries(F.collect_list(F.struct("_at", "value"))).alias("_middle")
    )
    ranks = ranked.groupBy(*group, "value").agg(F.min("_at").cast("int").alias("rank"))
    peers = F.coalesce("_n", F.lit(0)) - F.col("value").isNotNull().cast("long")

    def peer_value(place: Column) -> Column:
        """The peers' value at a place of their own order, which leaves the shop itself out."""
        return F.col("_middle")[place + F.coalesce((place >= F.col("rank")).cast("long"), F.lit(0))]

    median = (peer_value(F.floor((F.col("peers") + 1) / 2)) + peer_value(F.floor((F.col("peers") + 2) / 2))) / 2
    return (
        figures.join(middles, group, "left").join(ranks, [*group, "value"], "left").withColumn("peers", peers)
        .select("shop_id", *group, "value", "peers", F.when(F.col("peers") >= min_peers, median).alias("peer_median"), "rank")
    )
