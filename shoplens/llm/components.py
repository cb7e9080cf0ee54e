"""Connected components of links between rows, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.storage import ensure_checkpoint_dir


def _least(links: DataFrame) -> DataFrame:
    """Each ``a`` with its least ``b``, or itself if that is less."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in links (a, b); ``component`` is its least id.

    Large-star and small-star steps in turn: each id's greater neighbours, then its
    smaller ones, are linked to the least id around. All that ends up is a star for
    each component. Each round is written to the shared folder, and its count and
    checksum show when nothing changes any more.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = both.join(_least(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = large.join(_least(large), "a")
        edges = small.select("b", "least").union(small.select("a", "least")).toDF("a", "b").filter("a <> b").distinct().checkpoint()
        state = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            break
        before = state
    return edges.union(edges.select("b", "b").distinct()).toDF("id", "component")
