"""Purchase orders from reorder points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import trim_space


def purchase_lines(reorder_points: DataFrame, stock: DataFrame) -> DataFrame:
    """What to buy of each item below its reorder point; items no longer active are left out."""
    wanted = reorder_points.filter("units_below_rop > 0").select("product_id", F.ceil("units_below_rop").cast("long").alias("quantity"))
    active = stock.filter(F.coalesce(F.upper(trim_space("active")) != "NO", F.lit(True)))
    lines = active.join(wanted, "product_id").withColumn("line_cost", F.col("quantity") * F.col("cost_price"))
    order = Window.partitionBy("shop_id", "supplier")
    return lines.select(
        "shop_id", trim_space("supplier").alias("supplier"), "product_id", "product_name", "quantity", F.col("cost_price").alias("unit_cost"), "line_cost"
    ).withColumn("order_cost", F.sum("line_cost").over(order))


def orders(lines: DataFrame) -> DataFrame:
    """One order per shop and supplier."""
    return lines.groupBy("shop_id", "supplier").agg(F.count(F.lit(1)).alias("items"), F.sum("quantity").alias("units"), F.sum("line_cost").alias("cost"))
