"""Exact positions and quantiles inside groups of any size.

A ``Window.partitionBy(group)`` sends each group to one task, so a tenant that
holds a third of all rows would be ranked by a single task. Here rows are
range-partitioned on (group, order) instead: Spark samples the key range and
splits a large group over many tasks. Each task numbers its sorted rows, and a
tiny table of per-task counts gives every task its offset inside each group.
The numbered rows are checkpointed to the shared folder, which fixes the
sampled partition bounds before the counts are taken and cuts the lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.storage import ensure_checkpoint_dir

#: A sketch's error in rank is at most 1 / SKETCH_ACCURACY of a group. Brackets reach beyond that by two
#: rows or more on both sides; groups of up to SKETCH_ACCURACY rows are one bracket as a whole.
SKETCH_ACCURACY = 10_000
BRACKET = 3 / SKETCH_ACCURACY

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def exact_rank(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str | Column],
    rank_col: str = "rank",
    size_col: str | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1-based position of each row inside its group by ``order_cols``.

    ``order_cols`` must make the order total inside a group (end with a key).
    With ``size_col`` the group's row count is added as well.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols] + [F.col(c) if isinstance(c, str) else c for c in order_cols]
    numbered = (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    task = F.shiftright(F.col("_pos"), _ROW_BITS)
    counts = numbered.groupBy(*group_cols, task.alias("_task")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_task")
    whole = Window.partitionBy(*group_cols)
    offsets = counts.select(
        *[F.col(c).alias(f"_g_{c}") for c in group_cols],
        "_task",
        "_first",
        (F.sum("_n").over(earlier) - F.col("_n")).alias("_before"),
        F.sum("_n").over(whole).alias("_size"),
    )
    same_group = reduce(
        lambda acc, c: acc & F.col(c).eqNullSafe(F.col(f"_g_{c}")),
        group_cols,
        F.col("_task") == F.col("_o_task"),
    )
    joined = numbered.withColumn("_task", task).join(
        offsets.withColumnRenamed("_task", "_o_task"), same_group
    )
    out = joined.withColumn(
        rank_col, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("long")
    )
    if size_col:
        out = out.withColumn(size_col, F.col("_size"))
    helper = ["_pos", "_task", "_o_task", "_first", "_before", "_size"] + [f"_g_{c}" for c in group_cols]
    return out.drop(*helper)


def exact_quantiles(
    df: DataFrame, group_cols: list[str], value_col: str, qs: list[float], out_cols: list[str]
) -> DataFrame:
    """Per group, the q-quantiles of the non-null values with linear interpolation.

    Position q x (n - 1) between the sorted values, as numpy's default method and
    Spark's ``percentile``. Rows are not sorted: a first pass brackets each quantile
    by a sketch of known error, a second one counts the rows between the brackets
    and the distinct values inside them. Only these counts are shuffled and put in
    order. Output: group columns, one column per q, and ``n``.
    """
    values = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    ends = [min(max(q + side * BRACKET, 0.0), 1.0) for q in qs for side in (-1, 1)]
    brackets = values.groupBy(*[F.col(c).alias(f"_g_{c}") for c in group_cols]).agg(
        F.when(F.count(F.lit(1)) > SKETCH_ACCURACY, F.percentile_approx("_v", ends, SKETCH_ACCURACY))
        .otherwise(F.array(*[F.min("_v"), F.max("_v")] * len(qs))).alias("_ends")
    )
    same_group = reduce(lambda acc, c: acc & F.col(c).eqNullSafe(F.col(f"_g_{c}")), group_cols, F.lit(True))
    # A value inside a bracket counts for itself; one outside counts as lying behind the last bracket below it.
    below = [F.when(F.col("_v") >= F.col("_ends")[2 * j], F.least("_v", F.col("_ends")[2 * j + 1])) for j in range(len(qs))]
    at = F.array_max(F.array(*below))
    counts = values.join(brackets, same_group).withColumn("_at", at).groupBy(
        *group_cols, "_at", (F.col("_at").isNull() | (F.col("_at") < F.col("_v"))).alias("_behind")
    ).agg(F.count(F.lit(1)).alias("_rows"))
    in_order = Window.partitionBy(*group_cols).orderBy(F.asc_nulls_first("_at"), "_behind")
    placed = counts.withColumns({"_past": F.sum("_rows").over(in_order), "n": F.sum("_rows").over(Window.partitionBy(*group_cols))})

    def value_at(position: Column) -> Column:
        return F.max(F.when((F.col("_past") - F.col("_rows") <= position) & (position < F.col("_past")), F.col("_at")))

    positions = [F.lit(float(q)) * (F.col("n") - 1) for q in qs]
    found = placed.groupBy(*group_cols, "n").agg(
        *[value_at(F.floor(p)).alias(f"_lo{j}") for j, p in enumerate(positions)],
        *[value_at(F.ceil(p)).alias(f"_hi{j}") for j, p in enumerate(positions)],
    )
    return found.select(
        *group_cols,
        *[(F.col(f"_lo{j}") + (F.col(f"_hi{j}") - F.col(f"_lo{j}")) * (p - F.floor(p))).alias(out_cols[j]) for j, p in enumerate(positions)],
        "n",
    )


def exact_quantile(
    df: DataFrame, group_cols: list[str], value_col: str, q: float, out_col: str = "quantile"
) -> DataFrame:
    """Per group, one q-quantile with linear interpolation, and the value count ``n``."""
    return exact_quantiles(df, group_cols, value_col, [q], [out_col])
