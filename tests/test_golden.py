"""Worked examples of the metric formulas, on rows built to match them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.operators import demand, product, rfm, series


def test_safety_stock_and_reorder_point(spark):
    mad = spark.createDataFrame(
        [(1, 1, "a", "c", 0.567, 0.932, 1.0, 1.6, 13, 10), (1, 2, "b", "c", 1.122, 1.585, 1.0, 1.4, 2, 10)],
        "shop_id long, product_id long, product_name string, category string, avg_daily_demand double, mad double, "
        "std_demand double, demand_cv double, current_stock int, reorder_level int")
    rows = {r["product_id"]: r for r in demand.reorder_point(mad).collect()}
    a, b = rows[1], rows[2]
    assert (a["safety_stock"], a["safety_stock_low"], a["safety_stock_high"], a["rop"], a["order_now"]) == (4.1, 3.2, 5.1, 8.1, 0)
    assert (b["safety_stock"], b["rop"], b["order_now"], b["units_below_rop"]) == (6.9, 14.8, 1, 12.8)


def test_product_metrics_example(spark):
    start = dt.date(2024, 1, 1)
    daily = spark.createDataFrame(
        [(1, 1, start, 50, 170.01, 20), (1, 1, start + dt.timedelta(days=89), 1, 3.5, 1)],
        "shop_id long, product_id long, sale_date date, units long, revenue double, lines long")
    stock = spark.createDataFrame([(1, 1, "Tea", "Food", 1.2, 3.5, 13)],
                                  "shop_id long, product_id long, product_name string, category string, "
                                  "cost_price double, retail_price double, current_stock int")
    row = product.product_metrics(daily, stock).collect()[0]
    assert (row["gross_margin_pct"], row["gross_profit_per_unit"]) == (65.7, 2.3)
    assert (row["revenue_per_day"], row["units_per_day"], row["sell_through_pct"]) == (1.93, 0.57, 79.7)
    assert row["num_transactions"] == 21 and row["total_units_sold"] == 51


def test_filtered_metrics_take_the_day_span_of_the_whole_set(spark):
    # The product without a stock row sold ten days before the other one.
    working = spark.createDataFrame(
        [(1, 1, dt.date(2024, 1, 10), 2, 20.0), (1, 2, dt.date(2024, 1, 1), 1, 5.0)],
        "shop_id long, product_id long, sale_date date, quantity int, line_total double")
    stock = spark.createDataFrame([(1, 1, "Tea", "Food", 1.0, 2.0, 3)], "shop_id long, product_id long, product_name string, "
                                  "category string, cost_price double, retail_price double, current_stock int")
    assert product.product_metrics_filtered(working, stock).first()["revenue_per_day"] == 2.0


def test_ema_projection_alpha(spark):
    daily = spark.createDataFrame([(1, dt.date(2024, 1, d), float(d)) for d in range(1, 11)],
                                  "shop_id long, day date, revenue double")
    rows = series.ema_forecast(series.with_ema(daily, (14,)), 14).orderBy("day_ahead").collect()
    assert len(rows) == 14 and rows[0]["alpha"] == 0.1333 and rows[-1]["day"] == dt.date(2024, 1, 24)


def test_segment_labels(spark):
    df = spark.createDataFrame([(t,) for t in range(3, 10)], "s int")
    labels = [r[0] for r in df.orderBy("s").select(rfm.segment_of(F.col("s"))).collect()]
    assert labels == ["At Risk", "Potential", "Potential", "Loyal", "Loyal", "Champion", "Champion"]


def test_rank_third_group_sizes(spark):
    sizes = {}
    for n in (4, 5, 6, 7):
        df = spark.range(1, n + 1).select(rfm.third_of(F.col("id"), F.lit(n)).alias("b"))
        counts = {r["b"]: r["count"] for r in df.groupBy("b").count().collect()}
        sizes[n] = tuple(counts.get(b, 0) for b in (1, 2, 3))
    assert sizes == {4: (1, 1, 2), 5: (2, 1, 2), 6: (2, 2, 2), 7: (2, 2, 3)}


def test_ema_projection_closed_form_equals_the_recursion(spark):
    values = [120.0, 0.0, 75.5, 300.25, 10.0, 0.0, 0.0, 42.0, 99.9, 150.0, 3.0]
    daily = spark.createDataFrame([(1, dt.date(2024, 3, i + 1), v) for i, v in enumerate(values)],
                                  "shop_id long, day date, revenue double")
    ema = series.with_ema(daily, (14,))
    got = [r["ema_forecast"] for r in series.ema_forecast(ema, 14).orderBy("day_ahead").collect()]
    alpha = 2 / 15
    e = values[0]
    for v in values[1:]:
        e = alpha * v + (1 - alpha) * e
    carry, expected = e, []
    for _ in range(14):
        carry = alpha * values[-1] + (1 - alpha) * carry
        expected.append(round(carry, 2))
    assert got == pytest.approx(expected, abs=0.0051)
