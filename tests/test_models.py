"""Reports without a SQL statement, checked by brute force, round trips or stated laws."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators import diagnostics, forecast, peers, quality
from shoplens.plans import models, quality as quality_plans


def _lines(spark, baskets):
    rows = [(1 if r < len(baskets) // 2 else 2, f"t{r}", p) for r, items in enumerate(baskets) for p in items]
    return spark.createDataFrame(rows, "shop_id long, transaction_id string, product_id long")


def test_vif_equals_regression_without_constant():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 4))
    x[:, 3] = x[:, 0] * 0.8 + rng.normal(scale=0.3, size=200)
    g = x.T @ x
    vifs = diagnostics.vif_from_gram(g)
    for j in range(4):
        others = np.delete(x, j, axis=1)
        beta, *_ = np.linalg.lstsq(others, x[:, j], rcond=None)
        resid = x[:, j] - others @ beta
        r2 = 1 - resid @ resid / (x[:, j] @ x[:, j])
        assert vifs[j] == pytest.approx(round(1 / (1 - r2), 2), abs=0.011)
    # Large amounts beside small ones change nothing.
    unit = np.array([3e6, 1.0, 1e-3, 1e6])
    assert diagnostics.vif_from_gram(g * np.outer(unit, unit)) == pytest.approx(vifs, abs=0.011)
    dependent = np.column_stack([x[:, 0], x[:, 1], x[:, 0] + x[:, 1]])
    assert diagnostics.vif_from_gram(dependent.T @ dependent) == [None, None, None]


def test_adf_critical_values_and_statistic():
    assert round(diagnostics.mackinnon_crit(diagnostics.CRIT_1PCT_C, 346), 4) == -3.4494
    assert round(diagnostics.mackinnon_crit(diagnostics.CRIT_5PCT_C, 346), 4) == -2.8699
    assert diagnostics.mackinnon_p(-2.86154) == pytest.approx(0.05, abs=0.002)
    rng = np.random.default_rng(4)
    noise = rng.normal(size=400)
    walk = np.cumsum(rng.normal(size=400))
    assert diagnostics.adf(noise)["stationary"] is True
    assert diagnostics.adf(walk)["stationary"] is False
    # The statistic is the t-value of the lagged level in the chosen regression.
    out = diagnostics.adf(walk)
    y, regs, n = diagnostics._design(walk, out["used_lag"])
    x = np.column_stack([regs, np.ones(n)])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    resid = y - x @ beta
    se = math.sqrt(resid @ resid / (n - x.shape[1]) * np.linalg.inv(x.T @ x)[0, 0])
    assert out["adf_stat"] == pytest.approx(round(beta[0] / se, 4))


def test_holt_winters_rows_satisfy_the_equations(spark, small_dir):
    hw = models.holt_winters(spark, small_dir).filter("shop_id = 1").orderBy("day").collect()
    fitted = [r for r in hw if r["kind"] == "fitted"]
    ahead = [r for r in hw if r["kind"] == "forecast"]
    assert fitted[0]["hw_ok"] and len(ahead) == forecast.HORIZON
    a, b, g = fitted[0]["alpha"], fitted[0]["beta"], fitted[0]["gamma"]
    y = np.array([r["actual"] for r in fitted])
    m = len(fitted[0]["season0"])
    level, trend, season = fitted[0]["level0"], fitted[0]["trend0"], list(fitted[0]["season0"])
    sse = 0.0
    for t, obs in enumerate(y):
        s_old = season[t]
        f = level + trend + s_old
        assert f == pytest.approx(fitted[t]["value"], rel=1e-6, abs=1e-6)
        sse += (obs - f) ** 2
        new_level = a * (obs - s_old) + (1 - a) * (level + trend)
        trend = b * (new_level - level) + (1 - b) * trend
        level = new_level
        season.append(g * (obs - level) + (1 - g) * s_old)
    for h, row in enumerate(ahead, start=1):
        n = len(y)
        idx = n + h - m * math.ceil(h / m)
        assert row["value"] == pytest.approx(level + h * trend + season[idx - 1 + m], rel=1e-6)
    l0, b0, s0 = forecast.start_values(y, m)
    base, *_ = forecast.hw_run(y, m, *forecast.BASELINE, l0, b0, s0)
    assert sse <= float(np.sum((base - y) ** 2)) + 1e-6


@pytest.mark.parametrize(("m", "days"), [(7, 120), (2, 5), (3, 6), (30, 90)])
def test_holt_winters_fit_is_never_worse_than_a_fine_grid(m, days):
    rng = np.random.default_rng(m)
    t = np.arange(days)
    for y in (50 + t + 20 * np.sin(t * 2 * np.pi / m) + rng.normal(0, 5, days), rng.poisson(0.3, days) * 100.0, np.full(days, 7.0), np.cumsum(rng.normal(0, 9, days))):
        (a, b, g), level0, trend0, season0 = forecast.fit_holt_winters(y, m)
        assert all(0 <= p <= 1 for p in (a, b, g))
        fitted, *_ = forecast.hw_run(y, m, a, b, g, level0, trend0, season0)
        axes = np.meshgrid(*[np.linspace(0, 1, 21)] * 3)
        *grid, _ = forecast.hw_steps(y, m, *(x.ravel() for x in axes), *forecast.start_values(y, m))
        assert ((fitted - y) ** 2).sum() <= ((np.array(grid) - y[:, None]) ** 2).sum(axis=0).min() * (1 + 1e-6) + 1e-6


def test_model_winner_prefers_the_earlier_model_on_ties(spark):
    mae = spark.createDataFrame([(1, 3, 2.0, 2.0, 5.0), (2, 3, 4.0, None, 1.0), (3, 3, None, None, None)],
                                "shop_id long, days int, mae_sma double, mae_ema double, mae_hw double")
    got = {r["shop_id"]: (r["winner"], r["best_mae"]) for r in forecast.model_winner(mae).collect()}
    assert got[1] == ("SMA", 2.0) and got[2] == ("Holt-Winters", 1.0) and got[3] == (None, None)


def test_approximate_quantiles_stay_within_one_percent_of_rank(spark, small_dir):
    stock = spark.read.parquet(f"{small_dir}/stock_levels.parquet")
    approx = {r["shop_id"]: r for r in quality.approx_stock_p99(stock).collect()}
    values = {}
    for r in stock.filter("current_stock IS NOT NULL").select("shop_id", "current_stock").collect():
        values.setdefault(r[0], []).append(r[1])
    for shop, vals in values.items():
        vals = sorted(vals)
        n = len(vals)
        p = approx[shop]["p99"]
        ranks = [i + 1 for i, v in enumerate(vals) if v == p]
        assert ranks and min(abs(k - 0.99 * n) for k in ranks) <= 0.01 * n + 1
        assert approx[shop]["outliers"] == sum(1 for v in vals if v > 2 * p)
        assert approx[shop]["cap"] == math.floor(p)
    filled = quality_plans.approx_category_median(spark, small_dir)
    exact = quality_plans.impute_category_median(spark, small_dir)
    assert filled.count() == exact.count()
    assert filled.filter("NOT imputed").exceptAll(exact.filter("NOT imputed")).count() == 0


def test_feature_run_writes_all_parts(spark, small_dir, tmp_path):
    out = str(tmp_path / "features")
    matrix = models.feature_run(spark, small_dir, out_dir=out)
    assert matrix.count() > 0
    for part in ["adf_test", "vif", "lag_correlation", "ema_forecast"]:
        assert spark.read.parquet(f"{out}/{part}").count() > 0
    answer = models.forecast_service_run(spark, small_dir, out_dir=str(tmp_path / "forecast"))
    assert answer.filter(F.col("kind") == "forecast").count() > 0
    assert spark.read.parquet(str(tmp_path / "forecast" / "model_winner")).count() > 0


def test_forecast_requests_use_their_own_parameters(spark, small_dir, tmp_path):
    out = str(tmp_path / "requests")
    answers = models.forecast_requests_run(spark, small_dir, out_dir=out)
    requests = spark.read.parquet(f"{small_dir}/forecast_requests.parquet").fillna({"forecast_days": 14, "ema_span": 7, "seasonal_period": 7})
    refused = {r["request_id"] for r in spark.read.parquet(f"{out}/refused").collect()}
    ahead = {r["request_id"]: r["count"] for r in answers.filter("kind = 'forecast'").groupBy("request_id").count().collect()}
    fitted = {r["request_id"] for r in answers.filter("hw_ok").select("request_id").distinct().collect()}
    for r in requests.collect():
        bad = min(r["forecast_days"], r["ema_span"], r["seasonal_period"]) < 1
        assert bad <= (r["request_id"] in refused)
        assert ahead.get(r["request_id"]) == (r["forecast_days"] if r["request_id"] in fitted else None)
    assert answers.filter("kind = 'history' AND (sma IS NULL OR ema IS NULL OR actual IS NULL)").count() == 0


def test_backtests_forecast_each_block_from_the_days_before(spark):
    rng, start = np.random.default_rng(3), dt.date(2024, 1, 1)
    lengths = {1: 45, 2: 17, 3: 16}  # shop 3 has only two days before its last block
    rows = [(shop, start + dt.timedelta(days=i), float(rng.integers(0, 900))) for shop, n in lengths.items() for i in range(n)]
    daily = spark.createDataFrame(rows, "shop_id long, day date, revenue double")
    found = forecast.backtest(daily).orderBy("shop_id", "day").collect()
    assert [(r["shop_id"], r["day"]) for r in found] == [r[:2] for r in rows if r[0] < 3 and r[1] >= start + dt.timedelta(days=3)]
    assert [r["actual"] for r in found] == [r[2] for r in rows if r[0] < 3 and r[1] >= start + dt.timedelta(days=3)]
    for shop, cutoff in {(r["shop_id"], r["cutoff"]) for r in found}:
        block = [r for r in found if (r["shop_id"], r["cutoff"]) == (shop, cutoff)]
        assert [(r["day"] - cutoff).days for r in block] == list(range(1, 15))
        known = daily.filter((F.col("shop_id") == shop) & (F.col("day") <= cutoff))
        hw = forecast.holt_winters(known).filter("kind = 'forecast'").orderBy("day").collect()
        assert all(r["hw_ok"] == bool(hw) for r in block)
        assert [r["hw"] for r in block] == (pytest.approx([r["value"] for r in hw]) if hw else [None] * 14)
        assert [r["season0"] for r in block] == ([pytest.approx(r["season0"]) for r in hw] if hw else [None] * 14)
        revenue = [r["revenue"] for r in known.orderBy("day").collect()]
        average = revenue[0]
        for value in revenue[1:]:
            average = value * 2 / 15 + average * 13 / 15
        for r in block:
            average = revenue[-1] * 2 / 15 + average * 13 / 15
            assert r["ema"] == pytest.approx(average) and r["sma"] == pytest.approx(np.mean(revenue[-7:]))


def test_beginnings_of_series_are_fitted_together():
    rng = np.random.default_rng(8)
    sales = rng.integers(0, 900, (60, 3)).astype(float)
    series, known = np.repeat(np.arange(3), 4), np.tile([14, 25, 39, 60], 3)
    points, starts = forecast.fit_prefixes(sales, 7, series, known)
    for k, n, point, start in zip(series, known, points, starts):
        alone, level0, trend0, season0 = forecast.fit_holt_winters(sales[:n, k], 7)
        assert point == pytest.approx(alone) and start == pytest.approx([level0, trend0, *season0])


def test_peers_leave_out_the_shop_itself(spark):
    rng = random.Random(5)
    rows = [(i, kind, "m", rng.choice([None, 1.0, 2.0, 3.0, 4.0, 9.0])) for i, kind in enumerate("a" * 30 + "b" * 11 + "c" * 4 + "d" * 3)]
    out = peers.compare_with_peers(spark.createDataFrame(rows, "shop_id long, store_type string, metric string, value double")).collect()
    assert len(out) == len(rows)
    for r in out:
        others = [v for i, kind, _, v in rows if kind == r["store_type"] and i != r["shop_id"] and v is not None]
        assert r["peers"] == len(others)
        assert r["peer_median"] == (float(np.median(others)) if len(others) >= 3 else None)
        assert r["rank"] == (None if r["value"] is None else 1 + sum(v > r["value"] for v in others))


def test_backtest_job_names_the_best_model(spark, odd_dir, tmp_path):
    models.forecast_backtest_run(spark, odd_dir, out_dir=str(tmp_path))
    errors = {r["shop_id"]: r for r in spark.read.parquet(f"{tmp_path}/model_mae").collect()}
    winners = spark.read.parquet(f"{tmp_path}/model_winner").collect()
    assert errors and len(winners) == len(errors)
    assert all(w["best_mae"] == min(e for e in errors[w["shop_id"]][1:] if e is not None) for w in winners)
