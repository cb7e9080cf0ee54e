"""Forecasting and diagnostics reports and jobs, as functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import diagnostics, forecast, series
from shoplens.plans.series import daily_revenue, feature_matrix, shared_daily_revenue
from shoplens.sources import tables
from shoplens.sources.storage import fresh_folder

SMA_WINDOW = 7


def adf_test(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.adf_test(feature_matrix(spark, folder))


def vif(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.vif(feature_matrix(spark, folder))


def holt_winters(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.holt_winters(daily_revenue(spark, folder))


def _mae(spark: SparkSession, folder: str, hw: DataFrame | None = None, daily: DataFrame | None = None):
    daily = shared_daily_revenue(spark, folder) if daily is None else daily
    hw = forecast.holt_winters(daily) if hw is None else hw
    return forecast.model_mae(daily, series.with_sma(daily, SMA_WINDOW), series.with_ema(daily), hw)


def model_mae(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """MAE per model and shop; shops with fewer than 3 days go to a written side table."""
    out = out_dir or fresh_folder(spark, "model_mae")
    accepted, rejected = _mae(spark, folder)
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return accepted


def model_winner(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.model_winner(_mae(spark, folder)[0])


def forecast_service_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Answer the forecast request for every shop and write all parts.

    Writes the Holt-Winters rows first and derives the errors and the winner
    from the written rows, so all parts come from one fit. Returns one table:
    per shop and day the actual revenue, SMA, EMA(7), the fitted Holt-Winters
    value, and for the 14 days ahead the forecast.
    """
    out = out_dir or fresh_folder(spark, "forecast_service_run")
    daily = shared_daily_revenue(spark, folder)
    forecast.holt_winters(daily).write.mode("overwrite").parquet(f"{out}/holt_winters")
    hw = spark.read.parquet(f"{out}/holt_winters")
    accepted, rejected = _mae(spark, folder, hw, daily)
    accepted.write.mode("overwrite").parquet(f"{out}/model_mae")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    mae = spark.read.parquet(f"{out}/model_mae")
    forecast.model_winner(mae).write.mode("overwrite").parquet(f"{out}/model_winner")
    smoothed = series.with_sma(series.with_ema(daily, (7,)), SMA_WINDOW)
    answer = hw.join(smoothed.select("shop_id", "day", "sma", "ema_7"), ["shop_id", "day"], "left").select(
        "shop_id", "day", "kind", F.col("actual").alias("revenue"), "sma", "ema_7",
        F.when(F.col("kind") == "fitted", F.col("value")).alias("hw_fitted"),
        F.when(F.col("kind") == "forecast", F.col("value")).alias("hw_forecast"),
    )
    answer.write.mode("overwrite").parquet(f"{out}/answer")
    return spark.read.parquet(f"{out}/answer")


def feature_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the feature matrix, then its diagnostics and the EMA projection.

    Diagnostics read the written matrix, so they describe exactly the stored
    rows. Returns the written feature matrix.
    """
    out = out_dir or fresh_folder(spark, "feature_run")
    daily_revenue(spark, folder).write.mode("overwrite").parquet(f"{out}/daily_revenue")
    daily = spark.read.parquet(f"{out}/daily_revenue")
    series.feature_matrix(daily).write.mode("overwrite").parquet(f"{out}/feature_matrix")
    features = spark.read.parquet(f"{out}/feature_matrix")
    diagnostics.adf_test(features).write.mode("overwrite").parquet(f"{out}/adf_test")
    diagnostics.vif(features).write.mode("overwrite").parquet(f"{out}/vif")
    series.lag_correlation(features).write.mode("overwrite").parquet(f"{out}/lag_correlation")
    series.ema_forecast(series.with_ema(daily, (14,)), 14).write.mode("overwrite").parquet(f"{out}/ema_forecast")
    return features


def forecast_requests_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Answer every queued forecast request with its own horizon, smoothing span and season length.

    Refused requests and each model's error per request are written beside the answers.
    """
    out = out_dir or fresh_folder(spark, "forecast_requests_run")
    daily = shared_daily_revenue(spark, folder)
    requests = forecast.check_requests(tables.read_table(spark, folder, "forecast_requests"), daily)
    requests.filter("reason IS NOT NULL").write.mode("overwrite").parquet(f"{out}/refused")
    forecast.answer_requests(requests, daily, SMA_WINDOW).write.mode("overwrite").parquet(f"{out}/answers")
    answers = spark.read.parquet(f"{out}/answers")
    forecast.request_errors(answers).write.mode("overwrite").parquet(f"{out}/model_mae")
    return answers


def forecast_backtest_run(spark: SparkSession, folder: str, horizon: int = forecast.HORIZON, out_dir: str | None = None) -> DataFrame:
    """Forecast every past fortnight from the days before it.

    Each model's real error per shop and the shop's best model are written beside the forecasts.
    """
    out = out_dir or fresh_folder(spark, "forecast_backtest_run")
    forecast.backtest(shared_daily_revenue(spark, folder), horizon, SMA_WINDOW).write.mode("overwrite").parquet(f"{out}/forecasts")
    blocks = spark.read.parquet(f"{out}/forecasts")
    forecast.backtest_errors(blocks).write.mode("overwrite").parquet(f"{out}/model_mae")
    forecast.model_winner(spark.read.parquet(f"{out}/model_mae")).write.mode("overwrite").parquet(f"{out}/model_winner")
    return blocks
