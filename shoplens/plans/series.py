"""Daily revenue series and feature reports, as functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import series
from shoplens.plans.sales import clean_lines
from shoplens.sources.storage import ensure_checkpoint_dir


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return series.daily_revenue(clean_lines(spark, folder))


def shared_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The daily series saved once, for reports that read it in several branches."""
    ensure_checkpoint_dir(spark)
    return daily_revenue(spark, folder).checkpoint(eager=True)


def ema(spark: SparkSession, folder: str) -> DataFrame:
    return series.with_ema(daily_revenue(spark, folder))


def ema_forecast(spark: SparkSession, folder: str, span: int = 14) -> DataFrame:
    return series.ema_forecast(series.with_ema(daily_revenue(spark, folder), (span,)), span)


def normalization(spark: SparkSession, folder: str) -> DataFrame:
    return series.with_normalization(daily_revenue(spark, folder))


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    return series.with_calendar(daily_revenue(spark, folder)).drop("revenue")


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    return series.with_lags(daily_revenue(spark, folder))


def rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    return series.with_rolling(daily_revenue(spark, folder)).drop("revenue")


def sma(spark: SparkSession, folder: str, window: int = 7) -> DataFrame:
    return series.with_sma(daily_revenue(spark, folder), window)


def differencing(spark: SparkSession, folder: str) -> DataFrame:
    return series.with_differences(daily_revenue(spark, folder))


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return series.feature_matrix(daily_revenue(spark, folder))


def shared_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The feature matrix saved once, for reports that read it in several branches."""
    ensure_checkpoint_dir(spark)
    return feature_matrix(spark, folder).checkpoint(eager=True)


def lag_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return series.lag_correlation(shared_feature_matrix(spark, folder))


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    return series.weekday_profile(feature_matrix(spark, folder))


def series_tail(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    return series.series_tail(daily_revenue(spark, folder), n)
