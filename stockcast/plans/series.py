"""Analysis and smoothing queries for individual demand time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcast.jobs import reports
from stockcast.models import smoothing
from stockcast.operators import series, stock
from stockcast.operators.demand import calendar_week_demand
from stockcast.plans.calendar import AS_OF_DATE, LAST_MONTH, LAST_WEEK
from stockcast.runtime import new_scratch_path
from stockcast.sources.datasets import load


def _load_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_week_demand(load(spark, data_dir, "order_lines"), LAST_WEEK)


def _load_monthly_sku_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.aggregate_monthly_sku_demand(
        load(spark, data_dir, "order_lines"), AS_OF_DATE
    )


def demand_pattern_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each SKU-warehouse pair's demand as smooth, erratic, intermittent or lumpy."""
    return series.classify_demand_patterns(
        _load_weekly_demand(spark, data_dir), LAST_WEEK
    )


def demand_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand autocorrelation per SKU-warehouse pair at the models' lags and a one-year lag."""
    return series.autocorrelation(_load_weekly_demand(spark, data_dir), LAST_WEEK)


def demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to weekly demand per SKU-warehouse pair to identify growing and declining products."""
    return series.fit_linear_trend(_load_weekly_demand(spark, data_dir), LAST_WEEK)


def demand_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKU-warehouse pairs with a level shift in weekly demand, and the week of each shift."""
    return series.detect_level_shifts(_load_weekly_demand(spark, data_dir), LAST_WEEK)


def sku_seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal index per SKU and calendar month."""
    return series.seasonal_index(_load_monthly_sku_demand(spark, data_dir))


def sku_season_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SKUs into five clusters by yearly seasonality so similar SKUs can be planned together."""
    return reports.cluster_skus_by_seasonality(
        load(spark, data_dir, "order_lines"), new_scratch_path(spark, "season-clusters")
    )


def seasonal_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual monthly sales with the values fitted from SKU, warehouse and seasonal factors."""
    return reports.decompose_demand(
        load(spark, data_dir, "order_lines"), new_scratch_path(spark, "factors")
    )


def exponential_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's demand by exponential smoothing, using the best-fit alpha per SKU-warehouse pair."""
    return smoothing.exponential_smoothing(
        _load_weekly_demand(spark, data_dir), LAST_WEEK
    )


def intermittent_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast weekly demand per SKU-warehouse pair from smoothed demand sizes and intervals (Croston's method)."""
    return smoothing.intermittent_demand(_load_weekly_demand(spark, data_dir))


def seasonal_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next twelve months with Holt-Winters smoothing for each SKU with enough history."""
    return smoothing.seasonal_smoothing(
        _load_monthly_sku_demand(spark, data_dir), LAST_MONTH
    )


def warehouse_seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate ``seasonal_smoothing_forecast`` across the warehouses that sell each SKU."""
    forecast_df = seasonal_smoothing_forecast(spark, data_dir)
    return stock.allocate_to_warehouses(
        forecast_df, load(spark, data_dir, "order_lines"), AS_OF_DATE
    )
