"""Feature engineering queries that build model training tables from order lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, map_from_arrays

from stockcast.jobs import reports
from stockcast.jobs.backtesting import build_holdout_split
from stockcast.models import drift
from stockcast.models.encoding import FeatureLayout
from stockcast.operators import cleaning, demand, features
from stockcast.operators.demand import MONTHLY, WEEKLY, Grain
from stockcast.operators.ordering import add_global_row_number
from stockcast.plans.calendar import LAST_WEEK, NEXT_MONTH, NEXT_WEEK
from stockcast.runtime import materialize, run_concurrently, new_scratch_path
from stockcast.schemas import SKU_WAREHOUSE_KEYS
from stockcast.sources.datasets import load, load_sales_and_inventory


def weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order quantity by SKU, warehouse and week, as used by the weekly models."""
    return demand.period_demand(load(spark, data_dir, "order_lines"), WEEKLY)


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order quantity by SKU, warehouse and month, as used by the monthly models."""
    return demand.period_demand(load(spark, data_dir, "order_lines"), MONTHLY)


def dense_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand per SKU, warehouse and complete calendar week, zero-filling weeks without sales."""
    return demand.fill_missing_weeks(
        demand.calendar_week_demand(load(spark, data_dir, "order_lines"), LAST_WEEK),
        LAST_WEEK,
    )


def trailing_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per SKU and warehouse with trailing 7-day and 28-day totals."""
    return demand.trailing_demand(load(spark, data_dir, "order_lines"))


def weekly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly training table with lags, rolling mean and cumulative sum per SKU and warehouse."""
    return features.build_training_table(load(spark, data_dir, "order_lines"), WEEKLY)


def monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly training table with lags, rolling mean and cumulative sum per SKU and warehouse."""
    return features.build_training_table(load(spark, data_dir, "order_lines"), MONTHLY)


def weekly_features_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly features from prior calendar weeks only, to avoid target leakage."""
    weekly_df = demand.calendar_week_demand(
        load(spark, data_dir, "order_lines"), LAST_WEEK
    )
    return features.build_calendar_training_table(weekly_df, LAST_WEEK)


def forecast_input_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build next week's forecast input, with each row's role set to ``train``, ``score`` or ``unused``."""
    return features.build_forecast_input(
        *load_sales_and_inventory(spark, data_dir), NEXT_WEEK
    )


def forecast_input_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build next month's forecast input, with each row's role set to ``train``, ``score`` or ``unused``."""
    return features.build_forecast_input(
        *load_sales_and_inventory(spark, data_dir), NEXT_MONTH
    )


def encoded_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly training table as a label and a feature array, with the warehouse one-hot encoded."""
    return reports.export_feature_matrix(
        load(spark, data_dir, "order_lines"), WEEKLY, new_scratch_path(spark, "matrix")
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly training table as a label and a feature array, with the warehouse one-hot encoded."""
    return reports.export_feature_matrix(
        load(spark, data_dir, "order_lines"), MONTHLY, new_scratch_path(spark, "matrix")
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each monthly training row's warehouse, using a map because names may differ only in case."""
    features_df = materialize(monthly_features(spark, data_dir))
    indicators = FeatureLayout.fit(features_df, MONTHLY).indicators()
    indicator_map = map_from_arrays(
        lit(list(indicators)), array(*indicators.values())
    ).cast("map<string,double>")
    return features_df.select(
        *SKU_WAREHOUSE_KEYS, *MONTHLY.period, indicator_map.alias("indicators")
    )


def encode_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory with vendor, warehouse and units one-hot encoded in sparse form."""
    return reports.export_indicators(
        load(spark, data_dir, "inventory"),
        "sku_id",
        new_scratch_path(spark, "indicators"),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the weekly model's training data and the planning export."""
    planning_df = cleaning.clean_export(
        load(spark, data_dir, "prediction_export"), cleaning.PLANNING_SPEC
    )
    return drift.feature_drift(
        weekly_features(spark, data_dir), planning_df, WEEKLY.history_columns
    )


def backtest_split_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chronological position, split and validation fold of each weekly and monthly feature row."""

    def build_split_assignments(grain: Grain) -> DataFrame:
        split_df = build_holdout_split(load(spark, data_dir, "order_lines"), grain).rows
        return split_df.select(
            lit(grain.name).alias("grain"),
            "position",
            *SKU_WAREHOUSE_KEYS,
            *grain.period,
            "split",
            "fold",
        )

    weekly_df, monthly_df = run_concurrently(
        spark,
        [
            partial(build_split_assignments, WEEKLY),
            partial(build_split_assignments, MONTHLY),
        ],
    )
    return weekly_df.unionByName(monthly_df, allowMissingColumns=True)


def split_by_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly training table with each row's position and 75/25 train/test assignment."""
    return build_holdout_split(load(spark, data_dir, "order_lines"), WEEKLY).rows.drop(
        "fold"
    )


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly training set with each row's position and validation fold."""
    return build_holdout_split(
        load(spark, data_dir, "order_lines"), MONTHLY
    ).train.drop("split")


def sort_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a global row number to weekly demand, ordered by period, SKU and warehouse."""
    numbered_df, _ = add_global_row_number(
        weekly_demand(spark, data_dir), [*WEEKLY.period, *SKU_WAREHOUSE_KEYS]
    )
    return numbered_df


def split_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly demand with each row's ``role`` in next week's forecast."""
    return weekly_demand(spark, data_dir).withColumn("role", features.role(NEXT_WEEK))


def split_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly demand with each row's ``role`` in next month's forecast."""
    return monthly_demand(spark, data_dir).withColumn("role", features.role(NEXT_MONTH))


def _build_weekly_window_features(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    features_df = features.add_window_features(weekly_demand(spark, data_dir), WEEKLY)
    return features_df.select(
        *SKU_WAREHOUSE_KEYS, *WEEKLY.period, features.LABEL_COLUMN, *columns
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly demand with lag features, which are null at the start of a series."""
    return _build_weekly_window_features(spark, data_dir, *WEEKLY.lag_columns)


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly demand with the mean of the current and two preceding rows, null until the window is full."""
    return _build_weekly_window_features(spark, data_dir, WEEKLY.rolling_column)


def cumulative_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly demand with the cumulative quantity per SKU and warehouse."""
    return _build_weekly_window_features(spark, data_dir, "cumulative_sum")


def drop_warmup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly demand rows that have enough prior history for training."""
    return weekly_features(spark, data_dir).drop(*WEEKLY.history_columns)


def forecast_scaffold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build next week's placeholder order line for each inventory row."""
    return features.build_placeholder_rows(
        load(spark, data_dir, "inventory"), NEXT_WEEK
    )


def union_history_scaffold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the order lines, labelled by week, with next week's placeholder rows."""
    return features.append_placeholder_rows(
        *load_sales_and_inventory(spark, data_dir), NEXT_WEEK
    )


def impute_zero_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute zero quantities in order lines and placeholders with the mean line quantity per SKU and warehouse."""
    return features.impute_zero_quantities(union_history_scaffold(spark, data_dir))
