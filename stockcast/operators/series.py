"""Demand time series analysis: patterns, trends, level shifts, autocorrelation, seasonality and spikes.

``weekly_demand`` is always the output of ``demand.calendar_week_demand``. A series runs from its first week through
``last_week``; most weeks have zero demand and are accounted for without being shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    explode,
    get,
    greatest,
    inline,
    lit,
    month,
    row_number,
    sequence,
    struct,
    trunc,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from stockcast.functions.dates import weeks_between
from stockcast.functions.numbers import (
    padded_sum_of_squares,
    round_for_comparison,
    total,
    zero_if_negligible,
)
from stockcast.operators.demand import (
    filter_series_lines,
    dense_quantities,
    fill_missing_weeks_with_history,
    weekly_runs,
)
from stockcast.schemas import SKU_WAREHOUSE_KEYS

# Thresholds from Syntetos, Boylan and Croston (2005), "On the categorization of demand patterns".
ADI_THRESHOLD = 1.32
CV_SQUARED_THRESHOLD = 0.49


def _age_in_weeks(last_week: dt.date) -> Column:
    return weeks_between("week_start", lit(last_week)).cast("long")


def classify_demand_patterns(weekly_demand: DataFrame, last_week: dt.date) -> DataFrame:
    """Classify each series by average demand interval (ADI) and squared coefficient of variation of demand size."""
    demand_size = when(col("quantity") > 0, col("quantity"))
    series_length = F.max(_age_in_weeks(last_week)) + 1
    series_stats = weekly_demand.groupBy(*SKU_WAREHOUSE_KEYS).agg(
        series_length.alias("weeks"),
        count(demand_size).alias("demand_weeks"),
        try_divide(series_length, count(demand_size)).alias("mean_interval"),
        try_divide(var_pop(demand_size), F.pow(avg(demand_size), 2)).alias(
            "size_variation"
        ),
    )
    is_frequent = round_for_comparison("mean_interval") < ADI_THRESHOLD
    is_stable = round_for_comparison("size_variation") < CV_SQUARED_THRESHOLD
    pattern = (
        when(col("demand_weeks") == 0, "none")
        .when(is_frequent & is_stable, "smooth")
        .when(is_frequent, "erratic")
        .when(is_stable, "intermittent")
        .otherwise("lumpy")
    )
    return series_stats.withColumn("pattern", pattern)


def fit_linear_trend(weekly_demand: DataFrame, last_week: dt.date) -> DataFrame:
    """Fit a least-squares line to each series of two or more weeks and forecast the next week."""
    series_length = F.max(_age_in_weeks(last_week)) + 1
    sums = weekly_demand.groupBy(*SKU_WAREHOUSE_KEYS).agg(
        series_length.alias("weeks"),
        F.sum("quantity").alias("quantity"),
        F.sum(col("quantity") * _age_in_weeks(last_week)).alias("aged_quantity"),
        padded_sum_of_squares("quantity", series_length).alias("quantity_squares"),
    )
    n = col("weeks").cast("double")
    mean_week_index = (n - 1) / 2
    cross_product_sum = mean_week_index * col("quantity") - col("aged_quantity")
    slope = cross_product_sum / (n * (n * n - 1) / 12)
    intercept = col("quantity") / n - slope * mean_week_index
    return sums.filter(n >= 2).select(
        *SKU_WAREHOUSE_KEYS,
        "weeks",
        zero_if_negligible(slope).alias("slope"),
        zero_if_negligible(intercept).alias("intercept"),
        zero_if_negligible(greatest(intercept + slope * n, lit(0.0))).alias(
            "next_week_quantity"
        ),
        zero_if_negligible(
            try_divide(slope * cross_product_sum, col("quantity_squares"))
        ).alias("r2"),
    )


def detect_level_shifts(
    weekly_demand: DataFrame,
    last_week: dt.date,
    min_segment_weeks: int = 8,
    min_r2: float = 0.25,
) -> DataFrame:
    """Return the series whose mean shifted up or down, with the first week at the new level.

    Selects the change point that explains the most variance, with at least ``min_segment_weeks`` weeks on each side.
    It is reported if its R-squared is at least ``min_r2``, since history from before such a shift biases forecasts.
    """
    series_window = Window.partitionBy(*SKU_WAREHOUSE_KEYS).orderBy("week_start")
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    series_length = F.max(_age_in_weeks(last_week)).over(full_window) + 1
    stat_exprs = {
        "overall": F.sum("quantity").over(full_window),
        "variance": padded_sum_of_squares("quantity", series_length, full_window)
        / series_length,
    }
    dense_weeks = fill_missing_weeks_with_history(weekly_demand, last_week, stat_exprs)
    n_before = col("earlier_weeks")
    n_after = _age_in_weeks(last_week) + 1
    mean_before = try_divide("earlier", n_before)
    mean_after = (col("overall") - col("earlier")) / n_after
    explained_variance = (
        F.pow((mean_after - mean_before) / (n_before + n_after), 2) * n_before * n_after
    )
    candidates = dense_weeks.filter(
        (n_before >= min_segment_weeks)
        & (n_after >= min_segment_weeks)
        & (col("variance") > 0)
    ).select(
        *SKU_WAREHOUSE_KEYS,
        "week_start",
        mean_before.alias("mean_before"),
        mean_after.alias("mean_after"),
        try_divide(explained_variance, "variance").alias("r2"),
    )
    rank_window = Window.partitionBy(*SKU_WAREHOUSE_KEYS).orderBy(
        round_for_comparison("r2").desc(), "week_start"
    )
    ranked = candidates.filter(col("r2") >= min_r2 - 1e-9).withColumn(
        "rank", row_number().over(rank_window)
    )
    return ranked.filter("rank = 1").drop("rank")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def autocorrelation(
    weekly_demand: DataFrame, last_week: dt.date, lags: Sequence[int] = (1, 2, 7, 52)
) -> DataFrame:
    """Compute each series' autocorrelation at the ``lags`` shorter than its length; null for a constant series."""
    mean = _array_sum(col("runs.quantity")) / col("weeks")
    series = weekly_runs(weekly_demand, last_week).select(
        *SKU_WAREHOUSE_KEYS,
        "weeks",
        mean.alias("mean"),
        dense_quantities(col("runs")).alias("quantities"),
    )
    # The explode and re-aggregation run within one task and one whole-stage codegen loop.
    exploded = series.withColumn(
        "step", explode(sequence(lit(0), col("weeks").cast("int") - 1))
    )

    def deviation(lag: int) -> Column:
        return get("quantities", col("step") - lag) - col("mean")

    sums = exploded.groupBy(*SKU_WAREHOUSE_KEYS, "weeks").agg(
        when(
            F.min(deviation(0)) < F.max(deviation(0)),
            F.sum(deviation(0) * deviation(0)),
        ).alias("squares"),
        array(
            *[
                struct(
                    lit(lag).alias("lag_weeks"),
                    F.sum(deviation(0) * deviation(lag)).alias("products"),
                )
                for lag in lags
            ]
        ).alias("lags"),
    )
    per_lag = sums.select("*", inline("lags")).filter(col("weeks") > col("lag_weeks"))
    correlation = zero_if_negligible(try_divide("products", "squares"))
    return per_lag.select(
        *SKU_WAREHOUSE_KEYS, "lag_weeks", "weeks", correlation.alias("autocorrelation")
    )


def aggregate_monthly_sku_demand(sales: DataFrame, end_date: dt.date) -> DataFrame:
    """Sum ``quantity`` per SKU and ``month_start`` across warehouses, for lines dated on or before ``end_date``."""
    order_lines = filter_series_lines(sales, ["sku_id"]).filter(
        col("order_date") <= end_date
    )
    lines_by_sku_month = order_lines.groupBy(
        "sku_id", trunc("order_date", "month").alias("month_start")
    )
    return lines_by_sku_month.agg(total("order_quantity").alias("quantity"))


def seasonal_index(monthly_demand: DataFrame) -> DataFrame:
    """Compute each calendar month's mean quantity relative to the SKU's average month.

    ``monthly_demand`` is the output of ``aggregate_monthly_sku_demand``.
    """
    monthly_means = monthly_demand.groupBy(
        "sku_id", month("month_start").alias("month")
    ).agg(count("*").alias("years"), avg("quantity").alias("mean_quantity"))
    monthly_means = monthly_means.withColumn(
        "level", avg("mean_quantity").over(Window.partitionBy("sku_id"))
    )
    index = when(col("level") > 1e-9, col("mean_quantity") / col("level"))
    return monthly_means.withColumn("seasonal_index", index).drop("level")


def demand_spikes(sku_weeks: DataFrame, baseline_weeks: int = 3) -> DataFrame:
    """Find weeks where a SKU's demand exceeds the total of the previous ``baseline_weeks``, all of which had demand."""
    baseline_window = (
        Window.partitionBy("sku_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * baseline_weeks, -7)
    )
    demand_weeks = sku_weeks.filter(col("quantity") > 0).withColumns(
        {
            "earlier_weeks": count("*").over(baseline_window),
            "earlier_quantity": F.sum("quantity").over(baseline_window),
        }
    )
    spikes = demand_weeks.filter(
        (col("earlier_weeks") == baseline_weeks)
        & (col("quantity") > col("earlier_quantity"))
    )
    baseline = col("earlier_quantity") / baseline_weeks
    return spikes.select(
        "sku_id",
        "week_start",
        "quantity",
        baseline.alias("baseline"),
        (col("quantity") / baseline).alias("ratio"),
    )
