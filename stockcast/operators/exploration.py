"""Aggregates for exploratory sales analysis: trend, seasonality, weekdays, customers and warehouses.

All are derived from ``aggregate_daily_sales``, so a full report needs only one scan of the order lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    dayname,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    month,
    sequence,
    struct,
    try_divide,
    try_element_at,
    weekday,
    year,
)

from stockcast.functions.dates import (
    calendar_parts,
    month_name,
    numbered_month_name,
    year_month_label,
)
from stockcast.functions.numbers import sum_money, total
from stockcast.operators.splits import date_split_label

# Upper axis limit of a chart, as a multiple of its tallest bar.
AXIS_HEADROOM = 1.25
PREVIEW_ROWS = 5


def with_calendar(sales: DataFrame) -> DataFrame:
    """Add the calendar attributes of ``order_date`` to every line."""
    return sales.withColumns(calendar_parts("order_date"))


def preview(sales: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the earliest order lines. DataFrames have no inherent row order, so the other columns break ties."""
    return sales.orderBy(*map(asc_nulls_last, ["order_date", *sales.columns])).limit(
        num_rows
    )


def aggregate_daily_sales(
    sales: DataFrame, dimensions: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``quantity``, ``revenue`` and the count of non-null quantities by day and ``dimensions``."""
    return sales.groupBy("order_date", *dimensions).agg(
        total("order_quantity").alias("quantity"),
        count("order_quantity").alias("quantified_lines"),
        sum_money("revenue").alias("revenue"),
    )


def _sum_dated_quantity(daily_sales: DataFrame, *keys: Column | str) -> DataFrame:
    return (
        daily_sales.filter(isnotnull("order_date"))
        .groupBy(*keys)
        .agg(F.sum("quantity").alias("quantity"))
    )


def monthly_trend(daily_sales: DataFrame) -> DataFrame:
    """Sum quantity per year and month."""
    monthly = _sum_dated_quantity(
        daily_sales,
        year("order_date").alias("year"),
        month("order_date").alias("month"),
    )
    return monthly.select(
        "year", "month", year_month_label("year", "month").alias("label"), "quantity"
    )


def seasonal_profile(daily_sales: DataFrame) -> DataFrame:
    """Average each calendar month's total quantity over the years in which it had sales."""
    grouped = monthly_trend(daily_sales).groupBy(
        "month", numbered_month_name("month").alias("label")
    )
    return grouped.agg(avg("quantity").alias("quantity"))


def weekday_profile(daily_sales: DataFrame) -> DataFrame:
    """Compute the mean quantity per order line for each day of the week."""
    grouped = daily_sales.filter(isnotnull("order_date")).groupBy(
        weekday("order_date").alias("day_of_week"), dayname("order_date").alias("label")
    )
    return grouped.agg(
        try_divide(F.sum("quantity"), F.sum("quantified_lines")).alias("quantity")
    )


def aggregate_by_dimension(daily_sales: DataFrame, dimension: str) -> DataFrame:
    """Sum quantity and revenue for each non-null value of ``dimension``."""
    grouped = daily_sales.filter(isnotnull(dimension)).groupBy(
        col(dimension).alias("label")
    )
    return grouped.agg(
        F.sum("quantity").alias("quantity"), sum_money("revenue").alias("revenue")
    )


def aggregate_daily_by_split(daily_sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """Sum quantity per day and label each day with its train/test ``split``."""
    daily_totals = _sum_dated_quantity(
        daily_sales, date_split_label(cutoff).alias("split"), "order_date"
    )
    return daily_totals.select(
        "split",
        "order_date",
        col("order_date").cast("string").alias("label"),
        "quantity",
    )


def chart_bounds(daily_sales: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute the upper limits of the quantity and revenue axes for each dimension's bar chart."""
    unpivoted = daily_sales.unpivot(
        ["quantity", "revenue"], list(dimensions), "dimension", "label"
    ).dropna(subset="label")
    label_totals = unpivoted.groupBy("dimension", "label").agg(
        F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue")
    )
    return label_totals.groupBy("dimension").agg(
        (F.max("quantity") * AXIS_HEADROOM).alias("quantity_bound"),
        (F.max("revenue") * AXIS_HEADROOM).alias("revenue_bound"),
    )


def year_over_year(trend: DataFrame) -> DataFrame:
    """Compare each month of ``monthly_trend`` with the same month of the previous year.

    The result has every combination of observed year and observed month; quantity is null for months with no sales.
    """
    yearly = trend.groupBy("year").agg(
        map_from_entries(collect_list(struct("month", "quantity"))).alias("totals")
    )
    grid = yearly.withColumn("month", explode(sequence(lit(1), lit(12))))
    grid = grid.withColumn("quantity", try_element_at("totals", col("month")))
    window = Window.partitionBy("month").orderBy("year")
    comparison = grid.withColumns(
        {
            "previous_quantity": F.max("quantity").over(window.rangeBetween(-1, -1)),
            "years_with_month": count("quantity").over(Window.partitionBy("month")),
        }
    )
    return comparison.filter(col("years_with_month") > 0).select(
        "year",
        "month",
        month_name("month").alias("month_label"),
        "quantity",
        "previous_quantity",
        try_divide("quantity", "previous_quantity").alias("ratio"),
    )


def month_by_year(trend: DataFrame) -> DataFrame:
    """Pivot monthly quantities to one row per month and one column per year."""
    return (
        trend.groupBy("month", month_name("month").alias("month_label"))
        .pivot("year")
        .sum("quantity")
    )
