"""Aggregate order lines into demand time series, one per SKU-warehouse pair.

Every operator first aggregates lines by day, week or month. Partial aggregation runs before the
shuffle, so a series has at most one row per period, however many lines a high-volume SKU has.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_add,
    explode,
    flatten,
    isnotnull,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from stockcast.functions.dates import period_parts, week_start, weeks_between
from stockcast.functions.numbers import total
from stockcast.schemas import SKU_WAREHOUSE_KEYS


@dataclass(frozen=True)
class Grain:
    """The time granularity of a forecast and its associated features.

    A weekly period is keyed by calendar year, calendar month and ISO week, so a week that spans two months
    is split into two periods.
    """

    name: str
    period: tuple[str, ...]
    lags: tuple[int, ...]
    rolling_rows: int = 3

    @property
    def lag_columns(self) -> list[str]:
        return [f"lag_{lag}" for lag in self.lags]

    @property
    def rolling_column(self) -> str:
        return f"rolling_avg_{self.rolling_rows}_{self.name}s"

    @property
    def leaking_columns(self) -> tuple[str, str]:
        """Features that include the current period, and therefore leak the label, unless built leak-free."""
        return self.rolling_column, "cumulative_sum"

    @property
    def history_columns(self) -> list[str]:
        """Quantity features: the lags, rolling average and cumulative sum."""
        return [*self.lag_columns, self.rolling_column, "cumulative_sum"]


WEEKLY = Grain("week", ("year", "month", "week"), lags=(1, 2, 7))
MONTHLY = Grain("month", ("year", "month"), lags=(1, 2))
GRAINS = {grain.name: grain for grain in (WEEKLY, MONTHLY)}


def filter_series_lines(
    sales: DataFrame, keys: Sequence[str] = SKU_WAREHOUSE_KEYS
) -> DataFrame:
    """Keep the order lines whose ``keys`` and ``order_date`` are all non-null."""
    for name in (*keys, "order_date"):
        sales = sales.filter(isnotnull(name))
    return sales


def select_period_lines(sales: DataFrame, grain: Grain) -> DataFrame:
    """Select the SKU, warehouse, period and ``order_quantity`` of each line that belongs to a series."""
    parts = period_parts("order_date")
    return filter_series_lines(sales).select(
        *SKU_WAREHOUSE_KEYS,
        *[parts[name].alias(name) for name in grain.period],
        "order_quantity",
    )


def period_demand(sales: DataFrame, grain: Grain) -> DataFrame:
    """Aggregate ``order_quantity`` and ``line_count`` per SKU, warehouse and period, omitting periods with no sales."""
    grouped = select_period_lines(sales, grain).groupBy(
        *SKU_WAREHOUSE_KEYS, *grain.period
    )
    return grouped.agg(
        total("order_quantity").alias("order_quantity"), count("*").alias("line_count")
    )


def daily_demand(sales: DataFrame) -> DataFrame:
    """Return total ``quantity`` per SKU, warehouse and ``order_date``, omitting days with no sales."""
    return (
        filter_series_lines(sales)
        .groupBy(*SKU_WAREHOUSE_KEYS, "order_date")
        .agg(total("order_quantity").alias("quantity"))
    )


def trailing_demand(
    sales: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Return ``daily_demand`` with rolling sums over the last ``window_days`` calendar days, current day included."""
    window = Window.partitionBy(*SKU_WAREHOUSE_KEYS).orderBy(unix_date("order_date"))
    totals = {
        f"quantity_{days}d": F.sum("quantity").over(window.rangeBetween(1 - days, 0))
        for days in window_days
    }
    return daily_demand(sales).withColumns(totals)


def calendar_week_demand(sales: DataFrame, last_week: dt.date) -> DataFrame:
    """Return total ``quantity`` per SKU, warehouse and calendar week with sales, through ``last_week`` (a Monday)."""
    if last_week.weekday() != 0:
        raise ValueError(
            f"the last week must be given by its Monday, not {last_week:%A %Y-%m-%d}"
        )
    lines = filter_series_lines(sales).filter(
        col("order_date") < last_week + dt.timedelta(weeks=1)
    )
    grouped = lines.groupBy(
        *SKU_WAREHOUSE_KEYS, week_start("order_date").alias("week_start")
    )
    return grouped.agg(total("order_quantity").alias("quantity"))


def weeks_until_next(last_week: dt.date) -> Column:
    """Count the weeks from a ``calendar_week_demand`` row to the next in its series, or to the end of ``last_week``."""
    next_week_start = lead("week_start").over(
        Window.partitionBy(*SKU_WAREHOUSE_KEYS).orderBy("week_start")
    )
    return weeks_between(
        "week_start", coalesce(next_week_start, lit(last_week + dt.timedelta(weeks=1)))
    )


def explode_spans(spans: DataFrame) -> DataFrame:
    """Explode each row into ``span`` weekly rows, with the week offset as ``step`` and zero quantity after step 0."""
    exploded = spans.withColumn("step", explode(sequence(lit(0), col("span") - 1)))
    step = col("step")
    quantity = when(step == 0, col("quantity")).otherwise(0.0)
    return exploded.withColumns(
        {"week_start": date_add("week_start", step * 7), "quantity": quantity}
    )


def fill_missing_weeks(weekly_df: DataFrame, last_week: dt.date) -> DataFrame:
    """Zero-fill the missing weeks in ``calendar_week_demand``, from each series' first week through ``last_week``.

    Each row generates the gap that follows it, so no calendar join is needed and the result stays
    partitioned by SKU and warehouse.
    """
    return explode_spans(
        weekly_df.withColumn("span", weeks_until_next(last_week))
    ).select(*SKU_WAREHOUSE_KEYS, "week_start", "quantity")


def fill_missing_weeks_with_history(
    weekly_df: DataFrame, last_week: dt.date, forward_fill_cols: Mapping[str, Column]
) -> DataFrame:
    """Like ``fill_missing_weeks``, but add the count (``earlier_weeks``) and total (``earlier``) of prior weeks.

    ``forward_fill_cols`` are computed on the weeks with sales and forward-filled over the gap that follows each.
    Window functions run before the zero-filled weeks (most rows) are added, so those are never sorted or buffered.
    """
    window = Window.partitionBy(*SKU_WAREHOUSE_KEYS).orderBy("week_start")
    history_cols = {
        "span": weeks_until_next(last_week),
        "first_week": F.min("week_start").over(window),
        "before": F.sum("quantity").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "through": F.sum("quantity").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    }
    return explode_spans(
        weekly_df.withColumns({**history_cols, **forward_fill_cols})
    ).select(
        *SKU_WAREHOUSE_KEYS,
        "week_start",
        "quantity",
        weeks_between("first_week", "week_start").alias("earlier_weeks"),
        when(col("step") == 0, col("before"))
        .otherwise(col("through"))
        .alias("earlier"),
        *forward_fill_cols,
    )


def runs(time_col: str) -> Column:
    """Aggregate a series into a time-ordered array of (``time_col``, ``quantity``, ``span``) structs."""
    return sort_array(collect_list(struct(time_col, "quantity", "span")))


def dense_quantities(series: Column) -> Column:
    """Expand ``runs`` into a dense array of quantities, with zeros for periods with no sales."""
    return flatten(
        transform(
            series,
            lambda run: concat(
                array(run.quantity), array_repeat(lit(0.0), run.span - 1)
            ),
        )
    )


def weekly_runs(weekly_df: DataFrame, last_week: dt.date) -> DataFrame:
    """Aggregate ``calendar_week_demand`` to one row per series: its ``runs`` and the number of ``weeks`` they cover."""
    spans = weekly_df.withColumn("span", weeks_until_next(last_week))
    return spans.groupBy(*SKU_WAREHOUSE_KEYS).agg(
        runs("week_start").alias("runs"), F.sum("span").alias("weeks")
    )
