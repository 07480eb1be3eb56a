"""Feature engineering for the tree models: lags, a rolling mean and a cumulative sum per series."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    get,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from stockcast.functions.dates import period_parts
from stockcast.functions.numbers import null_to_zero, total
from stockcast.operators.demand import (
    GRAINS,
    WEEKLY,
    Grain,
    fill_missing_weeks_with_history,
    period_demand,
    select_period_lines,
)
from stockcast.operators.skew import skew_aware_left_join
from stockcast.runtime import materialize_as_parquet
from stockcast.schemas import SKU_WAREHOUSE_KEYS

LABEL_COLUMN = "order_quantity"


@dataclass(frozen=True)
class Target:
    """The week or month to forecast."""

    period: str
    year: int
    month: int
    week: int | None = None

    def __post_init__(self) -> None:
        if self.period not in GRAINS:
            raise ValueError(f"period must be 'week' or 'month', not {self.period!r}")
        limits = {"year": dt.MAXYEAR, "month": 12, "week": 53}
        for name, value in self.parts.items():
            if not isinstance(value, int) or not 1 <= value <= limits[name]:
                raise ValueError(
                    f"a {self.period}ly forecast needs a {name} from 1 to {limits[name]}, not {value!r}"
                )

    @property
    def grain(self) -> Grain:
        return GRAINS[self.period]

    @property
    def parts(self) -> dict[str, int]:
        """Mapping of each period column name to its value for this period."""
        return {name: getattr(self, name) for name in self.grain.period}

    def days(self) -> list[dt.date]:
        """Return the dates in the period. A week only includes the dates within its month."""
        month_start = dt.date(self.year, self.month, 1)
        month_days = [
            day
            for offset in range(31)
            if (day := month_start + dt.timedelta(days=offset)).month == self.month
        ]
        return [
            day
            for day in month_days
            if self.period == "month" or day.isocalendar().week == self.week
        ]

    def columns(self) -> list[Column]:
        """Return the period values as literal columns."""
        return [lit(value).alias(name) for name, value in self.parts.items()]

    def is_later_than_row(self) -> Column:
        """Return a predicate that is true for rows before this period."""
        return struct(*self.grain.period) < struct(*self.columns())


def add_window_features(
    demand: DataFrame,
    grain: Grain,
    leak_free: bool = False,
    quantity_col: str = LABEL_COLUMN,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add the grain's lags, rolling mean and cumulative sum. Lags are row-based, so they skip missing periods.

    By default the mean and the sum include the current row and therefore leak the label. With
    ``leak_free`` they end at the previous row. A feature is null until the series has enough history.
    """
    series_window = Window.partitionBy(*SKU_WAREHOUSE_KEYS).orderBy(
        *(order_by or grain.period)
    )
    min_lag = 1 if leak_free else 0
    rolling_lags = range(min_lag, min_lag + grain.rolling_rows)
    lag_exprs = {
        f"lag_{lag}": F.lag(quantity_col, lag).over(series_window)
        for lag in sorted({*grain.lags, *rolling_lags})
    }
    cumulative_sum = F.sum(quantity_col).over(
        series_window.rowsBetween(Window.unboundedPreceding, -min_lag)
    )
    return demand.withColumns({**lag_exprs, "cumulative_sum": cumulative_sum}).select(
        *demand.columns,
        *grain.lag_columns,
        (sum(col(f"lag_{lag}") for lag in rolling_lags) / grain.rolling_rows).alias(
            grain.rolling_column
        ),
        "cumulative_sum",
    )


def drop_warmup(features: DataFrame, grain: Grain) -> DataFrame:
    """Drop the warm-up rows at the start of each series, where a history feature is still null."""
    return features.dropna(subset=grain.history_columns)


def build_training_table(
    sales: DataFrame, grain: Grain, leak_free: bool = False
) -> DataFrame:
    """Build the label and features for each SKU-warehouse pair and period with sales."""
    return drop_warmup(
        add_window_features(
            period_demand(sales, grain).drop("line_count"), grain, leak_free
        ),
        grain,
    )


def build_calendar_training_table(
    weekly_demand: DataFrame, last_week: dt.date
) -> DataFrame:
    """Build the label (``quantity``) and leak-free features per SKU-warehouse pair and calendar week.

    Features reflect what is known at forecast time: a week without sales counts as 0, and only prior
    weeks' demand is used. ``weekly_demand`` is the output of ``demand.calendar_week_demand``.
    """
    series_window = Window.partitionBy(*SKU_WAREHOUSE_KEYS).orderBy("week_start")
    max_lag = max(WEEKLY.lags)
    lag_exprs = {
        f"{name}_{offset}": (
            F.lag(name, offset).over(series_window) if offset else col(name)
        )
        for offset in range(max_lag + 1)
        for name in ("week_start", "quantity")
    }

    def get_lagged_quantity(lag: int) -> Column:
        lagged_week = date_sub("week_start", 7 * lag)
        candidates = [
            when(col(f"week_start_{offset}") == lagged_week, col(f"quantity_{offset}"))
            for offset in range(lag + 1)
        ]
        return coalesce(*candidates, lit(0.0))

    rolling_mean = (
        sum(get_lagged_quantity(lag + 1) for lag in range(WEEKLY.rolling_rows))
        / WEEKLY.rolling_rows
    )
    return (
        fill_missing_weeks_with_history(weekly_demand, last_week, lag_exprs)
        .filter(col("earlier_weeks") >= max_lag)
        .select(
            *SKU_WAREHOUSE_KEYS,
            "week_start",
            *[part.alias(name) for name, part in period_parts("week_start").items()],
            "quantity",
            *[
                get_lagged_quantity(lag).alias(name)
                for lag, name in zip(WEEKLY.lags, WEEKLY.lag_columns)
            ],
            rolling_mean.alias(WEEKLY.rolling_column),
            col("earlier").alias("cumulative_sum"),
        )
    )


def build_placeholder_rows(pairs: DataFrame, target: Target) -> DataFrame:
    """Build a zero-quantity line in the target period for each row of ``pairs``, so each has a row to score."""
    return pairs.dropna(subset=SKU_WAREHOUSE_KEYS).select(
        *SKU_WAREHOUSE_KEYS, *target.columns(), lit(0.0).alias(LABEL_COLUMN)
    )


def append_placeholder_rows(
    sales: DataFrame, inventory: DataFrame, target: Target
) -> DataFrame:
    """Union the sales history with one placeholder per inventory row."""
    return select_period_lines(sales, target.grain).unionByName(
        build_placeholder_rows(inventory, target)
    )


def impute_zero_quantities(order_lines: DataFrame) -> DataFrame:
    """Replace zero quantities with the SKU-warehouse mean (zeros included). Only zero-quantity lines are joined."""
    is_zero = col(LABEL_COLUMN).eqNullSafe(0)
    join_key = struct(*SKU_WAREHOUSE_KEYS).alias("pair")
    means = (
        order_lines.groupBy(join_key)
        .agg(avg(LABEL_COLUMN).alias(LABEL_COLUMN), count_if(is_zero).alias("zeros"))
        .filter("zeros > 0")
    )
    zero_lines = order_lines.filter(is_zero).drop(LABEL_COLUMN)
    imputed = skew_aware_left_join(
        zero_lines.select("*", join_key),
        materialize_as_parquet(means),
        "pair",
        "zeros",
        struct(*zero_lines.columns),
    )
    return order_lines.filter(~is_zero).union(imputed.select(order_lines.columns))


def aggregate_imputed_demand(order_lines: DataFrame, grain: Grain) -> DataFrame:
    """Aggregate demand per SKU-warehouse pair and period, equivalent to summing after ``impute_zero_quantities``.

    Zeros are counted per period and imputed after aggregation to avoid shuffling individual lines.
    """
    period_totals = order_lines.groupBy(*SKU_WAREHOUSE_KEYS, *grain.period).agg(
        total(LABEL_COLUMN).alias("ordered"),
        count(LABEL_COLUMN).alias("lines"),
        count_if(col(LABEL_COLUMN) == 0).alias("zeros"),
    )
    series_window = Window.partitionBy(*SKU_WAREHOUSE_KEYS).orderBy(*grain.period)
    series_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    mean_quantity = null_to_zero(
        try_divide(
            F.sum("ordered").over(series_window), F.sum("lines").over(series_window)
        )
    )
    return period_totals.select(
        *SKU_WAREHOUSE_KEYS,
        *grain.period,
        (col("ordered") + col("zeros") * mean_quantity).alias(LABEL_COLUMN),
    )


def role(target: Target, full_history: bool = False) -> Column:
    """Assign each row to the ``train``, ``score`` or ``unused`` split based on its period.

    By default, training uses the periods before the target week or month in every year through the target
    year, so a target in week 1 or January has no training data. With ``full_history``, training uses all
    earlier periods.
    """
    year = col("year")
    period = col(target.period)
    target_period = target.parts[target.period]
    is_train = (
        target.is_later_than_row()
        if full_history
        else (year <= target.year) & (period < target_period)
    )
    return (
        when((year == target.year) & (period == target_period), "score")
        .when(is_train, "train")
        .otherwise("unused")
    )


def build_forecast_input(
    sales: DataFrame,
    inventory: DataFrame,
    target: Target,
    leak_free: bool = False,
    full_history: bool = False,
) -> DataFrame:
    """Build the training table, extended to the target period for every stocked pair, with a ``role`` column."""
    demand = aggregate_imputed_demand(
        append_placeholder_rows(sales, inventory, target), target.grain
    )
    features = drop_warmup(
        add_window_features(demand, target.grain, leak_free), target.grain
    )
    return features.withColumn("role", role(target, full_history))


def next_period_features(demand: DataFrame, target: Target) -> DataFrame:
    """Build the target period's features for each SKU-warehouse pair in ``demand`` with enough history."""
    grain = target.grain
    quantities_newest_first = sort_array(
        collect_list(struct(*grain.period, LABEL_COLUMN)), asc=False
    )[LABEL_COLUMN]
    history = demand.filter(target.is_later_than_row()).groupBy(*SKU_WAREHOUSE_KEYS)
    history = history.agg(
        quantities_newest_first.alias("recent"),
        F.sum(LABEL_COLUMN).alias("cumulative_sum"),
    )
    rolling_mean = (
        sum(get("recent", offset) for offset in range(grain.rolling_rows))
        / grain.rolling_rows
    )
    features = history.select(
        *SKU_WAREHOUSE_KEYS,
        *target.columns(),
        *[get("recent", lag - 1).alias(f"lag_{lag}") for lag in grain.lags],
        rolling_mean.alias(grain.rolling_column),
        "cumulative_sum",
    )
    return drop_warmup(features, grain)
