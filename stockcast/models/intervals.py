"""Prediction intervals from the empirical demand quantiles of similar weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    grouping_id,
    lit,
    log2,
    percentile,
    rint,
)

from stockcast.errors import NotEnoughDataError
from stockcast.runtime import materialize

# Features used to group similar weeks, most informative first, with the number of bins per doubling of each.
STEPS_PER_DOUBLING = {"rolling_avg_3_weeks": 2, "cumulative_sum": 1, "lag_7": 0.5}
# Minimum number of training weeks for a group's quantiles to be considered reliable.
MIN_WEEKS = 40


def _step(feature: str) -> Column:
    return ceil(log2(1 + greatest(feature, lit(0.0))) * STEPS_PER_DOUBLING[feature])


def _quantize(quantity: Column) -> Column:
    """Round ``quantity`` to within 0.5% to bound the number of distinct values per group."""
    unit = F.pow(2, floor(log2(greatest(F.abs(quantity), lit(1e-6)))) - 7)
    return rint(quantity / unit) * unit


def with_intervals(
    train_df: DataFrame, df: DataFrame, coverage: float = 0.8
) -> DataFrame:
    """Add the prediction interval bounds ``lower_quantity`` and ``upper_quantity`` for the target ``coverage``.

    Both DataFrames are subsets of ``features.build_calendar_training_table`` output. Each row uses the quantiles
    of the most specific matching group with enough training weeks. Quantiles describe demand better than a mean
    and standard deviation, because most weeks are exactly 0 and the rest are skewed.
    """
    bins = {f"{feature}_step": _step(feature) for feature in STEPS_PER_DOUBLING}
    tail_probability = round((1 - coverage) / 2, 12)
    histogram = (
        train_df.withColumns(bins)
        .groupBy(*bins, _quantize(col("quantity")).alias("quantity"))
        .count()
    )
    groups = materialize(
        histogram.rollup(*bins).agg(
            (len(bins) - bit_count(grouping_id())).alias("depth"),
            F.sum("count").alias("weeks"),
            percentile(
                "quantity", [tail_probability, 1 - tail_probability], col("count")
            ).alias("bounds"),
        )
    )
    overall = groups.filter("depth = 0").first()
    if overall is None:
        raise NotEnoughDataError("no training row is left")

    bounds = lit(overall.bounds)
    binned = df.withColumns(bins)
    for depth in range(1, len(bins) + 1):
        join_keys = list(bins)[:depth]
        eligible = groups.filter((col("depth") == depth) & (col("weeks") >= MIN_WEEKS))
        binned = binned.join(
            eligible.select(*join_keys, col("bounds").alias(f"bounds_{depth}")),
            join_keys,
            "left",
        )
        bounds = coalesce(f"bounds_{depth}", bounds)
    return binned.select(
        *df.columns,
        bounds[0].alias("lower_quantity"),
        bounds[1].alias("upper_quantity"),
    )
