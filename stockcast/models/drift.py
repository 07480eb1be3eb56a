"""Measure feature drift between a model's training and scoring data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    size,
    sort_array,
    try_divide,
    when,
)

from stockcast import schemas
from stockcast.functions.numbers import round_for_comparison, total
from stockcast.operators.ordering import compute_running_totals
from stockcast.runtime import create_local_dataframe, materialize

# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
MIN_BIN_SHARE = 0.0001


def _histogram(df: DataFrame, features: Sequence[str], side: str) -> DataFrame:
    values = df.unpivot([], list(features), "feature", "value")
    return (
        values.groupBy("feature", (round_for_comparison("value") + 0.0).alias("value"))
        .count()
        .withColumn("side", lit(side))
    )


def _compute_bin_edges(histogram: DataFrame, bins: int) -> DataFrame:
    """Return each feature's quantile bin ``edges``, minimum (``least``) and maximum (``greatest``)."""

    def bin_index(cumulative_count: Column) -> Column:
        return least(
            call_function("div", cumulative_count * bins, col("total")), lit(bins - 1)
        )

    is_edge = bin_index(col("running")) > bin_index(col("running") - col("weight"))
    return (
        compute_running_totals(histogram, "value", col("count"), ["feature"])
        .groupBy("feature")
        .agg(
            sort_array(collect_list(when(is_edge, col("value")))).alias("edges"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
    )


def _count_where(condition: Column) -> Column:
    return total(when(condition, col("count")))


def _psi_term(number: int) -> Column:
    """Return an aggregate expression for one bin's contribution to the population stability index."""

    def bin_share(side: str) -> Column:
        is_included = (col("side") == side) & isnotnull("value")
        raw_share = try_divide(
            _count_where(is_included & (col("bin") == number)),
            _count_where(is_included),
        )
        return greatest(raw_share, lit(MIN_BIN_SHARE))

    return (bin_share("score") - bin_share("train")) * log(
        bin_share("score") / bin_share("train")
    )


def feature_drift(
    training: DataFrame, scoring: DataFrame, features: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute each feature's population stability index (PSI) using exact quantile ``edges`` of the training data.

    A value on an edge belongs to the lower bin. ``outside_rows`` counts scoring values outside the training range,
    and ``missing_rows`` counts scoring nulls. If either dataset has no non-null values, only the training, scoring
    and missing row counts are populated. A PSI above about 0.25 is commonly treated as a signal to retrain.
    """
    value = col("value")
    is_scoring = col("side") == "score"
    train_histogram = materialize(
        _histogram(training, features, "train").filter(value.isNotNull())
    )
    feature_rows = [{"feature": name} for name in features]
    histograms = train_histogram.union(
        _histogram(scoring, features, "score")
    ).unionByName(
        create_local_dataframe(
            training.sparkSession, schemas.schema(feature=schemas.STRING), feature_rows
        ),
        allowMissingColumns=True,
    )
    # Safe to broadcast: the bin edges have one row per feature.
    binned = histograms.join(
        broadcast(_compute_bin_edges(train_histogram, bins)), "feature", "left"
    )
    binned = binned.withColumn(
        "bin", size(F.filter("edges", lambda edge: edge < value))
    )

    train_rows = _count_where(~is_scoring)
    score_rows = _count_where(is_scoring & value.isNotNull())
    metrics = {
        "edges": first("edges"),
        "stability_index": sum(map(_psi_term, range(bins))),
        "outside_rows": _count_where(~value.between(col("least"), col("greatest"))),
    }
    return binned.groupBy("feature").agg(
        train_rows.alias("train_rows"),
        score_rows.alias("score_rows"),
        _count_where(is_scoring & value.isNull()).alias("missing_rows"),
        *[
            when((train_rows > 0) & (score_rows > 0), metric).alias(name)
            for name, metric in metrics.items()
        ],
    )
