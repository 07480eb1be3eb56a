"""Distributed running totals, row numbers and medians that avoid a single-task sort.

An unpartitioned window, or one with a skewed partition, shuffles its rows to a single task. These
operators split the sort order into ranges, compute within each range, and add an offset for the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    floor,
    lit,
    log1p,
    monotonically_increasing_id,
    shiftright,
    signum,
)

from stockcast.runtime import collect_bounded, create_local_dataframe, materialize

# Values within about 2% of each other share a bucket. All monetary amounts fit in 6,000 buckets.
BUCKETS_PER_LOG_UNIT = 48
# Every finite double has a magnitude below e**710; the factor of 2 covers both signs.
MAX_BUCKETS = 2 * 710 * BUCKETS_PER_LOG_UNIT

# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33


def log_scale_bucket(value: Column) -> Column:
    """Return a log-scale bucket number that is monotonically non-decreasing in ``value``."""
    return floor(signum(value) * log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)


def _compute_bucket_totals(
    df: DataFrame, value_col: str, group_cols: Sequence[str], descending: bool
) -> DataFrame:
    """Compute each bucket's exclusive (``earlier``) and inclusive (``through``) cumulative weight and group ``total``."""
    buckets = df.groupBy(
        *group_cols, log_scale_bucket(col(value_col)).alias("band")
    ).agg(F.sum("weight").alias("weight"))
    if group_cols:
        # These windows process one row per bucket, regardless of group size.
        ordered_window = Window.partitionBy(*group_cols).orderBy(
            desc("band") if descending else "band"
        )
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        buckets = buckets.withColumns(
            {
                "through": F.sum("weight").over(ordered_window),
                "total": F.sum("weight").over(full_window),
            }
        )
    else:
        sorted_buckets = sorted(
            collect_bounded(buckets, MAX_BUCKETS, "magnitude bands"), reverse=descending
        )
        running_totals = list(accumulate(bucket.weight for bucket in sorted_buckets))
        records = [
            {**bucket.asDict(), "through": running_total, "total": running_totals[-1]}
            for bucket, running_total in zip(sorted_buckets, running_totals)
        ]
        schema = buckets.withColumns(
            {"through": col("weight"), "total": col("weight")}
        ).schema
        buckets = broadcast(create_local_dataframe(df.sparkSession, schema, records))
    return buckets.withColumn("earlier", col("through") - col("weight")).drop("weight")


def _accumulate_within_buckets(
    value_weights: DataFrame,
    buckets: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    descending: bool,
) -> DataFrame:
    """Compute the running total of ``weight`` within each bucket, offset by the weight of the preceding buckets."""
    bucket_window = Window.partitionBy(*group_cols, "band").orderBy(
        desc(value_col) if descending else value_col
    )
    running_total = col("earlier") + F.sum("weight").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    bucketed = value_weights.withColumn("band", log_scale_bucket(col(value_col))).join(
        buckets, [*group_cols, "band"]
    )
    return bucketed.select(
        *group_cols, value_col, "weight", running_total.alias("running"), "total"
    )


def compute_running_totals(
    df: DataFrame,
    value_col: str,
    weight: Column,
    group_cols: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Compute the running total of ``weight`` per ``group_cols`` group, ordered by the numeric ``value_col``.

    Returns one row per group and distinct value, with ``weight`` (the sum for that value),
    ``running`` (the inclusive cumulative sum) and ``total`` (the group sum). Ties are aggregated
    before any shuffle. Values and group keys must not be null. ``df`` is read twice.
    """
    weighted = df.withColumn("weight", weight)
    value_weights = weighted.groupBy(*group_cols, value_col).agg(
        F.sum("weight").alias("weight")
    )
    return _accumulate_within_buckets(
        value_weights,
        _compute_bucket_totals(weighted, value_col, group_cols, descending),
        value_col,
        group_cols,
        descending,
    )


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> tuple[DataFrame, int]:
    """Return ``df`` with 1-based row numbers, and its row count. The ``order_by`` ordering must have no ties.

    The range-partitioned, sorted rows are materialized before counting, so row numbers are stable if an
    executor is lost. One count per partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized = materialize(
        sorted_df.withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    partition_sizes = dict(materialized.groupBy(partition_id).count().collect())
    partition_offsets = np.cumsum(
        [
            1,
            *(
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
        ]
    )
    numbered = materialized.withColumn(
        output_col,
        lit(partition_offsets)[partition_id]
        + col("_id").bitwiseAND((1 << _ROW_BITS) - 1),
    )
    return numbered.drop("_id"), sum(partition_sizes.values())


def compute_weighted_median(
    histogram: DataFrame, value_col: str, count: Column, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact ``median`` per group from a histogram, where ``count`` is each value's frequency.

    Only the bucket containing a group's midpoint is sorted. ``histogram`` is read twice.
    """
    midpoint = col("total") / 2
    value_weights = histogram.withColumn("weight", count)
    # The midpoint falls either within one bucket or value, or on the boundary between two.
    buckets = _compute_bucket_totals(
        value_weights, value_col, group_cols, descending=False
    )
    buckets = buckets.filter(midpoint.between(col("earlier"), col("through")))
    median_rows = _accumulate_within_buckets(
        value_weights, buckets, value_col, group_cols, descending=False
    )
    median_rows = median_rows.filter(
        midpoint.between(col("running") - col("weight"), col("running"))
    )
    return median_rows.groupBy(*group_cols).agg(avg(value_col).alias("median"))
