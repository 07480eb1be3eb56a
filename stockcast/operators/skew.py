"""Lookup joins for data with skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    struct,
    when,
    xxhash64,
)

# A key is hot if it has more than 1 / HOT_KEYS of all rows, so there are always fewer than HOT_KEYS hot keys.
HOT_KEYS = 4096


def skew_aware_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, row_count_col: str, salt: Column
) -> DataFrame:
    """Left-join ``lookup``, which has one row per ``key`` and stores the key's frequency in ``rows`` as ``row_count_col``.

    Lookup rows for hot keys are broadcast. If the rest are too large to broadcast and Spark shuffles, the already
    matched hot rows are distributed across partitions by ``salt``. ``lookup`` is read three times, so materialize it first.
    """
    value_cols = [name for name in lookup.columns if name != key]
    hot_lookup = lookup.filter(
        col(row_count_col) * HOT_KEYS > lookup.agg(F.sum(row_count_col)).scalar()
    )
    with_hot_values = rows.join(
        broadcast(hot_lookup.select(key, struct(*value_cols).alias("_hot"))),
        key,
        "left",
    )
    salted = with_hot_values.withColumn(
        "_route", when(isnull("_hot"), xxhash64(key)).otherwise(xxhash64(salt))
    )
    hashed_lookup = lookup.select(
        key, xxhash64(key).alias("_route"), struct(*value_cols).alias("_other")
    )
    matched_values = coalesce("_hot", "_other")
    return salted.join(hashed_lookup, [key, "_route"], "left").select(
        *rows.columns, *[matched_values[name].alias(name) for name in value_cols]
    )
