"""One-hot encoding for string columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    struct,
)

from stockcast.operators.ordering import add_global_row_number
from stockcast.operators.skew import skew_aware_left_join
from stockcast.runtime import materialize, materialize_as_parquet


class OneHotEncoding(NamedTuple):
    """The encoded ``rows`` and an ``indicators`` lookup table of each indicator's ``position`` and ``name``."""

    rows: DataFrame
    indicators: DataFrame


def _indicator_key(column_index: int, value: Column) -> Column:
    """Build a key that identifies an indicator and sorts by column, then by value with nulls last."""
    return struct(
        lit(column_index).alias("column"),
        value.isNull().alias("missing"),
        value.cast("string").alias("value"),
    )


def encode_text_columns(
    df: DataFrame, index: str, columns: Sequence[str] | None = None
) -> OneHotEncoding:
    """Replace ``columns`` (by default, all string columns except ``index``) with their one-hot encoding.

    The result is sparse: each row has ``indicator_count``, plus the ``active_positions`` and ``active_names`` of the
    indicators set to 1. Null is its own category, named ``None``. Categories are never collected to the driver.
    """
    if columns is None:
        columns = [
            name for name, dtype in df.dtypes if dtype == "string" and name != index
        ]
    if missing_columns := [
        name for name in (index, *columns) if name not in df.columns
    ]:
        raise ValueError(f"the table lacks the columns: {', '.join(missing_columns)}")
    if not columns or index in columns:
        raise ValueError(
            f"the columns to encode must be some other than the index {index}, not {list(columns)}"
        )

    encoded = df.select(
        struct("*").alias("row"), array().cast("array<int>").alias("active_positions")
    )
    values = [col("row")[name] for name in columns]
    indicator_keys = [
        _indicator_key(column_index, value) for column_index, value in enumerate(values)
    ]
    category_counts = materialize(
        encoded.select(explode(array(*indicator_keys)).alias("cell"))
        .groupBy("cell")
        .count()
    )
    vocabulary, indicator_count = add_global_row_number(category_counts, ["cell"])
    vocabulary = materialize_as_parquet(
        vocabulary.withColumn("position", (col("position") - 1).cast("int"))
    )
    for column_index, key in enumerate(indicator_keys):
        column_vocabulary = vocabulary.filter(col("cell.column") == column_index)
        joined = skew_aware_left_join(
            encoded.withColumn("cell", key),
            column_vocabulary,
            "cell",
            "count",
            col("row"),
        )
        encoded = joined.select(
            "row",
            array_append("active_positions", col("position")).alias("active_positions"),
        )

    def build_indicator_name(key: Column) -> Column:
        return concat_ws(
            "_", lit(list(columns))[key["column"]], coalesce(key["value"], lit("None"))
        )

    return OneHotEncoding(
        encoded.select(
            *[
                col("row")[name].alias(name)
                for name in df.columns
                if name not in columns
            ],
            lit(indicator_count).alias("indicator_count"),
            "active_positions",
            array(*map(build_indicator_name, indicator_keys)).alias("active_names"),
        ),
        vocabulary.select("position", build_indicator_name(col("cell")).alias("name")),
    )
