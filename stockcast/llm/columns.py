"""Helpers for passing text columns to NumPy code in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from stockcast.llm.texts import BATCH_BYTES, TextBatch

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def _use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes unless already configured. Spark's default suits short rows."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(4 * BATCH_BYTES))


def to_text(column: Column | str = "text") -> Column:
    """Cast a column to string, mapping null to an empty string and invalid UTF-8 to the replacement character."""
    value = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(value.cast("string")), lit(""))


def map_texts(
    column: Column, func: Callable[[TextBatch], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to a string or binary column in batches balanced by byte size, returning one value per row."""

    def apply_in_batches(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch) for batch in TextBatch.of(values).batches()]
        )

    _use_small_batches(SparkSession.active())
    return arrow_udf(apply_in_batches, result_type)(column)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Call ``mapInArrow`` with a batch size limit suited to large rows."""
    _use_small_batches(df.sparkSession)
    return df.mapInArrow(func, schema)
