"""Structured Streaming sources backed by Parquet files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockcast.runtime import new_scratch_path
from stockcast.sources.datasets import nullify_non_finite


def read_parquet_stream(
    spark: SparkSession,
    directory: str,
    schema: StructType,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stream Parquet files as they arrive in ``directory``, oldest file first."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return nullify_non_finite(reader.parquet(directory))


def replay(
    spark: SparkSession, path: str, schema: StructType, batches: int = 3
) -> DataFrame:
    """Replay a Parquet table as a stream of about ``batches`` micro-batches, to backfill a streaming job.

    Micro-batches consist of whole files, so a table with too few files is first copied into smaller ones.
    """
    source_df = spark.read.schema(schema).parquet(path)
    if len(source_df.inputFiles()) < batches:
        path = new_scratch_path(spark, "replay")
        source_df.write.option(
            "maxRecordsPerFile", math.ceil(source_df.count() / batches)
        ).parquet(path)
        source_df = spark.read.schema(schema).parquet(path)
    return read_parquet_stream(
        spark, path, schema, math.ceil(len(source_df.inputFiles()) / batches)
    )
