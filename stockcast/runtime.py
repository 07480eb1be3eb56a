"""Helpers for running multi-step Spark jobs that tolerate executor loss."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from fractions import Fraction
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockcast.errors import StockcastError, TooManyValuesError

T = TypeVar("T")

# Aggregating or sorting this many rows needs at most a few hundred MB per task.
PARTITION_ROWS = 500_000


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise StockcastError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stockcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/stockcast/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` so that downstream steps can reuse it without recomputation."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint(eager=True)


def materialize_as_parquet(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet so that downstream joins are planned using its actual size.

    A checkpoint retains Spark's size estimate. When tasks load external data, such as the lines of files in a
    listing, that estimate is the size of the listing, so Spark would broadcast the result however large it is.
    """
    path = new_scratch_path(frame.sparkSession, "step")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def repartition_by_size(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, targeting at most about ``PARTITION_ROWS`` rows per partition.

    Intended for steps that hold a whole partition in memory. Counts ``frame`` first, which is cheap
    if it is read from Parquet.
    """
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return frame.repartition(
        max(parallelism, math.ceil(frame.count() / PARTITION_ROWS)), *keys
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed from its lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def cache_bytes(spark: SparkSession) -> int:
    """Estimate the total storage memory across all executors, in bytes."""
    memory_status = (
        spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().toList()
    )
    sizes = sorted(
        memory_status.apply(index)._1() for index in range(memory_status.size())
    )
    # One entry is the driver, which only caches data in local mode. The median gives an executor's capacity.
    return sizes[len(sizes) // 2] * max(1, len(sizes) - 1)


class ResourceLimiter:
    """A weighted semaphore that limits concurrent use of a shared resource across threads."""

    def __init__(self) -> None:
        self._freed = threading.Condition()
        self._taken = Fraction(0)

    @contextmanager
    def one_of(self, max_concurrency: int) -> Iterator[None]:
        """Block until ``1 / max_concurrency`` of the resource is available and hold it until the context exits."""
        share = Fraction(1, max_concurrency)
        with self._freed:
            self._freed.wait_for(lambda: self._taken + share <= 1)
            self._taken += share
        try:
            yield
        finally:
            with self._freed:
                self._taken -= share
                self._freed.notify_all()


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``frame`` to the driver, raising ``TooManyValuesError`` if it has more than ``max_rows`` rows."""
    rows = frame.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooManyValuesError(f"more than {max_rows} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, schema: StructType, rows: Sequence[Mapping] = ()
) -> DataFrame:
    """Create a small DataFrame as a local relation.

    Spark knows its row count and can optimize away joins and unions when it is empty.
    """
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
