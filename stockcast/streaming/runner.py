"""Write streams to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from stockcast import schemas
from stockcast.runtime import cached, materialize_as_parquet
from stockcast.sources.table import Table


@dataclass(frozen=True)
class LiveTable:
    """A table and the streaming queries that update it."""

    table: Table
    queries: Sequence[StreamingQuery]

    def wait(self) -> Table:
        """Block until all queries terminate, then return the table.

        Queries without a trigger interval terminate once all available data is processed.
        """
        try:
            # Poll each query in turn so that a failure surfaces while others are still running.
            active_queries = self.queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()
        return self.table

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def feed(
    stream_df: DataFrame,
    table: Table,
    commit_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
    cache: bool = True,
) -> LiveTable:
    """Start a query that calls ``commit_batch(df, label)`` with each micro-batch's new or updated rows.

    ``commit_batch`` must finish by committing to ``table`` under that label. Spark replays the last batch
    on restart, and the label serves as the idempotency key. The checkpoint is stored in the table's
    directory, because neither is usable without the other. With a trigger ``interval`` such as ``"1 minute"``
    the query runs until stopped. ``cache`` can be disabled if ``commit_batch`` reads its input only once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch.{batch_id}"
        if table.has(label):
            # Spark commits streaming state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with cached(batch_df) if cache else nullcontext(batch_df) as df:
            commit_batch(df, label)

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{table.path}/checkpoint"
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return LiveTable(
        table, [writer.trigger(**trigger).foreachBatch(process_batch).start()]
    )


def maintain_derived_table(
    lines: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    group_keys: Sequence[str],
    table: Table,
    transform: Callable[[DataFrame], DataFrame],
    interval: str | None = None,
) -> LiveTable:
    """Incrementally maintain ``table`` as ``transform(aggregate(lines))``, where ``transform`` needs complete series.

    ``aggregate`` returns sums grouped by ``group_keys``. Each micro-batch's sums are merged into a table of
    running totals, which is the stream's only state. The affected series, identified by the target table's keys,
    are then recomputed; a series that no longer produces any rows is deleted.
    """
    totals_schema = schemas.schema(
        **{field.name: field.dataType for field in aggregate(lines).schema}
    )
    totals_table = Table.create(
        table.spark,
        f"{table.path}/totals",
        totals_schema,
        group_keys,
        series=table.keys,
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in totals_schema.names
        if name not in group_keys
    ]

    def commit_batch(batch_df: DataFrame, label: str) -> None:
        batch_totals = materialize_as_parquet(aggregate(batch_df))
        affected_keys = batch_totals.select(*table.keys).distinct()
        existing_totals = totals_table.read(matching=affected_keys)
        if totals_table.has(label):
            # The job stopped between the two commits, so the stored totals already include this batch.
            table.upsert(transform(existing_totals), label, delete=affected_keys)
            return
        combined_df = existing_totals.unionByName(
            batch_totals.withColumn("_changed", lit(True)), allowMissingColumns=True
        )
        merged_df = (
            combined_df.repartition(*table.keys)
            .groupBy(*group_keys)
            .agg(*sum_exprs, F.max("_changed").alias("_changed"))
        )
        with cached(merged_df) as totals:
            totals_table.upsert(totals.filter("_changed"), label)
            table.upsert(
                transform(totals.drop("_changed")), label, delete=affected_keys
            )

    return feed(lines, table, commit_batch, interval, cache=False)
