"""Streaming jobs over sales exports. Each takes the raw export stream and a target table path.

No job sets a watermark: a line may be corrected or resent months later and must still be counted
correctly. State grows with key cardinality, so large deployments should use the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    datediff,
    isnotnull,
    isnull,
    when,
)

from stockcast import schemas
from stockcast.functions.numbers import sum_money, total
from stockcast.jobs.loading import REJECTED, build_commit_attachments, read_quarantine
from stockcast.operators import cleaning
from stockcast.operators.cleaning import SALES_SPEC
from stockcast.operators.demand import filter_series_lines
from stockcast.sources.table import Table
from stockcast.streaming.runner import LiveTable, feed

ARRIVED_SALES_SCHEMA = schemas.schema(schemas.INGEST_METADATA, schemas.SALES)
DAILY_CLOSE_SCHEMA = schemas.schema(
    warehouse_id=schemas.STRING,
    order_date=schemas.DATE,
    on_time_lines=schemas.LONG,
    on_time_quantity=schemas.NUMBER,
    late_lines=schemas.LONG,
    late_quantity=schemas.NUMBER,
    max_delay_days=schemas.INTEGER,
)


def ingest(export: DataFrame, target: str, interval: str | None = None) -> LiveTable:
    """Append valid rows to a typed sales table and quarantine rejected rows."""
    table = Table.create(export.sparkSession, target, ARRIVED_SALES_SCHEMA)

    def commit_batch(validated_df: DataFrame, label: str) -> None:
        table.append(
            cleaning.get_valid_rows(validated_df),
            label,
            build_commit_attachments(validated_df),
        )

    return feed(
        cleaning.validate_rows(export, SALES_SPEC), table, commit_batch, interval
    )


def file_totals(table: Table) -> DataFrame:
    """Compute per-file control totals over the ``ingest`` table and its quarantine, for source reconciliation."""
    df = table.read().unionByName(read_quarantine(table), allowMissingColumns=True)
    return df.groupBy("file_name").agg(
        count_if(isnull("reason")).alias("accepted_rows"),
        count("reason").alias("rejected_rows"),
        total("order_quantity").alias("quantity"),
        sum_money("revenue").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def deduplicate(
    export: DataFrame, target: str, interval: str | None = None
) -> LiveTable:
    """Append each distinct parsed order line once, regardless of how often or how late it is resent.

    ``dropDuplicates`` would shuffle all duplicates of a line to one task. Partial aggregation combines them
    before the shuffle, and a line is new if all its occurrences so far are in the same micro-batch.
    """
    table = Table.create(export.sparkSession, target, schemas.SALES)
    validated_df = cleaning.validate_rows(export, SALES_SPEC)
    # Keep lineage columns only on rejected rows, so that each is quarantined rather than deduplicated.
    lineage_cols = {
        name: when(isnotnull("reason"), col(name)) for name in ("file_name", "row_id")
    }
    # In a streaming query, current_timestamp() is the batch timestamp and is stable across replays.
    timestamped_df = validated_df.withColumns(
        {**lineage_cols, "batch": current_timestamp()}
    )
    lines = timestamped_df.groupBy(*schemas.SALES.names, *schemas.QUARANTINE.names)
    lines = lines.agg((F.min("batch") == F.max("batch")).alias("is_new"))

    def commit_batch(new_lines: DataFrame, label: str) -> None:
        valid_df = cleaning.get_valid_rows(new_lines).dropna(
            "all", subset=schemas.SALES.names
        )
        table.append(
            valid_df,
            label,
            {REJECTED: cleaning.get_rejected_rows(new_lines).write.parquet},
        )

    return feed(lines.filter("is_new"), table, commit_batch, interval)


def close_days(
    export: DataFrame, target: str, grace_days: int = 7, interval: str | None = None
) -> LiveTable:
    """Maintain daily totals per warehouse, counting on-time and late lines separately.

    A line is late if it was exported more than ``grace_days`` after its order date. Lateness is computed from
    the row rather than a watermark, so replays are deterministic. Late lines are also appended to the table
    ``target/late_lines``.
    """
    spark = export.sparkSession
    group_keys = ["warehouse_id", "order_date"]
    table = Table.create(spark, target, DAILY_CLOSE_SCHEMA, group_keys)
    late_table = Table.create(
        spark,
        f"{target}/late_lines",
        schemas.schema(ARRIVED_SALES_SCHEMA, delay_days=schemas.INTEGER),
    )

    lines = filter_series_lines(
        cleaning.clean_export(export, SALES_SPEC), ["warehouse_id"]
    )
    lines = lines.withColumn(
        "delay_days", datediff(col("exported_at").cast("date"), "order_date")
    )
    is_late = col("delay_days") > grace_days
    quantity = col("order_quantity")
    daily_totals = lines.groupBy(*group_keys).agg(
        count_if(~is_late).alias("on_time_lines"),
        total(when(~is_late, quantity)).alias("on_time_quantity"),
        count_if(is_late).alias("late_lines"),
        total(when(is_late, quantity)).alias("late_quantity"),
        F.max("delay_days").alias("max_delay_days"),
    )
    totals_sink = feed(daily_totals, table, table.upsert, interval)
    late_sink = feed(lines.filter(is_late), late_table, late_table.append, interval)
    return LiveTable(table, [*totals_sink.queries, *late_sink.queries])
