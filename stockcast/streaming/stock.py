"""Streaming jobs that maintain current stock levels."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockcast import schemas
from stockcast.jobs.loading import REJECTED
from stockcast.jobs.refresh import STOCK_COUNTS_SCHEMA
from stockcast.operators import changes, cleaning
from stockcast.operators.demand import daily_demand
from stockcast.operators.stock import draw_down, stock_positions
from stockcast.runtime import cached, materialize
from stockcast.sources.table import Table
from stockcast.streaming.runner import LiveTable, feed, maintain_derived_table

CURRENT_STOCK_SCHEMA = schemas.schema(
    schemas.SKU_WAREHOUSE_SCHEMA,
    counted_at=schemas.TIMESTAMP,
    current_inventory_quantity=schemas.NUMBER,
    cost_per_sku=schemas.NUMBER,
    total_value=schemas.NUMBER,
    previous_quantity=schemas.NUMBER,
)
BALANCES_SCHEMA = schemas.schema(
    schemas.SKU_WAREHOUSE_SCHEMA,
    opening_stock=schemas.NUMBER,
    sold_quantity=schemas.NUMBER,
    remaining_stock=schemas.NUMBER,
    stockout_date=schemas.DATE,
)


def track_counts(
    export: DataFrame, target: str, interval: str | None = None
) -> LiveTable:
    """Maintain the latest stock count and previous quantity per SKU-warehouse pair, handling out-of-order exports.

    The two latest counts per pair are stored in a state table, so memory usage does not grow over time.
    """
    table = Table.create(
        export.sparkSession,
        target,
        CURRENT_STOCK_SCHEMA,
        schemas.SKU_WAREHOUSE_KEYS,
        series=schemas.SKU_WAREHOUSE_KEYS,
    )
    state_table = Table.create(
        export.sparkSession,
        f"{target}/counts",
        STOCK_COUNTS_SCHEMA,
        schemas.SKU_WAREHOUSE_KEYS,
        series=schemas.SKU_WAREHOUSE_KEYS,
    )

    def commit_batch(validated_df: DataFrame, label: str) -> None:
        new_counts = cleaning.get_valid_rows(validated_df).select(
            *STOCK_COUNTS_SCHEMA.names
        )
        existing_counts = state_table.read(
            matching=new_counts.select(*schemas.SKU_WAREHOUSE_KEYS).distinct()
        )
        with cached(
            changes.last_two_counts(
                changes.stock_counts(existing_counts.union(new_counts))
            )
        ) as latest_counts:
            state_table.upsert(latest_counts, label)
            table.upsert(
                changes.current_stock(latest_counts),
                label,
                {REJECTED: cleaning.get_rejected_rows(validated_df).write.parquet},
            )

    return feed(
        cleaning.validate_rows(export, cleaning.INVENTORY_SPEC),
        table,
        commit_batch,
        interval,
    )


def track_depletion(
    export: DataFrame,
    inventory: DataFrame,
    as_of: dt.date,
    target: str,
    interval: str | None = None,
) -> LiveTable:
    """Maintain each SKU-warehouse pair's stock balance: its inventory on ``as_of`` minus subsequent orders."""
    table = Table.create(
        export.sparkSession,
        target,
        BALANCES_SCHEMA,
        schemas.SKU_WAREHOUSE_KEYS,
        series=schemas.SKU_WAREHOUSE_KEYS,
    )
    opening_stock = materialize(
        stock_positions(inventory).select(*schemas.SKU_WAREHOUSE_KEYS, "stock")
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return daily_demand(
            cleaning.get_valid_rows(batch_df).filter(col("order_date") > as_of)
        )

    # Filter within each micro-batch: filtering the stream would re-parse the raw values for each predicate.
    validated_df = cleaning.validate_rows(export, cleaning.SALES_SPEC)
    input_df = validated_df.select(
        *schemas.SKU_WAREHOUSE_KEYS, "order_date", "order_quantity", "reason"
    )
    compute_balances = partial(draw_down, positions=opening_stock)
    return maintain_derived_table(
        input_df,
        aggregate_batch,
        [*schemas.SKU_WAREHOUSE_KEYS, "order_date"],
        table,
        compute_balances,
        interval,
    )
