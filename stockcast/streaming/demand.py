"""Streaming jobs over typed order lines. None sets a watermark, as a late line must always update its order week."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from stockcast import schemas
from stockcast.operators.classification import weekly_sales
from stockcast.operators.demand import filter_series_lines, period_demand
from stockcast.operators.features import Target, next_period_features
from stockcast.operators.series import demand_spikes
from stockcast.sources.table import Table
from stockcast.streaming.runner import LiveTable, feed, maintain_derived_table

SKU_WEEK_KEY_SCHEMA = schemas.schema(sku_id=schemas.STRING, week_start=schemas.DATE)
WEEKLY_SKU_SALES_SCHEMA = schemas.schema(
    SKU_WEEK_KEY_SCHEMA,
    line_count=schemas.LONG,
    quantity=schemas.NUMBER,
    revenue=schemas.MONEY_TOTAL,
)
SPIKES_SCHEMA = schemas.schema(
    SKU_WEEK_KEY_SCHEMA,
    quantity=schemas.NUMBER,
    baseline=schemas.NUMBER,
    ratio=schemas.NUMBER,
)


def track_weekly_sales(
    lines: DataFrame, target: str, interval: str | None = None
) -> LiveTable:
    """Maintain line count, quantity and revenue per SKU and week, as input to ABC/XYZ classification."""
    table = Table.create(
        lines.sparkSession, target, WEEKLY_SKU_SALES_SCHEMA, SKU_WEEK_KEY_SCHEMA.names
    )
    return feed(
        weekly_sales(filter_series_lines(lines, ["sku_id"])),
        table,
        table.upsert,
        interval,
    )


def track_features(
    lines: DataFrame, forecast_week: Target, target: str, interval: str | None = None
) -> LiveTable:
    """Maintain the features needed to score each SKU-warehouse pair for ``forecast_week``."""
    table = Table.create(
        lines.sparkSession,
        target,
        schemas.WEEKLY_PREDICTION_DATA,
        schemas.SKU_WAREHOUSE_KEYS,
        series=schemas.SKU_WAREHOUSE_KEYS,
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return period_demand(batch_df, forecast_week.grain).drop("line_count")

    input_df = lines.select(*schemas.SKU_WAREHOUSE_KEYS, "order_date", "order_quantity")
    build_features = partial(next_period_features, target=forecast_week)
    return maintain_derived_table(
        input_df,
        aggregate_batch,
        schemas.SKU_WAREHOUSE_WEEK_SCHEMA.names,
        table,
        build_features,
        interval,
    )


def track_spikes(
    lines: DataFrame, target: str, interval: str | None = None
) -> LiveTable:
    """Maintain a table of ``series.demand_spikes``. Late-arriving lines may add or retract an alert."""
    table = Table.create(
        lines.sparkSession, target, SPIKES_SCHEMA, ["sku_id"], series=["sku_id"]
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return weekly_sales(batch_df).select(*SKU_WEEK_KEY_SCHEMA.names, "quantity")

    input_df = filter_series_lines(lines, ["sku_id"]).select(
        "sku_id", "order_date", "order_quantity", "revenue"
    )
    return maintain_derived_table(
        input_df,
        aggregate_batch,
        SKU_WEEK_KEY_SCHEMA.names,
        table,
        demand_spikes,
        interval,
    )
