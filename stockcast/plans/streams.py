"""Queries that replay an input table through a streaming job and return the final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcast.plans.calendar import AS_OF_DATE, NEXT_WEEK
from stockcast.runtime import new_scratch_path
from stockcast.schemas import INPUT_TABLES
from stockcast.sources.datasets import load
from stockcast.sources.streams import replay
from stockcast.streaming import demand, sales, stock


def _read_input_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return replay(spark, f"{data_dir}/{name}.parquet", INPUT_TABLES[name])


def stream_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-file totals for the streaming sales ingestion, including accepted and rejected row counts."""
    job = sales.ingest(
        _read_input_stream(spark, data_dir, "order_export"),
        new_scratch_path(spark, "sales"),
    )
    return sales.file_totals(job.wait())


def stream_sales_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported order lines with duplicates removed."""
    job = sales.deduplicate(
        _read_input_stream(spark, data_dir, "order_export"),
        new_scratch_path(spark, "distinct-sales"),
    )
    return job.wait().read()


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per warehouse, counting lines that arrived more than a week late separately."""
    job = sales.close_days(
        _read_input_stream(spark, data_dir, "order_export"),
        new_scratch_path(spark, "daily-close"),
    )
    return job.wait().read()


def stream_weekly_sku_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly line count, quantity and revenue per SKU."""
    job = demand.track_weekly_sales(
        _read_input_stream(spark, data_dir, "order_lines"),
        new_scratch_path(spark, "weekly-sales"),
    )
    return job.wait().read()


def stream_next_week_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next week's model features for each SKU-warehouse pair."""
    job = demand.track_features(
        _read_input_stream(spark, data_dir, "order_lines"),
        NEXT_WEEK,
        new_scratch_path(spark, "features"),
    )
    return job.wait().read()


def stream_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks in which a SKU's demand spiked relative to its previous three weeks."""
    job = demand.track_spikes(
        _read_input_stream(spark, data_dir, "order_lines"),
        new_scratch_path(spark, "spikes"),
    )
    return job.wait().read()


def stream_latest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stock count and the previous quantity for each SKU-warehouse pair."""
    job = stock.track_counts(
        _read_input_stream(spark, data_dir, "inventory_export"),
        new_scratch_path(spark, "current-stock"),
    )
    return job.wait().read()


def stream_stock_depletion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU-warehouse pair's remaining stock after the exported orders, and its stockout date."""
    orders_stream = _read_input_stream(spark, data_dir, "order_export")
    inventory_df = load(spark, data_dir, "inventory")
    return (
        stock.track_depletion(
            orders_stream, inventory_df, AS_OF_DATE, new_scratch_path(spark, "balances")
        )
        .wait()
        .read()
    )
