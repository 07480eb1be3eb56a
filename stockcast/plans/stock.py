"""Queries for stock planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcast.operators import changes, cleaning, demand, simulation, stock
from stockcast.plans.calendar import AS_OF_DATE, NEXT_WEEK
from stockcast.runtime import materialize
from stockcast.schemas import SKU_WAREHOUSE_KEYS
from stockcast.sources.datasets import load, load_sales_and_inventory


def stock_sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the SKUs that are stocked but never sold, or sold but not stocked, at each warehouse."""
    return stock.reconcile(*load_sales_and_inventory(spark, data_dir))


def reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute safety stock and reorder point per stocked SKU-warehouse pair from daily demand and lead times."""
    return stock.reorder_points(*load_sales_and_inventory(spark, data_dir), AS_OF_DATE)


def reorder_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each reorder point would have covered lead time demand over the last year."""
    return stock.service_levels(*load_sales_and_inventory(spark, data_dir), AS_OF_DATE)


def stock_policy_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the reorder policy's purchases, stock and lost sales per SKU-warehouse pair over the last year."""
    return simulation.simulate_reordering(
        *load_sales_and_inventory(spark, data_dir), AS_OF_DATE
    )


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each warehouse's inventory turnover and margin per unit of stock value over the last year."""
    return stock.turnover(*load_sales_and_inventory(spark, data_dir), AS_OF_DATE)


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of cover at the recent demand rate and identify the value tied up in dead stock."""
    return stock.stock_cover(*load_sales_and_inventory(spark, data_dir), AS_OF_DATE)


def stock_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each SKU-warehouse pair below its reorder point, find the nearest warehouse with a surplus of the SKU."""
    return stock.suggest_transfers(
        reorder_points(spark, data_dir), load(spark, data_dir, "warehouses")
    )


def cold_start_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next week's fallback forecast for stocked SKU-warehouse pairs too new for the weekly model."""
    return stock.cold_start(*load_sales_and_inventory(spark, data_dir), NEXT_WEEK)


def sales_cost_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost each newly exported order line using the latest stock count as of its order date."""
    sales_df = cleaning.clean_export(
        load(spark, data_dir, "order_export"), cleaning.SALES_SPEC
    )
    stock_counts_df = cleaning.clean_export(
        load(spark, data_dir, "inventory_export"), cleaning.INVENTORY_SPEC
    )
    return changes.cost_as_of(
        materialize(
            sales_df.select(
                "row_id", *SKU_WAREHOUSE_KEYS, "order_date", "order_quantity"
            )
        ),
        stock_counts_df,
    )


def stock_count_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer receipts or shrinkage from consecutive stock counts and the exported sales between them."""
    sales_df = cleaning.clean_export(
        load(spark, data_dir, "order_export"), cleaning.SALES_SPEC
    )
    stock_counts_df = cleaning.clean_export(
        load(spark, data_dir, "inventory_export"), cleaning.INVENTORY_SPEC
    )
    return changes.count_variances(
        demand.daily_demand(changes.latest(sales_df, cleaning.SALES_SPEC.merge_key)),
        stock_counts_df,
    )
