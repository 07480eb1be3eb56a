"""Queries for ABC/XYZ classification and its intermediate steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, count, desc

from stockcast.functions.numbers import null_to_zero
from stockcast.jobs import refresh, reports
from stockcast.operators import classification
from stockcast.operators.ordering import add_global_row_number
from stockcast.runtime import materialize, new_scratch_path
from stockcast.sources.datasets import load, load_sales_and_inventory


def abc_xyz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each inventory row whose SKU has sales by revenue share (ABC) and demand variability (XYZ)."""
    return refresh.append_classes(
        *load_sales_and_inventory(spark, data_dir),
        new_scratch_path(spark, "abc_xyz_table"),
    ).read()


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a classification run inserts into the class table for each ABC/XYZ combination."""
    return (
        abc_xyz(spark, data_dir)
        .groupBy("abc_category", "xyz_category")
        .agg(count("*").alias("row_count"))
    )


def class_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per SKU with both inventory and sales, with its ABC/XYZ classes, revenue and stock value."""
    return classification.sku_classes(*load_sales_and_inventory(spark, data_dir))


def abc_xyz_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate SKU count, revenue and stock value for the nine cells of the ABC/XYZ matrix."""
    return classification.class_matrix(class_join(spark, data_dir))


def abc_xyz_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC/XYZ classes per warehouse, since a SKU that is minor overall may be critical at one site."""
    return classification.classes_by_warehouse(load(spark, data_dir, "order_lines"))


def abc_class_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SKU transitions between ABC classes from one quarter to the next."""
    return classification.quarterly_migration(load(spark, data_dir, "order_lines"))


def approx_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ABC classes using two revenue thresholds, for catalogues too large for a global sort."""
    return reports.approximate_abc(
        load(spark, data_dir, "order_lines"), new_scratch_path(spark, "abc-cutoffs")
    )


def sku_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all SKUs with sales or inventory by revenue, with cumulative revenue share and ABC class."""
    return classification.revenue_pareto(*load_sales_and_inventory(spark, data_dir))


def sku_demand_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly demand statistics used to assign each SKU's XYZ class."""
    return classification.demand_variability(load(spark, data_dir, "order_lines"))


def weekly_sales_per_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order line count, quantity and revenue by SKU and week (starting on Monday)."""
    return classification.weekly_sales(load(spark, data_dir, "order_lines"))


def sales_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard deviation of each SKU's weekly quantity."""
    return sku_demand_variability(spark, data_dir).select("sku_id", "sales_variability")


def xyz_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the XYZ class of every SKU with sales, whether or not it is in the inventory."""
    return sku_demand_variability(spark, data_dir).select("sku_id", "xyz_category")


def revenue_per_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue per SKU; order lines with a null SKU form one group."""
    return classification.revenue_totals(load(spark, data_dir, "order_lines"))


def sort_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a global row number to ``revenue_per_sku``, ordered by descending revenue."""
    ranked_df, _ = add_global_row_number(
        revenue_per_sku(spark, data_dir), [desc("revenue"), asc_nulls_last("sku_id")]
    )
    return ranked_df


def revenue_inventory_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of inventory and per-SKU revenue."""
    return classification.revenue_entries(*load_sales_and_inventory(spark, data_dir))


def default_zero_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input rows for the revenue share calculation, with revenue set to 0 for unsold stock."""
    return revenue_inventory_join(spark, data_dir).select(
        "sku_id", null_to_zero("revenue").alias("revenue")
    )


def _compute_revenue_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification.with_revenue_share(
        materialize(default_zero_revenue(spark, data_dir))
    )


def running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total of revenue in descending revenue order; tied rows share the same total."""
    return _compute_revenue_shares(spark, data_dir).select(
        "sku_id", "revenue", "running_revenue"
    )


def cumulative_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's running revenue as a share of total revenue."""
    return _compute_revenue_shares(spark, data_dir).select("sku_id", "revenue", "share")


def abc_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's ABC class, including unsold stock."""
    return _compute_revenue_shares(spark, data_dir).select("sku_id", "abc_category")
