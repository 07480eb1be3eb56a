"""Sales exploration, aggregation and data quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockcast.functions import dates
from stockcast.jobs import reports
from stockcast.operators import exploration, order_sizes, quality, rollups, sketches
from stockcast.operators.splits import date_split_label
from stockcast.plans.calendar import AS_OF_DATE, EXPLORATION_SPLIT_DATE
from stockcast.runtime import new_scratch_path
from stockcast.sources.datasets import load, load_sales_and_inventory


def _load_daily_aggregates(
    spark: SparkSession, data_dir: str, *dimensions: str
) -> DataFrame:
    return exploration.aggregate_daily_sales(
        load(spark, data_dir, "order_lines"), dimensions
    )


def sales_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for all sales exploration charts, by section and label."""
    sales_df = load(spark, data_dir, "order_lines")
    return reports.explore_sales(
        sales_df, EXPLORATION_SPLIT_DATE, new_scratch_path(spark, "exploration")
    )


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's quantity with the same month of the previous year."""
    return reports.compare_years(
        load(spark, data_dir, "order_lines"), new_scratch_path(spark, "year-over-year")
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total quantity per year and month."""
    return exploration.monthly_trend(_load_daily_aggregates(spark, data_dir))


def month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return axis labels for the months with sales."""
    monthly_df = monthly_trend(spark, data_dir)
    return monthly_df.select(
        "year", "month", dates.month_name("month").alias("month_name"), "label"
    )


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each calendar month's total quantity across years."""
    return exploration.seasonal_profile(_load_daily_aggregates(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean order line quantity by day of week."""
    return exploration.weekday_profile(_load_daily_aggregates(spark, data_dir))


def customer_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quantity and revenue by customer type."""
    return exploration.aggregate_by_dimension(
        _load_daily_aggregates(spark, data_dir, "customer_type"), "customer_type"
    )


def warehouse_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quantity and revenue by warehouse."""
    return exploration.aggregate_by_dimension(
        _load_daily_aggregates(spark, data_dir, "warehouse_id"), "warehouse_id"
    )


def peak_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the axis bounds for the customer type and warehouse charts."""
    dimensions = ("customer_type", "warehouse_id")
    return exploration.chart_bounds(
        _load_daily_aggregates(spark, data_dir, *dimensions), dimensions
    )


def daily_demand_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily quantity for the exploratory train and test sets."""
    return exploration.aggregate_daily_by_split(
        _load_daily_aggregates(spark, data_dir), EXPLORATION_SPLIT_DATE
    )


def split_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each order line as train or test using the exploration split date."""
    return load(spark, data_dir, "order_lines").withColumn(
        "split", date_split_label(EXPLORATION_SPLIT_DATE)
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest order lines."""
    return exploration.preview(load(spark, data_dir, "order_lines"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar features derived from the order date to each order line."""
    return exploration.with_calendar(load(spark, data_dir, "order_lines"))


def period_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the models' year, month and week grouping columns to each order line."""
    return load(spark, data_dir, "order_lines").withColumns(
        dates.period_parts("order_date")
    )


def week_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the week start date (Monday) to each order line."""
    return load(spark, data_dir, "order_lines").withColumn(
        "week_start", dates.week_start("order_date")
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of line count, order count, quantity and revenue by year, warehouse and customer type."""
    return rollups.build_sales_cube(load(spark, data_dir, "order_lines"))


def regional_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up warehouse sales to province, country and grand total."""
    return rollups.build_regional_rollup(
        load(spark, data_dir, "order_lines"), load(spark, data_dir, "warehouses")
    )


def top_skus_per_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten SKUs by revenue per warehouse and year, with their names."""
    return rollups.get_top_skus(
        load(spark, data_dir, "order_lines"), load(spark, data_dir, "sku_names")
    )


def vendor_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly revenue, cost of goods sold and margin per vendor."""
    return rollups.compute_vendor_margin(*load_sales_and_inventory(spark, data_dir))


def sales_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order lines that fail null, duplicate, consistency or referential integrity checks."""
    master_data = load(spark, data_dir, "sku_names"), load(
        spark, data_dir, "warehouses"
    )
    return quality.audit_sales(
        *load_sales_and_inventory(spark, data_dir), *master_data, AS_OF_DATE
    )


def lookalike_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mistyped SKU ids in the sales, with their likely master data match and the affected sales."""
    return quality.find_near_match_skus(
        load(spark, data_dir, "order_lines"), load(spark, data_dir, "sku_names")
    )


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's sales lift in discounted weeks."""
    return order_sizes.compute_promotion_lift(load(spark, data_dir, "order_lines"))


def demand_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines whose quantity is an outlier for their SKU."""
    return order_sizes.detect_outliers(load(spark, data_dir, "order_lines"))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of order quantity for each SKU."""
    return order_sizes.compute_price_elasticity(load(spark, data_dir, "order_lines"))


def approx_order_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate order size quantiles for each SKU."""
    return order_sizes.estimate_size_quantiles(load(spark, data_dir, "order_lines"))


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and active SKU counts per warehouse and month, and per year."""
    return sketches.distinct_orders(load(spark, data_dir, "order_lines"))


def approx_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, cardinality and top value frequency for each sales and inventory column."""
    sales_profile_df, inventory_profile_df = (
        sketches.profile_columns(load(spark, data_dir, table)).select(
            lit(table).alias("table_name"), "*"
        )
        for table in ("order_lines", "inventory")
    )
    return sales_profile_df.union(inventory_profile_df)
