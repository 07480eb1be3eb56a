"""Sales aggregations for management reporting: subtotals, regional rollups, top SKUs and vendor margins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    desc,
    explode,
    grouping,
    inline,
    isnotnull,
    lit,
    lower,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    trim,
    when,
    year,
)

from stockcast.functions.numbers import sum_money, total, zero_if_negligible
from stockcast.operators.demand import filter_series_lines

UNKNOWN_LABEL = "(unknown)"


def _order_year() -> Column:
    return year("order_date").alias("year")


def _sales_agg_exprs() -> list[Column]:
    return [
        count("*").alias("line_count"),
        total("order_quantity").alias("quantity"),
        sum_money("revenue").alias("revenue"),
    ]


def _rollup_agg_exprs() -> list[Column]:
    return [
        F.sum("line_count").alias("line_count"),
        F.sum("quantity").alias("quantity"),
        sum_money("revenue").alias("revenue"),
    ]


def build_sales_cube(sales: DataFrame) -> DataFrame:
    """Build a cube of line count, distinct orders, quantity and revenue by year, warehouse and customer type.

    ``level`` is a grouping ID with one bit per rolled-up dimension (4, 2 and 1), which distinguishes a subtotal
    from a null in the data.

    A distinct count inside the cube would shuffle every order eight times. Instead, each order is reduced to the
    set of cells it appears in (bounded by the number of cells), and orders with equal sets are counted together.
    """
    dimensions = ["year", "warehouse_id", "customer_type"]
    order_lines = sales.withColumn("year", _order_year())
    cell = struct(*dimensions)
    totals = (
        order_lines.groupBy(*dimensions)
        .agg(*_sales_agg_exprs())
        .withColumn("cells", array(cell))
        .drop(*dimensions)
    )
    orders = order_lines.filter(isnotnull("order_number")).groupBy("order_number")
    orders = orders.agg(sort_array(collect_set(cell)).alias("cells"))
    order_counts = orders.groupBy("cells").agg(count("*").alias("order_count"))

    def roll_up_cell(base_cell: Column) -> Column:
        grouped_flags = [col("level").bitwiseAND(bit) == 0 for bit in (4, 2, 1)]
        return struct(
            *[
                when(is_grouped, base_cell[name]).alias(name)
                for is_grouped, name in zip(grouped_flags, dimensions)
            ]
        )

    levels = totals.unionByName(order_counts, allowMissingColumns=True)
    levels = levels.withColumn("level", explode(sequence(lit(0), lit(7))))
    exploded_cells = levels.select(
        "*", inline(array_distinct(transform("cells", roll_up_cell)))
    )
    cube = exploded_cells.groupBy("level", *dimensions).agg(
        total("order_count").alias("order_count"), *_rollup_agg_exprs()
    )
    return cube.select(
        "level", *dimensions, "line_count", "order_count", "quantity", "revenue"
    )


def build_regional_rollup(sales: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Roll up sales by warehouse, province and country, with a grand total. Every level includes all order lines."""
    warehouse_totals = sales.groupBy("warehouse_id").agg(*_sales_agg_exprs())
    with_region = warehouse_totals.join(
        warehouses, col("warehouse_id") == col("warehouse_code"), "left"
    ).withColumns({"country": trim("country"), "province": trim("province")})
    dimensions = ["country", "province", "warehouse_id"]
    level = (
        when(grouping("country") == 1, "total")
        .when(grouping("province") == 1, "country")
        .when(grouping("warehouse_id") == 1, "province")
        .otherwise("warehouse")
    )
    rollup = (
        with_region.fillna(UNKNOWN_LABEL, dimensions)
        .rollup(*dimensions)
        .agg(level.alias("level"), *_rollup_agg_exprs())
    )
    return rollup.select("level", *dimensions, "line_count", "quantity", "revenue")


def get_top_skus(sales: DataFrame, sku_names: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` SKUs by revenue per warehouse and year, with their names."""
    yearly_sales = (
        filter_series_lines(sales)
        .groupBy("warehouse_id", _order_year(), "sku_id")
        .agg(*_sales_agg_exprs())
    )
    # Spark applies the top-N limit within each task before this window's shuffle.
    rank_window = Window.partitionBy("warehouse_id", "year").orderBy(
        desc("revenue"), "sku_id"
    )
    top_skus = yearly_sales.withColumn(
        "position", row_number().over(rank_window)
    ).filter(col("position") <= top_n)
    name_lookup = sku_names.groupBy("sku_id").agg(F.min("sku_name").alias("sku_name"))
    return top_skus.join(name_lookup, "sku_id", "left").select(
        "warehouse_id", "year", "position", "sku_id", "sku_name", "quantity", "revenue"
    )


def get_cheapest_vendors(inventory: DataFrame) -> DataFrame:
    """Return each SKU's lowest ``cost_per_sku`` and its ``vendor``, with the name trimmed and lowercased."""
    offers = inventory.select(
        "sku_id", "cost_per_sku", lower(trim("vendor_name")).alias("vendor")
    )
    offers = offers.filter((col("vendor") != "") & isnotnull("cost_per_sku"))
    cheapest_offers = offers.groupBy("sku_id").agg(
        F.min(struct("cost_per_sku", "vendor")).alias("offer")
    )
    return cheapest_offers.select("sku_id", "offer.*")


def compute_vendor_margin(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute revenue, cost of goods and margin per vendor and year, attributing each SKU to its cheapest vendor."""
    valid_sales = sales.dropna(subset=["order_date", "order_quantity", "revenue"])
    yearly_sales = valid_sales.groupBy("sku_id", _order_year()).agg(*_sales_agg_exprs())
    sales_by_vendor_year = yearly_sales.join(
        get_cheapest_vendors(inventory), "sku_id"
    ).groupBy("vendor", "year")
    return sales_by_vendor_year.agg(
        count("*").alias("sku_count"),
        sum_money("revenue").alias("revenue"),
        F.sum(col("quantity") * col("cost_per_sku")).alias("cost_of_goods"),
    ).withColumn(
        "margin", zero_if_negligible(col("revenue") - col("cost_of_goods"), 1e-6)
    )
