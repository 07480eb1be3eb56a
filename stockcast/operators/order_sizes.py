"""Order size analysis per SKU: summary statistics, outliers, price elasticity and promotion lift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    ln,
    median,
    percentile_approx,
    regr_slope,
    struct,
    when,
)

from stockcast.functions.dates import week_start
from stockcast.functions.numbers import round_for_comparison, zero_if_negligible
from stockcast.operators.ordering import compute_weighted_median
from stockcast.operators.skew import skew_aware_left_join
from stockcast.runtime import materialize, materialize_as_parquet


def _filter_valid_purchases(sales: DataFrame) -> DataFrame:
    return sales.filter(isnotnull("sku_id") & (col("order_quantity") > 0))


def compute_order_size_stats(sales: DataFrame) -> DataFrame:
    """Compute each SKU's line count (``lines``), exact median order size and median absolute deviation.

    Both medians are computed from a histogram of order sizes, so a hot SKU's lines are never shuffled to one task.
    """
    line_count = col("count")
    histogram = materialize(
        _filter_valid_purchases(sales).groupBy("sku_id", "order_quantity").count()
    )
    medians = compute_weighted_median(
        histogram, "order_quantity", line_count, ["sku_id"]
    )
    with_median = histogram.join(
        medians.withColumnRenamed("median", "median_quantity"), "sku_id"
    )
    abs_deviations = materialize(
        with_median.withColumn(
            "distance", F.abs(col("order_quantity") - col("median_quantity"))
        )
    )
    median_deviations = compute_weighted_median(
        abs_deviations, "distance", line_count, ["sku_id", "median_quantity"]
    )
    totals = histogram.groupBy("sku_id").agg(F.sum(line_count).alias("lines"))
    return median_deviations.withColumnRenamed("median", "median_deviation").join(
        totals, "sku_id"
    )


def detect_outliers(sales: DataFrame, mad_threshold: float = 5.0) -> DataFrame:
    """Return lines whose quantity is more than ``mad_threshold`` median absolute deviations from the SKU median."""
    sku_stats = materialize_as_parquet(
        compute_order_size_stats(sales).filter(col("median_deviation") > 0)
    )
    abs_deviation = F.abs(col("order_quantity") - col("median_quantity"))
    with_stats = skew_aware_left_join(
        _filter_valid_purchases(sales),
        sku_stats,
        "sku_id",
        "lines",
        struct("order_number", "order_date"),
    )
    outliers = with_stats.filter(
        abs_deviation > mad_threshold * col("median_deviation")
    )
    return outliers.select(
        "order_number",
        "order_date",
        "sku_id",
        "warehouse_id",
        "order_quantity",
        "median_quantity",
        "median_deviation",
    )


def estimate_size_quantiles(
    sales: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate each SKU's order size ``percentiles`` using a mergeable sketch of bounded size."""
    approx_quantiles = percentile_approx(
        "order_quantity",
        [percentile / 100 for percentile in percentiles],
        round(1 / rank_error),
    )
    sku_stats = (
        _filter_valid_purchases(sales)
        .groupBy("sku_id")
        .agg(count("*").alias("line_count"), approx_quantiles.alias("sizes"))
    )
    percentile_cols = [
        col("sizes")[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
    return sku_stats.select("sku_id", "line_count", *percentile_cols)


def compute_price_elasticity(sales: DataFrame) -> DataFrame:
    """Compute the regression slope of log quantity on log price for each SKU sold at two or more prices."""
    sales_by_sku = (
        _filter_valid_purchases(sales)
        .filter(col("unit_sale_price") > 0)
        .groupBy("sku_id")
    )
    return sales_by_sku.agg(
        count("*").alias("line_count"),
        count_distinct("unit_sale_price").alias("price_count"),
        zero_if_negligible(
            regr_slope(ln("order_quantity"), ln("unit_sale_price"))
        ).alias("elasticity"),
    ).filter(col("price_count") >= 2)


def compute_promotion_lift(sales: DataFrame, min_discount: float = 0.1) -> DataFrame:
    """Compute each SKU's sales lift in weeks priced at least ``min_discount`` below its median weekly price.

    Promotions explain demand spikes that the models treat as noise because they have no price features.
    """
    quantity = col("order_quantity")
    weekly_sales = _filter_valid_purchases(sales).filter(
        (col("unit_sale_price") > 0) & isnotnull("order_date")
    )
    weekly_sales = weekly_sales.groupBy("sku_id", week_start("order_date")).agg(
        F.sum(quantity).alias("quantity"),
        (F.sum(quantity * col("unit_sale_price")) / F.sum(quantity)).alias("price"),
    )
    weekly_sales = weekly_sales.withColumn(
        "usual_price", median("price").over(Window.partitionBy("sku_id"))
    )
    is_promoted = (
        round_for_comparison(1 - col("price") / col("usual_price")) >= min_discount
    )
    sku_stats = weekly_sales.groupBy("sku_id", "usual_price").agg(
        count_if(is_promoted).alias("promoted_weeks"),
        avg(when(is_promoted, col("quantity"))).alias("promoted_quantity"),
        avg(when(~is_promoted, col("quantity"))).alias("usual_quantity"),
    )
    lift = col("promoted_quantity") / col("usual_quantity")
    return sku_stats.filter(col("promoted_weeks") > 0).withColumn("lift", lift)
