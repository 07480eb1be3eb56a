"""Data quality checks on stored order lines: internal consistency and referential integrity with master data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, trim, upper, when

from stockcast.functions.numbers import sum_money, round_for_comparison, total
from stockcast.runtime import repartition_by_size
from stockcast.schemas import SKU_WAREHOUSE_KEYS, SALES

# Allow a one-cent rounding difference between revenue and quantity times price.
REVENUE_TOLERANCE = 0.01


def _build_quality_rules(as_of: dt.date) -> dict[str, Column]:
    quantity = col("order_quantity")
    revenue_diff = F.abs(col("revenue") - quantity * col("unit_sale_price"))
    return {
        **{f"null_{name}": isnull(name) for name in SALES.names},
        "zero_quantity": quantity == 0,
        "negative_quantity": quantity < 0,
        "revenue_mismatch": (revenue_diff > REVENUE_TOLERANCE)
        & (round_for_comparison(revenue_diff) > REVENUE_TOLERANCE),
        "post_dated": col("order_date") > as_of,
    }


def audit_sales(
    sales: DataFrame,
    inventory: DataFrame,
    sku_names: DataFrame,
    warehouses: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Return one row per rule with its number of failing lines, using a count and one scan of ``sales``.

    Failures are aggregated per SKU-warehouse pair before joining the master data to avoid join skew.
    """
    occurrences = col("copies")
    line_rules = _build_quality_rules(as_of)
    # Nearly all lines are distinct, so map-side aggregation would use memory without reducing the shuffle.
    distinct_lines = (
        repartition_by_size(sales, *SALES.names)
        .groupBy(*SALES.names)
        .agg(count("*").alias("copies"))
    )
    pair_counts = distinct_lines.groupBy(*SKU_WAREHOUSE_KEYS).agg(
        F.sum(occurrences).alias("total_rows"),
        F.sum(occurrences - 1).alias("repeated_row"),
        *[
            F.sum(when(is_violated, occurrences)).alias(rule)
            for rule, is_violated in line_rules.items()
        ],
    )

    reference_tables = {
        "unnamed_sku": sku_names.select("sku_id"),
        "unstocked_sku": inventory.select("sku_id"),
        "unknown_warehouse": warehouses.select(
            col("warehouse_code").alias("warehouse_id")
        ),
    }
    for rule, reference in reference_tables.items():
        (join_key,) = reference.columns
        pair_counts = pair_counts.join(
            reference.distinct().withColumn("listed", lit(True)), join_key, "left"
        )
        pair_counts = pair_counts.withColumn(
            rule, when(isnotnull(join_key) & isnull("listed"), col("total_rows"))
        )
        pair_counts = pair_counts.drop("listed")

    rule_names = [*line_rules, "repeated_row", *reference_tables]
    totals = pair_counts.agg(
        *[total(name).alias(name) for name in ["total_rows", *rule_names]]
    )
    return totals.unpivot("total_rows", rule_names, "rule", "failing_rows").select(
        "rule", "failing_rows", "total_rows"
    )


def find_near_match_skus(sales: DataFrame, sku_names: DataFrame) -> DataFrame:
    """Find sold SKU IDs that match the product list only after trimming and normalizing case.

    Keys are compared exactly everywhere else, so each mismatch splits a series in two until it is corrected.
    """
    normalized_id = upper(trim("sku_id")).alias("plain")
    listed_skus = sku_names.select("sku_id").distinct()
    sku_totals = sales.groupBy("sku_id").agg(
        count("*").alias("line_count"), sum_money("revenue").alias("revenue")
    )
    canonical_ids = listed_skus.groupBy(normalized_id).agg(
        F.min("sku_id").alias("listed_sku_id")
    )
    # Avoid an anti join: Spark would push it below the aggregation and sort all of a hot SKU's lines in one task.
    flagged = sku_totals.join(
        listed_skus.withColumn("listed", lit(True)), "sku_id", "left"
    )
    unmatched = flagged.filter(isnull("listed")).select("*", normalized_id)
    return unmatched.join(canonical_ids, "plain").select(
        "sku_id", "listed_sku_id", "line_count", "revenue"
    )
