"""Hierarchical forecast reconciliation across SKU-warehouse pairs, SKUs, warehouses and the grand total.

Uses weighted least squares: the result is the coherent forecast that minimises the sum of squared adjustments
divided by error variances. At the optimum, each SKU, each warehouse and the total has a Lagrange multiplier equal
to its adjustment divided by its variance, and each pair is adjusted in the opposite direction to the sum of its
three multipliers. A SKU's multiplier can be derived from its own few rows once the others are known, which leaves
one equation per warehouse and one for the total, regardless of the number of SKUs.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from stockcast.errors import ConvergenceError
from stockcast.models.smoothing import exponential_smoothing
from stockcast.runtime import (
    collect_bounded,
    materialize,
    materialize_as_parquet,
    repartition_by_size,
)
from stockcast.schemas import SKU_WAREHOUSE_KEYS

# Bounds the warehouse-by-warehouse matrix collected to the driver.
MAX_WAREHOUSES = 1000


def _hierarchy_level() -> Column:
    has_sku, has_warehouse = map(isnotnull, SKU_WAREHOUSE_KEYS)
    return (
        when(has_sku & has_warehouse, "pair")
        .when(has_sku, "sku")
        .when(has_warehouse, "warehouse")
        .otherwise("total")
    )


def base_forecasts(weekly_demand: DataFrame, last_week: dt.date) -> DataFrame:
    """Apply exponential smoothing independently to each series at all four levels. Rolled-up keys are null.

    A SKU and its pairs are aggregated and smoothed in one task. The few warehouse and total series are
    partially aggregated before the shuffle.
    """

    def aggregate_and_smooth(df: DataFrame) -> DataFrame:
        rollup_key = explode(array("warehouse_id", lit(None)))
        series = df.withColumn("warehouse_id", rollup_key).groupBy(
            *SKU_WAREHOUSE_KEYS, "week_start"
        )
        return exponential_smoothing(
            series.agg(F.sum("quantity").alias("quantity")), last_week
        )

    weekly_demand = materialize_as_parquet(weekly_demand)
    lower_levels = aggregate_and_smooth(repartition_by_size(weekly_demand, "sku_id"))
    upper_levels = aggregate_and_smooth(
        weekly_demand.withColumn("sku_id", lit(None).cast("string"))
    )
    return lower_levels.union(upper_levels).select(
        _hierarchy_level().alias("level"),
        *SKU_WAREHOUSE_KEYS,
        col("predicted_quantity").alias("base_quantity"),
        greatest(col("squared_error") / col("weeks"), lit(1.0)).alias("error_variance"),
    )


def _aggregate_by_sku(forecasts: DataFrame, warehouse_index: Column) -> DataFrame:
    """Return each SKU's ``rows``, ``pairs``, ``surplus`` (pair total minus SKU forecast) and total ``variance``."""
    base_quantity = col("base_quantity")
    is_pair = col("level") == "pair"
    row = struct(warehouse_index.alias("site"), *forecasts.columns)
    return (
        forecasts.filter(isnotnull("sku_id"))
        .groupBy("sku_id")
        .agg(
            collect_list(row).alias("rows"),
            collect_list(when(is_pair, row)).alias("pairs"),
            F.sum(when(is_pair, base_quantity).otherwise(-base_quantity)).alias(
                "surplus"
            ),
            F.sum("error_variance").alias("variance"),
        )
    )


def _warehouse_sums(
    skus: DataFrame, num_warehouses: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each warehouse's sum of pairs under the SKU constraints alone, and a sensitivity matrix.

    The matrix gives the decrease in each sum per unit of each warehouse's multiplier.
    """
    left, right = col("one"), col("other")
    is_diagonal = left.site == right.site
    variance_share = left.error_variance / col("variance")
    cells = skus.withColumn("one", explode("pairs")).withColumn(
        "other", explode("pairs")
    )
    totals = cells.groupBy(left.site, right.site).agg(
        F.sum(
            when(
                is_diagonal, left.base_quantity - variance_share * col("surplus")
            ).otherwise(0.0)
        ),
        F.sum(
            variance_share
            * (when(is_diagonal, col("variance")).otherwise(0.0) - right.error_variance)
        ),
    )
    sums = np.zeros(num_warehouses)
    sensitivity = np.zeros((num_warehouses, num_warehouses))
    for row, column, quantity, slope in totals.collect():
        sums[row] += quantity
        sensitivity[row, column] = slope
    return sums, sensitivity


def _validate_coherence(reconciled: DataFrame, tolerance: float) -> None:
    quantity = col("reconciled_quantity")
    negated_sums = (
        reconciled.filter("level = 'pair'")
        .cube(*SKU_WAREHOUSE_KEYS)
        .agg(F.sum(-quantity))
    )
    errors = (
        reconciled.select(*SKU_WAREHOUSE_KEYS, quantity)
        .union(negated_sums)
        .groupBy(*SKU_WAREHOUSE_KEYS)
        .agg(
            (F.abs(F.sum(quantity)) / greatest(F.max(F.abs(quantity)), lit(1.0))).alias(
                "gap"
            )
        )
    )
    max_error = errors.agg(F.max("gap")).first()[0] or 0.0
    if not max_error <= tolerance:
        raise ConvergenceError(
            f"a series differs from the sum of its pairs by {max_error:g}, more than {tolerance:g}"
        )


def reconcile(
    forecasts: DataFrame, tolerance: float = 1e-6, max_warehouses: int = MAX_WAREHOUSES
) -> DataFrame:
    """Add ``reconciled_quantity`` to ``base_forecasts`` output so that every series equals the sum of its pairs."""
    forecasts = materialize(forecasts)
    upper_rows = collect_bounded(
        forecasts.filter(isnull("sku_id")),
        max_warehouses + 1,
        "warehouses and their total",
    )
    if not upper_rows:
        return forecasts.withColumn("reconciled_quantity", col("base_quantity"))
    upper_rows.sort(key=lambda row: (row.warehouse_id is None, row.warehouse_id))
    warehouses = [row.warehouse_id for row in upper_rows[:-1]]
    warehouse_index = coalesce(
        array_position(lit(warehouses), col("warehouse_id")) - 1, lit(len(warehouses))
    ).cast("int")
    skus = _aggregate_by_sku(forecasts, warehouse_index)

    sums, sensitivity = _warehouse_sums(skus, len(warehouses))
    base_quantities, variances = np.array(
        [(row.base_quantity, row.error_variance) for row in upper_rows]
    ).T
    summing_matrix = np.vstack([np.eye(len(warehouses)), np.ones(len(warehouses))])
    multipliers = np.linalg.solve(
        np.diag(variances) + summing_matrix @ sensitivity @ summing_matrix.T,
        summing_matrix @ sums - base_quantities,
    )

    upper_multipliers = lit(summing_matrix.T @ multipliers)
    residual = aggregate(
        "pairs",
        col("surplus"),
        lambda acc, pair: acc - pair.error_variance * upper_multipliers[pair.site],
    )
    lower_levels = skus.select(
        (residual / col("variance")).alias("pull"), inline("rows")
    )
    pair_multiplier = -col("pull") - upper_multipliers[col("site")]
    lower_levels = lower_levels.select(
        *forecasts.columns,
        when(col("level") == "pair", pair_multiplier).otherwise(col("pull")),
    )
    all_levels = (
        forecasts.filter(isnull("sku_id"))
        .withColumn("pull", lit(multipliers)[warehouse_index])
        .union(lower_levels)
    )
    quantity = col("base_quantity") + col("pull") * col("error_variance")
    reconciled = materialize(
        all_levels.select(*forecasts.columns, quantity.alias("reconciled_quantity"))
    )
    _validate_coherence(reconciled, tolerance)
    return reconciled
