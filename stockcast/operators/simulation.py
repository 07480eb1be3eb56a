"""Backtest the reorder policy against historical sales to measure inventory levels and lost sales."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    datediff,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
)

from stockcast.functions.numbers import round_for_comparison
from stockcast.operators.demand import daily_demand
from stockcast.operators.stock import last_days, reorder_points, stock_positions
from stockcast.schemas import SKU_WAREHOUSE_KEYS

# Lost sales within this tolerance are rounding error and do not count as a stockout day.
LOST_SALES_TOLERANCE = 1e-9

_RESULT_SCHEMA = """
    sku_id string, warehouse_id string, target_stock double, purchase_count long, purchased_quantity double,
    demand_quantity double, lost_quantity double, stockout_days long, fill_rate double, mean_stock double,
    closing_stock double
"""


def _simulate_daily_inventory(
    demand_matrix: np.ndarray,
    reorder_point: np.ndarray,
    target: np.ndarray,
    lead_days: np.ndarray,
) -> dict:
    """Simulate daily inventory, vectorized across SKU-warehouse pairs. ``demand_matrix`` has shape (days, pairs)."""
    n_days, n_pairs = demand_matrix.shape
    # The extra row holds receipts scheduled after the simulation ends.
    receipts = np.zeros((n_days + 1, n_pairs))
    on_hand = target.copy()
    reorder_threshold = reorder_point.round(6)
    on_order, purchased_quantity, lost_quantity, on_hand_sum = np.zeros((4, n_pairs))
    purchase_count, stockout_days = np.zeros((2, n_pairs), np.int64)
    for day, demand in enumerate(demand_matrix):
        on_hand = on_hand + receipts[day] - demand
        on_order = on_order - receipts[day]
        lost_quantity = lost_quantity - np.minimum(on_hand, 0)
        stockout_days = stockout_days + (-on_hand > LOST_SALES_TOLERANCE)
        on_hand = np.maximum(on_hand, 0)
        on_hand_sum += on_hand
        reorder_indices = np.flatnonzero(
            (on_hand + on_order).round(6) < reorder_threshold
        )
        reorder_quantity = (target - (on_hand + on_order))[reorder_indices]
        receipts[
            np.minimum(day + lead_days[reorder_indices], n_days), reorder_indices
        ] += reorder_quantity
        on_order[reorder_indices] += reorder_quantity
        purchased_quantity[reorder_indices] += reorder_quantity
        purchase_count[reorder_indices] += 1
    total_demand = np.maximum(demand_matrix, 0).sum(axis=0)
    return {
        "purchase_count": purchase_count,
        "purchased_quantity": purchased_quantity,
        "demand_quantity": total_demand,
        "lost_quantity": lost_quantity,
        "stockout_days": stockout_days,
        "fill_rate": pa.array(
            1 - lost_quantity / np.where(total_demand > 0, total_demand, 1),
            mask=total_demand == 0,
        ),
        "mean_stock": on_hand_sum / n_days,
        "closing_stock": on_hand,
    }


def simulate_reordering(
    sales: DataFrame,
    inventory: DataFrame,
    as_of: dt.date,
    days: int = 365,
    cover_days: int = 28,
) -> DataFrame:
    """Simulate purchases, stock and lost sales over the last ``days`` for each SKU-warehouse pair with a reorder point.

    Stock starts at the order-up-to level: the reorder point plus ``cover_days`` of mean demand. Each day, scheduled
    receipts are added and sales are deducted; unmet demand is lost. If on-hand plus on-order stock is then below the
    reorder point, one purchase order restores it to the order-up-to level and arrives after the average lead time.
    """
    lead_days = greatest(ceil(least("average_lead_time", lit(days))), lit(1))
    demand_rate = greatest("daily_mean", lit(0.0))
    valid_reorder_points = reorder_points(sales, inventory, as_of, days).filter(
        isnotnull("reorder_point")
    )
    policies = valid_reorder_points.join(
        stock_positions(inventory).select(
            *SKU_WAREHOUSE_KEYS, lead_days.alias("lead_days")
        ),
        list(SKU_WAREHOUSE_KEYS),
    ).select(
        *SKU_WAREHOUSE_KEYS,
        ceil(round_for_comparison(col("reorder_point") + cover_days * demand_rate))
        .cast("double")
        .alias("target_stock"),
        *["reorder_point", "lead_days"],
    )
    day_index = (days - 1 - datediff(lit(as_of), "order_date")).alias("day")
    history = daily_demand(last_days(sales, as_of, days)).groupBy(*SKU_WAREHOUSE_KEYS)
    history = history.agg(collect_list(struct(day_index, "quantity")).alias("history"))

    def simulate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch["history"].flatten()
            demand_matrix = np.zeros((days, len(batch)))
            demand_matrix[
                entries.field("day"), batch["history"].value_parent_indices()
            ] = entries.field("quantity")
            metrics = _simulate_daily_inventory(
                demand_matrix,
                *(
                    batch[name].to_numpy()
                    for name in ("reorder_point", "target_stock", "lead_days")
                ),
            )
            yield pa.record_batch(
                {
                    **{
                        name: batch[name]
                        for name in (*SKU_WAREHOUSE_KEYS, "target_stock")
                    },
                    **metrics,
                }
            )

    return policies.join(history, list(SKU_WAREHOUSE_KEYS), "left").mapInArrow(
        simulate_batches, _RESULT_SCHEMA
    )
