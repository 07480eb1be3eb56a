"""Model monthly demand as the product of a SKU level, a warehouse factor and a seasonal factor."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    broadcast,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
)

from stockcast.errors import ConvergenceError
from stockcast.models.encoding import MAX_WAREHOUSES
from stockcast.runtime import collect_bounded, materialize

MONTHS = 12
# Number of previous iterations used by Anderson acceleration.
ANDERSON_HISTORY_SIZE = 10


class Factors(NamedTuple):
    """The three factor tables. Only their products are identifiable, not the individual factors."""

    skus: DataFrame
    warehouses: DataFrame
    months: DataFrame

    def with_expected_quantity(self, demand: DataFrame) -> DataFrame:
        """Add ``expected_quantity``, the product of each row's three factors."""
        # Safe to broadcast: the warehouse count was checked during fitting.
        joined = demand.join(broadcast(self.warehouses), "warehouse_id").join(
            broadcast(self.months), "month"
        )
        expected = col("sku_factor") * col("warehouse_factor") * col("month_factor")
        return joined.join(self.skus, "sku_id").select(
            *demand.columns, expected.alias("expected_quantity")
        )


def _cell_weights(log_factors: np.ndarray) -> np.ndarray:
    """Return the outer product of warehouse and month factors. ``log_factors`` lists warehouses, then months."""
    return np.exp(log_factors[:-MONTHS, None] + log_factors[None, -MONTHS:])


def _sku_factor(log_factors: np.ndarray) -> Column:
    """Return the factor that makes a SKU's expected total equal its actual total."""
    weights = lit(_cell_weights(log_factors).ravel())
    return col("quantity") / aggregate(
        "cells", lit(0.0), lambda acc, x: acc + x.rows * weights[x.cell]
    )


def _correction(actual: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the log factors that scale ``expected`` to match the row sums, then the column sums, of ``actual``."""
    warehouse_scale = actual.sum(axis=1) / expected.sum(axis=1)
    monthly_totals = actual.sum(axis=0)
    month_scale = np.divide(
        monthly_totals,
        warehouse_scale @ expected,
        out=np.ones(MONTHS),
        where=monthly_totals > 0,
    )
    return np.log(np.concatenate([warehouse_scale, month_scale]))


def _extrapolate(
    iterates: list[np.ndarray], corrections: list[np.ndarray]
) -> np.ndarray:
    """Apply Anderson acceleration (Walker and Ni, 2011), combining recent steps to minimise the residual."""
    steps = np.add(iterates, corrections)
    coefficients = np.linalg.lstsq(
        np.diff(corrections, axis=0).T, corrections[-1], rcond=1e-10
    )[0]
    return steps[-1] - np.clip(coefficients @ np.diff(steps, axis=0), -2, 2)


def fit_factors(
    demand: DataFrame,
    tolerance: float = 1e-6,
    max_passes: int = 200,
    max_warehouses: int = MAX_WAREHOUSES,
) -> Factors:
    """Fit factors that reproduce the marginal total of every SKU, warehouse and calendar month.

    Uses iterative proportional fitting on monthly ``demand`` rows with positive quantities. The input is
    read several times, so callers should materialize it. SKU levels are derived row by row from the other
    factors, so each pass shuffles and collects only the warehouse-by-month table.
    """
    spark = demand.sparkSession
    totals = demand.groupBy("warehouse_id", "month").agg(F.sum("order_quantity"))
    totals = collect_bounded(
        totals, max_warehouses * MONTHS, "combinations of warehouse and month"
    )
    warehouses = sorted({warehouse_id for warehouse_id, _, _ in totals})
    actual = np.zeros((len(warehouses), MONTHS))
    for warehouse_id, month, quantity in totals:
        actual[warehouses.index(warehouse_id), month - 1] = quantity

    warehouse_index = (
        array_position(lit(warehouses).cast("array<string>"), col("warehouse_id")) - 1
    )
    cell_index = warehouse_index * MONTHS + col("month") - 1
    cells = demand.groupBy("sku_id", cell_index.cast("int").alias("cell")).agg(
        count("*").alias("rows"), F.sum("order_quantity").alias("quantity")
    )
    skus = materialize(
        cells.groupBy("sku_id").agg(
            F.sum("quantity").alias("quantity"),
            collect_list(struct("cell", "rows")).alias("cells"),
        )
    )

    def compute_expected_totals(log_factors: np.ndarray) -> np.ndarray:
        levels = skus.select(_sku_factor(log_factors).alias("level"), "cells").select(
            "level", inline("cells")
        )
        exposure = np.zeros(actual.size)
        for index, level in (
            levels.groupBy("cell").agg(F.sum(col("level") * col("rows"))).collect()
        ):
            exposure[index] = level
        return exposure.reshape(actual.shape) * _cell_weights(log_factors)

    log_factors, iterates, corrections = np.zeros(len(warehouses) + MONTHS), [], []
    for _ in range(max_passes):
        correction = _correction(actual, compute_expected_totals(log_factors))
        if np.abs(correction).max() <= tolerance:
            break
        if corrections and np.linalg.norm(correction) > 2 * np.linalg.norm(
            corrections[-1]
        ):
            # The extrapolation overshot: fall back to the unaccelerated step and reset the history.
            log_factors, iterates, corrections = iterates[-1] + corrections[-1], [], []
        else:
            iterates = [*iterates[-ANDERSON_HISTORY_SIZE:], log_factors]
            corrections = [*corrections[-ANDERSON_HISTORY_SIZE:], correction]
            log_factors = _extrapolate(iterates, corrections)
    else:
        raise ConvergenceError(
            f"the sums still differ by more than {tolerance:g} after {max_passes} passes"
        )

    factors = np.exp(log_factors)
    warehouse_ids = pa.array(warehouses, pa.string())
    months = np.arange(1, MONTHS + 1, dtype=np.int32)
    return Factors(
        skus.select("sku_id", _sku_factor(log_factors).alias("sku_factor")),
        spark.createDataFrame(
            pa.table(
                {"warehouse_id": warehouse_ids, "warehouse_factor": factors[:-MONTHS]}
            )
        ),
        spark.createDataFrame(
            pa.table({"month": months, "month_factor": factors[-MONTHS:]})
        ),
    )
