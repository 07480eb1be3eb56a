"""Chronological train/test splits."""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from stockcast.errors import NotEnoughDataError
from stockcast.operators.demand import Grain
from stockcast.operators.ordering import add_global_row_number
from stockcast.schemas import SKU_WAREHOUSE_KEYS

TRAIN_RATIO = 0.75
NUM_FOLDS = 3


def date_split_label(cutoff: dt.date) -> Column:
    """Return ``train`` if ``order_date`` is before ``cutoff``, ``test`` if on or after it, and null if it is null."""
    return when(col("order_date") < cutoff, "train").when(
        col("order_date") >= cutoff, "test"
    )


@dataclass(frozen=True)
class Holdout:
    """A train/test split whose ``rows`` have ``position``, ``split`` and ``fold`` (null for test rows) columns."""

    rows: DataFrame
    grain: Grain
    train_rows: int
    test_rows: int
    folds: int

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(col("split") == "test")

    def require_both_sides(self) -> None:
        """Raise ``NotEnoughDataError`` if the training set or the test set is empty."""
        if not self.train_rows or not self.test_rows:
            raise NotEnoughDataError(
                f"the {self.grain.name}ly split has {self.train_rows} training and {self.test_rows} test rows"
            )


def split_chronologically(
    features_df: DataFrame,
    grain: Grain,
    train_ratio: float = TRAIN_RATIO,
    num_folds: int = NUM_FOLDS,
) -> Holdout:
    """Assign the first ``train_ratio`` of the rows, ordered by period, SKU and warehouse, to the training set.

    The split boundary may fall inside a period. Training rows are divided into contiguous folds of
    equal size, with any remainder distributed over the earliest folds.
    """
    if not 0 < train_ratio < 1:
        raise ValueError(
            f"the training share must lie between 0 and 1, not {train_ratio}"
        )
    if num_folds < 2:
        raise ValueError(f"validation needs at least two folds, not {num_folds}")
    numbered_df, row_count = add_global_row_number(
        features_df, [*grain.period, *SKU_WAREHOUSE_KEYS]
    )
    train_count = math.floor(row_count * Fraction(str(train_ratio)))
    fold_size, remainder = divmod(train_count, num_folds)
    position = col("position")
    fold = sum(
        (position > index * fold_size + min(index, remainder)).cast("int")
        for index in range(1, num_folds)
    )
    is_train = position <= train_count
    split_df = numbered_df.withColumns(
        {
            "split": when(is_train, "train").otherwise("test"),
            "fold": when(is_train, fold),
        }
    )
    return Holdout(split_df, grain, train_count, row_count - train_count, num_folds)
