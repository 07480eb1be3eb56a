"""Encode training rows as numeric features: period, history and one-hot warehouse. The SKU is not a feature."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, greatest, lit, log2

from stockcast.functions.numbers import round_half_even
from stockcast.operators.demand import Grain
from stockcast.operators.features import LABEL_COLUMN
from stockcast.runtime import collect_bounded
from stockcast.schemas import SKU_WAREHOUSE_KEYS

# Each warehouse adds a column to the feature matrix. Higher cardinality suggests a corrupt key column.
MAX_WAREHOUSES = 5000
# Significant binary digits retained when binning a quantity: four bins between consecutive powers of two.
BIN_DIGITS = 3


def binned(value: Column) -> Column:
    """Round ``value`` to ``BIN_DIGITS`` significant binary digits (multiples of 0.25 below 1), preserving the sign.

    MLlib splits at bin boundaries and uses quantile bins by default. That puts all best-sellers in one bin, even
    though they account for most of the squared error. These bins are fixed, so a row's bin is independent of other rows.
    """
    step = F.pow(
        lit(2.0), floor(log2(greatest(F.abs(value), lit(1.0)))) - (BIN_DIGITS - 1)
    )
    return round_half_even(value / step) * step


@dataclass(frozen=True)
class FeatureLayout:
    """A model's input features and their order, fitted on the training data and saved with the model."""

    period: tuple[str, ...]
    history: tuple[str, ...]
    warehouses: tuple[str, ...]
    training_rows: int

    @classmethod
    def fit(
        cls, df: DataFrame, grain: Grain, max_warehouses: int = MAX_WAREHOUSES
    ) -> FeatureLayout:
        counts = dict(
            collect_bounded(
                df.groupBy("warehouse_id").count(),
                max_warehouses,
                "distinct warehouse ids",
            )
        )
        return cls(
            grain.period,
            tuple(grain.history_columns),
            tuple(sorted(counts)),
            sum(counts.values()),
        )

    @classmethod
    def from_json(cls, text: str) -> FeatureLayout:
        fields = json.loads(text)
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in fields.items()
            }
        )

    def to_json(self) -> str:
        return json.dumps(vars(self), indent=2)

    @property
    def names(self) -> list[str]:
        """The feature names in matrix column order."""
        return [*self.period, *self.history, *self.indicators()]

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.period) + len(self.history) + len(self.warehouses)

    def indicators(self) -> dict[str, Column]:
        """Return a one-hot column per known warehouse. Unseen warehouses are encoded as all zeros."""
        return {
            f"warehouse_id_{code}": (col("warehouse_id") == code).cast("double")
            for code in self.warehouses
        }

    def values(self) -> Column:
        """Return the exact feature values as an array column."""
        return array(*self.period, *self.history, *self.indicators().values()).cast(
            "array<double>"
        )

    def with_vectors(self, df: DataFrame) -> DataFrame:
        """Add ``values`` as the MLlib vector ``features``. It is sparse, so storage does not grow with warehouse count."""
        indexer = StringIndexerModel.from_labels(
            list(self.warehouses), "warehouse_id", "_site", handleInvalid="keep"
        )
        # The encoder reads its categories from the schema and drops the last one, which holds unseen warehouses.
        # Pass only the category count, because it rejects an empty id as a category name.
        metadata = {
            "ml_attr": {"type": "nominal", "num_vals": len(self.warehouses) + 1}
        }
        indexed = indexer.transform(df).withMetadata("_site", metadata)
        encoded = (
            OneHotEncoder(inputCol="_site", outputCol="_indicators")
            .fit(indexed)
            .transform(indexed)
        )
        assembler = VectorAssembler(
            inputCols=[*self.period, *self.history, "_indicators"], outputCol="features"
        )
        # Clear the assembler's metadata so that trees treat the indicators as continuous features.
        return (
            assembler.transform(encoded)
            .select(*df.columns, "features")
            .withMetadata("features", {})
        )


def feature_matrix(df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Return each row's key columns, ``label`` and ``features``, with features in ``layout.names`` order."""
    return df.select(
        *SKU_WAREHOUSE_KEYS,
        *layout.period,
        col(LABEL_COLUMN).alias("label"),
        layout.values().alias("features"),
    )
