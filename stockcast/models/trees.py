"""Global random forest and gradient-boosted tree models, trained across all series with MLlib."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain

import numpy as np
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockcast.errors import NotEnoughDataError
from stockcast.models.encoding import MAX_WAREHOUSES, FeatureLayout, binned
from stockcast.operators.demand import Grain
from stockcast.operators.features import LABEL_COLUMN
from stockcast.runtime import (
    ResourceLimiter,
    cache_bytes,
    materialize,
    run_concurrently,
)
from stockcast.schemas import SKU_WAREHOUSE_KEYS
from stockcast.sources import filesystem

SEED = 42
PREDICTION = "predicted_quantity"
LAYOUT_FILE = "layout.json"
# Enough bins for all quantities from -1,000 to 1,000,000. If more are needed, MLlib merges rare ones.
MAX_BINS = 128

# A forest is trained as subforests of this many trees, or half as many beyond this depth. The trees are independent
# either way, but MLlib sends every unfinished tree to every task at every level, which makes one large fit far slower.
TREES_PER_SUBFOREST = 50
DEEP_TREE_THRESHOLD = 7

# Each partition emits histograms for every active node, so the overhead of small partitions outweighs their benefit.
MIN_PARTITION_ROWS = 100_000
MAX_PARTITION_ROWS = 4_000_000

# Histogram memory per task and pass. A wide pass uses MLlib's default; a narrow pass covers about 1,000 nodes,
# which fit in the CPU cache. At that node count, every 16 one-hot warehouse features need one more megabyte.
WIDE_PASS_MB = 256
NARROW_PASS_MB = 8
INDICATORS_PER_MB = 16

# Each running fit caches its own copy of the data: this many bytes per row, plus 4 per feature and per subforest tree.
CACHED_ROW_BYTES = 104
# A forest may also cache each row's current node ID in every tree. MLlib keeps that array for its last three passes.
NODE_ID_COPIES = 3
NODE_ID_ROW_BYTES = 24
# Each array derives from the previous one. Only very deep trees take enough passes to need their lineage truncated.
NODE_ID_CHECKPOINT_PASSES = 30
# Data that spills to disk is reread on every pass. Rows are unevenly distributed across executors, so leave headroom.
CACHE_SHARE = 0.7
# A pass waits for its last task. If one fit would use less than this fraction of the cores, run a second on idle ones.
BUSY_SHARE = 0.75
_RUNNING_FITS = ResourceLimiter()


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a random forest that considers all features at every split.

    MLlib has no minimum row count for splitting a node, so ``min_split`` is recorded but has no effect.
    """

    trees: int = 250
    max_depth: int = 9
    min_split: int = 6
    min_leaf: int = 2

    def __post_init__(self) -> None:
        if self.trees < 1:
            raise ValueError(f"a forest needs at least one tree, not {self.trees}")

    @property
    def grove_trees(self) -> int:
        return (
            TREES_PER_SUBFOREST // 2
            if self.max_depth > DEEP_TREE_THRESHOLD
            else TREES_PER_SUBFOREST
        )

    @property
    def node_id_bytes(self) -> int:
        """Bytes that one subforest's node IDs add to each cached row."""
        return NODE_ID_COPIES * (NODE_ID_ROW_BYTES + 4 * self.grove_trees)

    def estimators(self, seed: int) -> list[RandomForestRegressor]:
        return [
            RandomForestRegressor(
                numTrees=min(self.grove_trees, self.trees - tree_offset),
                maxDepth=self.max_depth,
                minInstancesPerNode=self.min_leaf,
                featureSubsetStrategy="all",
                checkpointInterval=NODE_ID_CHECKPOINT_PASSES,
                # MLlib adds the partition index to the seed, so consecutive seeds would share random sequences.
                seed=seed + (tree_offset << 32),
            )
            for tree_offset in range(0, self.trees, self.grove_trees)
        ]


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient-boosted trees (GBT) with squared error loss."""

    rounds: int = 300
    max_depth: int = 2
    learning_rate: float = 0.03
    row_share: float = 1.0
    feature_share: float = 1.0
    min_gain: float = 1.0

    def estimators(self, seed: int) -> list[GBTRegressor]:
        return [
            GBTRegressor(
                lossType="squared",
                maxIter=self.rounds,
                maxDepth=self.max_depth,
                stepSize=self.learning_rate,
                subsamplingRate=self.row_share,
                featureSubsetStrategy=(
                    "all" if self.feature_share == 1 else str(self.feature_share)
                ),
                minInfoGain=self.min_gain,
                seed=seed,
            )
        ]


Settings = ForestSettings | BoostingSettings
Ensemble = RandomForestRegressionModel | GBTRegressionModel

# Production settings: one forest for forecasts, and a forest and a GBT model per grain for backtests.
FORECAST_FOREST = ForestSettings()
BACKTEST_MODELS: dict[str, dict[str, Settings]] = {
    "week": {"random_forest": ForestSettings(), "boosted_trees": BoostingSettings()},
    "month": {
        "random_forest": ForestSettings(min_leaf=1),
        "boosted_trees": BoostingSettings(
            rounds=200, learning_rate=0.05, row_share=0.8
        ),
    },
}


@dataclass(frozen=True)
class DemandModel:
    """A fitted random forest or GBT model with its feature layout."""

    layout: FeatureLayout
    # The subforests of a random forest, or a single GBT model.
    ensembles: Sequence[Ensemble]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DemandModel:
        """Load the model that ``save`` wrote to ``path``."""
        if not filesystem.exists(spark, f"{path}/{LAYOUT_FILE}"):
            raise FileNotFoundError(f"no model at {path}")
        loaders = [
            partial(model_class.load, filesystem.literal(f"{path}/{name}"))
            for name in filesystem.list_names(spark, path)
            for model_class in (RandomForestRegressionModel, GBTRegressionModel)
            if name.startswith(model_class.__name__)
        ]
        layout = FeatureLayout.from_json(
            filesystem.read_text(spark, f"{path}/{LAYOUT_FILE}")
        )
        return cls(layout, run_concurrently(spark, loaders))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees, the feature order and the warehouse list to a new folder."""
        writers = {
            f"{type(model).__name__}-{index:04d}": model.save
            for index, model in enumerate(self.ensembles)
        }
        writers[LAYOUT_FILE] = partial(
            filesystem.write_text, spark, text=self.layout.to_json()
        )
        filesystem.write_folder_atomically(spark, path, writers)

    def predict(self, df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Add predictions as ``output_col``. ``df`` must contain the model's features."""
        return self.predict_in_stages(df, {output_col: self.trees})

    def predict_in_stages(
        self, df: DataFrame, trees_by_column: Mapping[str, int]
    ) -> DataFrame:
        """Add a prediction column per ``trees_by_column`` entry, using the first N trees (whole subforests only)."""
        scored = self.layout.with_vectors(df)
        for ensemble in self.ensembles:
            scored = ensemble.transform(scored)
        sizes = [ensemble.getNumTrees for ensemble in self.ensembles]
        weighted = [
            col(ensemble.getPredictionCol()) * size
            for ensemble, size in zip(self.ensembles, sizes)
        ]
        totals = dict(zip(accumulate(sizes), accumulate(weighted)))
        return scored.select(
            *df.columns,
            *[(totals[n] / n).alias(name) for name, n in trees_by_column.items()],
        )

    @property
    def trees(self) -> int:
        return sum(ensemble.getNumTrees for ensemble in self.ensembles)

    def importances(self) -> dict[str, float]:
        """Return normalized feature importances, with the one-hot warehouse features summed as ``warehouse_id``."""
        scores = sum(
            ensemble.featureImportances.toArray() * ensemble.getNumTrees
            for ensemble in self.ensembles
        )
        scores = scores / (np.sum(scores) or 1.0)
        numeric_cols = [*self.layout.period, *self.layout.history]
        return {
            **dict(zip(numeric_cols, scores.tolist())),
            "warehouse_id": float(np.sum(scores[len(numeric_cols) :])),
        }


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature vectors for a training table, materialized once and reused across fits."""

    layout: FeatureLayout
    points: DataFrame
    partitions: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        grain: Grain,
        label_col: str = LABEL_COLUMN,
        max_warehouses: int = MAX_WAREHOUSES,
    ) -> TrainingSet:
        """Build a training set. ``df`` is read twice, so materialize it first.

        MLlib samples per partition. The partition count and row order are therefore derived from the data
        alone, so a given seed produces the same model on a cluster of any size.
        """
        layout = FeatureLayout.fit(df, grain, max_warehouses)
        row_count = layout.training_rows
        if not row_count:
            raise NotEnoughDataError("no training row is left")
        num_partitions = math.ceil(
            max(
                2,
                math.sqrt(row_count / MIN_PARTITION_ROWS),
                row_count / MAX_PARTITION_ROWS,
            )
        )
        keys = [*SKU_WAREHOUSE_KEYS, *grain.period]
        sorted_df = df.repartition(num_partitions, *keys).sortWithinPartitions(
            *keys, *layout.history, label_col
        )
        # Binned quantities keep their original scale, so the fitted trees can score unbinned values.
        binned_history = [binned(col(name)).alias(name) for name in layout.history]
        inputs = sorted_df.select(
            "warehouse_id",
            *layout.period,
            *binned_history,
            col(label_col).alias("label"),
        )
        return cls(
            layout,
            materialize(layout.with_vectors(inputs).select("features", "label")),
            num_partitions,
        )

    @property
    def fits_at_once(self) -> int:
        """Number of concurrent fits needed to keep the cores busy while some fits wait between tree levels."""
        return math.ceil(
            2.5
            * self.points.sparkSession.sparkContext.defaultParallelism
            / self.partitions
        )

    @property
    def fewest_fits(self) -> int:
        """Minimum number of concurrent fits that gives every core a task, even in the last task wave of a pass."""
        cores = self.points.sparkSession.sparkContext.defaultParallelism
        if self.partitions <= cores:
            return math.ceil(cores / self.partitions)
        task_waves = math.ceil(self.partitions / cores)
        return 2 if self.partitions < BUSY_SHARE * task_waves * cores else 1

    @property
    def forest_pass_mb(self) -> int:
        """Histogram memory per pass. Narrow passes suit large partitions: same forest, more jobs, less cost per row."""
        if self.layout.training_rows < self.partitions * MIN_PARTITION_ROWS:
            return WIDE_PASS_MB
        return min(
            WIDE_PASS_MB,
            NARROW_PASS_MB + len(self.layout.warehouses) // INDICATORS_PER_MB,
        )

    def _room(self, extra_row_bytes: int) -> int:
        """Return how many fits the executors can cache if each stores ``extra_row_bytes`` with a row's features."""
        bytes_per_fit = self.layout.training_rows * (
            CACHED_ROW_BYTES + 4 * self.layout.width + extra_row_bytes
        )
        return math.floor(
            CACHE_SHARE * cache_bytes(self.points.sparkSession) / bytes_per_fit
        )

    def fits_in_memory(self, settings: Settings) -> int:
        """Return how many concurrent fits executor memory allows, but at least ``fewest_fits``."""
        num_subsamples = (
            settings.grove_trees if isinstance(settings, ForestSettings) else 1
        )
        node_id_bytes = settings.node_id_bytes if self.caches_node_ids(settings) else 0
        return max(self.fewest_fits, self._room(4 * num_subsamples + node_id_bytes))

    def caches_node_ids(self, settings: Settings) -> bool:
        """Return whether to cache node IDs, which needs spare memory but avoids resending and traversing the trees."""
        if not isinstance(settings, ForestSettings):
            return False
        return (
            self._room(4 * settings.grove_trees + settings.node_id_bytes)
            > self.fewest_fits
        )

    def _fits(self, settings: Settings, seed: int) -> list[Callable[[], Ensemble]]:
        # GBT may sample features as each node is assigned to a pass, so a different pass size would change its trees.
        pass_mb = (
            self.forest_pass_mb
            if isinstance(settings, ForestSettings)
            else WIDE_PASS_MB
        )

        def train(
            estimator: RandomForestRegressor | GBTRegressor, output_col: str
        ) -> Ensemble:
            estimator.setParams(
                maxBins=MAX_BINS, maxMemoryInMB=pass_mb, predictionCol=output_col
            )
            estimator.setCacheNodeIds(self.caches_node_ids(settings))
            with _RUNNING_FITS.one_of(self.fits_in_memory(settings)):
                return estimator.fit(self.points)

        return [
            partial(train, estimator, f"vote_{index}")
            for index, estimator in enumerate(settings.estimators(seed))
        ]

    def fit(
        self, settings: Settings, seed: int = SEED, parallelism: int | None = None
    ) -> DemandModel:
        workers = parallelism or self.fits_at_once
        return DemandModel(
            self.layout,
            run_concurrently(
                self.points.sparkSession, self._fits(settings, seed), workers
            ),
        )

    def fit_together(
        self, models: Mapping[str, Settings], seed: int = SEED
    ) -> dict[str, DemandModel]:
        """Fit the named ``models`` concurrently, with the same results as calling ``fit`` on each.

        A GBT fit is a long sequence of short jobs. Competing with many subforests, each job would queue for a core,
        making the GBT fit a straggler. GBT fits therefore start first, and subforests get only the remaining cores.
        """
        gbt_names = [
            name
            for name, settings in models.items()
            if isinstance(settings, BoostingSettings)
        ]
        fit_tasks = {
            name: self._fits(models[name], seed)
            for name in dict.fromkeys([*gbt_names, *models])
        }
        workers = (
            max(len(gbt_names) + 1, self.fewest_fits)
            if gbt_names
            else self.fits_at_once
        )
        fitted = iter(
            run_concurrently(
                self.points.sparkSession, chain(*fit_tasks.values()), workers
            )
        )
        ensembles = {
            name: [next(fitted) for _ in tasks] for name, tasks in fit_tasks.items()
        }
        return {name: DemandModel(self.layout, ensembles[name]) for name in models}


def fit_model(
    df: DataFrame,
    grain: Grain,
    settings: Settings,
    label_col: str = LABEL_COLUMN,
    seed: int = SEED,
    max_warehouses: int = MAX_WAREHOUSES,
) -> DemandModel:
    """Fit one model on a whole training table. ``df`` is read twice, so materialize it first."""
    return TrainingSet.of(df, grain, label_col, max_warehouses).fit(settings, seed)
