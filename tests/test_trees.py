"""Test fitting, saving and tuning the tree models, using small ensembles."""

import time
from functools import partial
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import expr, lit

from stockcast.errors import NotEnoughDataError, TooManyValuesError
from stockcast.jobs import backtesting
from stockcast.models.encoding import FeatureLayout, binned
from stockcast.models.trees import (
    PREDICTION,
    BoostingSettings,
    DemandModel,
    ForestSettings,
    TrainingSet,
    fit_model,
)
from stockcast.operators.demand import MONTHLY
from stockcast.operators.features import LABEL_COLUMN
from stockcast.runtime import run_concurrently
from stockcast.sources.datasets import load
from tests.comparison import assert_rows_equal
from tests.made_up import make_input_df, make_weekly_order_lines

SMALL_FOREST = ForestSettings(trees=60, max_depth=4)
SMALL_BOOSTER = BoostingSettings(rounds=4, max_depth=3, learning_rate=0.2)


@pytest.fixture(scope="module")
def holdout(spark, small_dir):
    return backtesting.build_holdout_split(
        load(spark, small_dir, "order_lines"), MONTHLY
    )


@pytest.fixture(scope="module")
def forest(holdout):
    return fit_model(holdout.train, MONTHLY, SMALL_FOREST)


def test_forest_has_configured_tree_count_and_distinct_subforests(forest):
    assert forest.trees == SMALL_FOREST.trees
    first_trees = {
        subforest.trees[0].toDebugString.partition("\n")[2]
        for subforest in forest.ensembles
    }
    assert len(first_trees) == len(forest.ensembles) > 1


def test_fit_is_independent_of_partitioning(holdout, forest):
    refitted_model = fit_model(holdout.train.repartition(7), MONTHLY, SMALL_FOREST)
    assert_rows_equal(
        refitted_model.predict(holdout.test), forest.predict(holdout.test).collect()
    )


def test_save_and_load_preserve_predictions_including_unseen_warehouse(
    spark, holdout, forest, tmp_path
):
    forest.save(spark, str(tmp_path / "model"))
    loaded_model = DemandModel.load(spark, str(tmp_path / "model"))
    test_df = holdout.test.union(holdout.test.withColumn("warehouse_id", lit("new")))
    assert loaded_model.layout == forest.layout
    assert_rows_equal(
        loaded_model.predict(test_df).dropna(subset=PREDICTION),
        forest.predict(test_df).collect(),
    )


def make_synthetic_features(spark, num_rows, label_expr):
    """Build a monthly training DataFrame with ``lag_1`` ranging from -50 to 49."""
    base_exprs = [
        "concat('S', id) AS sku_id",
        "'W1' AS warehouse_id",
        "2023 AS year",
        "int(id % 12 + 1) AS month",
    ]
    history_exprs = [
        f"double(id % 100 - 50) * {int(name == 'lag_1')} AS {name}"
        for name in MONTHLY.history_columns
    ]
    return (
        spark.range(num_rows)
        .selectExpr(*base_exprs, *history_exprs)
        .withColumn(LABEL_COLUMN, expr(label_expr).cast("double"))
    )


def test_training_set_keeps_rows_with_duplicate_features(spark):
    assert (
        TrainingSet.of(
            make_synthetic_features(spark, 5000, "1"), MONTHLY
        ).points.count()
        == 5000
    )


def test_forest_on_large_dataset_lowers_max_memory_without_changing_trees(
    spark, forest
):
    train_df = make_synthetic_features(
        spark, 200_000, "lag_1 * month + pmod(xxhash64(sku_id), 50)"
    )
    training_set = TrainingSet.of(train_df, MONTHLY)
    settings = ForestSettings(trees=25)
    (low_memory_model,) = training_set.fit(settings).ensembles
    default_memory_model = (
        settings.estimators(low_memory_model.getSeed())[0]
        .setMaxBins(low_memory_model.getMaxBins())
        .fit(training_set.points)
    )
    (booster,) = training_set.fit(
        BoostingSettings(rounds=1, feature_share=0.6)
    ).ensembles
    assert (
        low_memory_model.toDebugString.partition("\n")[2]
        == default_memory_model.toDebugString.partition("\n")[2]
    )
    assert low_memory_model.getMaxMemoryInMB() == 8
    assert (
        booster.getMaxMemoryInMB()
        == forest.ensembles[0].getMaxMemoryInMB()
        == default_memory_model.getMaxMemoryInMB()
    )


@pytest.mark.parametrize(("training_rows", "at_once"), [(100, 4), (10**12, 1)])
def test_subforest_concurrency_is_limited_by_memory_across_forests(
    spark, monkeypatch, training_rows, at_once
):
    layout = FeatureLayout(
        MONTHLY.period, tuple(MONTHLY.history_columns), ("W1",), training_rows
    )
    training_set = TrainingSet(
        layout, spark.range(1), spark.sparkContext.defaultParallelism
    )
    active_fits, concurrency_samples = [], []

    def fake_fit(estimator, dataset):
        active_fits.append(estimator)
        concurrency_samples.append(len(active_fits))
        time.sleep(2)
        active_fits.remove(estimator)

    monkeypatch.setattr(RandomForestRegressor, "fit", fake_fit)
    run_concurrently(spark, [partial(training_set.fit, ForestSettings(trees=50))] * 2)
    assert (len(concurrency_samples), max(concurrency_samples)) == (4, at_once)


def make_training_set_on_mock_cluster(monkeypatch, num_rows, num_partitions):
    """Build a training set with no real data on a mock cluster with 10 GB of storage memory."""
    monkeypatch.setattr("stockcast.models.trees.cache_bytes", lambda spark: 10**10)
    mock_df = Mock()
    mock_df.sparkSession.sparkContext.defaultParallelism = 12
    layout = FeatureLayout(
        MONTHLY.period, tuple(MONTHLY.history_columns), ("W1",), num_rows
    )
    return TrainingSet(layout, mock_df, num_partitions)


@pytest.mark.parametrize(
    ("partitions", "at_once"),
    [(5, 3), (12, 1), (13, 2), (15, 2), (22, 1), (25, 2), (37, 1)],
)
def test_concurrent_fits_use_idle_cores_in_last_task_wave(
    monkeypatch, partitions, at_once
):
    assert (
        make_training_set_on_mock_cluster(
            monkeypatch, 25_000_000, partitions
        ).fits_in_memory(ForestSettings())
        == at_once
    )


def test_node_id_caching_does_not_change_trees(spark):
    train_df = make_synthetic_features(
        spark, 2000, "lag_1 * month + pmod(xxhash64(sku_id), 50)"
    )
    training_set = TrainingSet.of(train_df, MONTHLY)
    settings = ForestSettings(trees=5)
    (cached_model,) = training_set.fit(settings).ensembles
    uncached_model = (
        settings.estimators(cached_model.getSeed())[0]
        .setMaxBins(cached_model.getMaxBins())
        .fit(training_set.points)
    )
    assert (cached_model.getCacheNodeIds(), uncached_model.getCacheNodeIds()) == (
        True,
        False,
    )
    assert (
        cached_model.toDebugString.partition("\n")[2]
        == uncached_model.toDebugString.partition("\n")[2]
    )


@pytest.mark.parametrize(
    ("rows", "partitions", "cached", "at_once"),
    [(10**6, 4, True, 11), (10**7, 10, False, 3)],
)
def test_node_ids_are_cached_only_when_memory_is_available(
    monkeypatch, rows, partitions, cached, at_once
):
    training_set = make_training_set_on_mock_cluster(monkeypatch, rows, partitions)
    settings = ForestSettings()
    assert (
        training_set.caches_node_ids(settings),
        training_set.fits_in_memory(settings),
    ) == (cached, at_once)
    assert not training_set.caches_node_ids(SMALL_BOOSTER)


@pytest.mark.parametrize("warehouses", [1, 300])
def test_feature_vectors_match_matrix_and_encode_warehouses_sparsely(spark, warehouses):
    warehouse_expr = expr(f"string(int(substr(sku_id, 2)) % {warehouses})")
    train_df = make_synthetic_features(spark, 300, "1").withColumn(
        "warehouse_id", warehouse_expr
    )
    layout = FeatureLayout.fit(train_df, MONTHLY)
    input_df = train_df.union(train_df.withColumn("warehouse_id", lit("new")))
    for vector, values in (
        layout.with_vectors(input_df).select("features", layout.values()).collect()
    ):
        assert vector.toArray().tolist() == values
        assert len(vector.values) <= len(layout.period) + len(layout.history) + 1


def test_binning_preserves_sign_and_scale(spark):
    expected_bins = {
        0.0: 0.0,
        0.3: 0.25,
        -0.3: -0.25,
        7.0: 7.0,
        100.0: 96.0,
        -1000.0: -1024.0,
        1e11: 1.5 * 2**36,
    }
    assert list(
        spark.range(1).select(*[binned(lit(value)) for value in expected_bins]).first()
    ) == list(expected_bins.values())


def test_model_learns_from_negative_quantities(spark):
    train_df = make_synthetic_features(spark, 1000, "10 * sign(lag_1)")
    model = fit_model(train_df, MONTHLY, ForestSettings(trees=3, max_depth=2))
    assert_rows_equal(
        model.predict(train_df).select(LABEL_COLUMN, PREDICTION).distinct(),
        [(-10.0, -10.0), (0.0, 0.0), (10.0, 10.0)],
    )


def test_fit_raises_when_warehouse_cardinality_exceeds_limit(holdout):
    with pytest.raises(TooManyValuesError, match="warehouse"):
        fit_model(holdout.train, MONTHLY, SMALL_FOREST, max_warehouses=3)


def collect_fold_mse(ranking_df):
    return np.array([row.fold_mse for row in ranking_df.orderBy("draw").collect()])


def test_backtest_raises_on_insufficient_history(spark):
    with pytest.raises(NotEnoughDataError, match="0 training"):
        backtesting.backtest(
            make_input_df(
                spark, "order_lines", make_weekly_order_lines("S1", [1] * 12)
            ),
            MONTHLY,
        )
