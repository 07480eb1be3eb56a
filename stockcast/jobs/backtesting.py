"""Evaluate and tune the tree models on historical demand."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, lit

from stockcast.jobs.exports import read_export
from stockcast.models import tuning
from stockcast.models.evaluation import score_models
from stockcast.models.trees import BACKTEST_MODELS, Settings
from stockcast.operators import cleaning
from stockcast.operators.demand import Grain
from stockcast.operators.features import build_training_table
from stockcast.operators.splits import TRAIN_RATIO, Holdout, split_chronologically
from stockcast.runtime import materialize_as_parquet, run_concurrently
from stockcast.sources.filesystem import publishing

log = logging.getLogger(__name__)


class BacktestResult(NamedTuple):
    """Error metrics per model, the best hyperparameters if tuning ran, and the features that leak the label."""

    scores: DataFrame
    winners: dict[str, Settings]
    leaking_features: tuple[str, ...]


def build_holdout_split(
    sales_df: DataFrame,
    grain: Grain,
    train_ratio: float = TRAIN_RATIO,
    leak_free: bool = False,
) -> Holdout:
    """Build the training table for ``grain`` and split it chronologically."""
    return split_chronologically(
        build_training_table(sales_df, grain, leak_free), grain, train_ratio
    )


def tune_forest(holdout: Holdout) -> DataFrame:
    """Run a grid search over the grain's random forest grid and log the best hyperparameters."""
    ranking_df = tuning.search(
        holdout, tuning.forest_candidates(tuning.FOREST_GRIDS[holdout.grain.name])
    ).drop("draw")
    log.info("best %sly forest: %s", holdout.grain.name, tuning.winner(ranking_df))
    return ranking_df


def tune_boosting(holdout: Holdout) -> DataFrame:
    """Run a random search over the grain's boosting grid and log the best hyperparameters."""
    ranking_df = tuning.search(
        holdout, tuning.boosting_candidates(tuning.BOOSTING_GRIDS[holdout.grain.name])
    )
    log.info("best %sly booster: %s", holdout.grain.name, tuning.winner(ranking_df))
    return ranking_df


def backtest(
    sales_df: DataFrame,
    grain: Grain,
    train_ratio: float = TRAIN_RATIO,
    tune: bool = False,
    leak_free: bool = False,
    models: Mapping[str, Settings] | None = None,
) -> BacktestResult:
    """Train and evaluate ``models`` (default: the grain's random forest and boosted trees) on a chronological split.

    With ``tune``, also run both hyperparameter searches. The best settings are reported but not applied,
    so scores stay comparable across runs.
    """
    holdout = build_holdout_split(sales_df, grain, train_ratio, leak_free)
    holdout.require_both_sides()
    leaking_features = () if leak_free else grain.leaking_columns
    if leaking_features:
        log.warning(
            "%s and %s contain the label, so these scores flatter the models; try leak_free",
            *leaking_features,
        )
    tuners = (
        {"random_forest": tune_forest, "boosted_trees": tune_boosting} if tune else {}
    )
    best_params = {
        name: tuning.winner(tuner(holdout)) for name, tuner in tuners.items()
    }
    return BacktestResult(
        score_models(holdout, models or BACKTEST_MODELS[grain.name]),
        best_params,
        leaking_features,
    )


def backtest_export(
    spark: SparkSession,
    source: str,
    grains: Sequence[Grain],
    quarantine_path: str,
    train_ratio: float = TRAIN_RATIO,
    models: Mapping[str, Settings] | None = None,
) -> DataFrame:
    """Run ``backtest`` at each grain on the valid rows of the raw sales exports at ``source`` and return the scores.

    No sales table is needed. Rejected rows are written with their reasons to a new folder at ``quarantine_path``.
    """
    spec = cleaning.SALES_SPEC
    with publishing(spark, quarantine_path) as staging_path:
        validated_df = materialize_as_parquet(
            cleaning.validate_rows(
                read_export(spark, source, spec.schema.names).rows, spec
            )
        )
        cleaning.get_rejected_rows(validated_df).write.parquet(staging_path)
    accepted_count, rejected_count = validated_df.agg(
        count_if(isnull("reason")), count("reason")
    ).first()

    def backtest_grain(grain: Grain) -> DataFrame:
        scores_df = backtest(
            cleaning.get_valid_rows(validated_df), grain, train_ratio, models=models
        ).scores
        return scores_df.select(
            lit(grain.name).alias("grain"),
            "model",
            lit(accepted_count).cast("long").alias("accepted_rows"),
            lit(rejected_count).cast("long").alias("rejected_rows"),
            *scores_df.drop("model").columns,
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(backtest_grain, grain) for grain in grains]),
    )
