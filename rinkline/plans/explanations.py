"""Jobs that build the tables for model explanation charts from Shapley values.

Each job explains the log-odds of a registered tree-based or linear model for all archived shots; a missing or unusable
model yields no rows. If `contributions_path` is set, the job reads the output of `explain_stored_models` from that
path instead, which also covers random forests and neural networks.
"""

from pyspark.sql import DataFrame, SparkSession

from rinkline.functions.sql import with_columns, literal, filter_by_values
from rinkline.models.attribution import ATTRIBUTION_SCHEMA
from rinkline.models.registry import (
    DEFAULT_MODEL_NAME,
    DEFAULT_MODEL_VERSION,
    load_model,
)
from rinkline.models.shapley import explain
from rinkline.models.study import NUM_TOP_FEATURES
from rinkline.operators.contributions import (
    EFFECT_BINS,
    WATERFALL_BARS,
    compute_feature_effects,
    rank_features,
    build_waterfalls,
)
from rinkline.operators.features import ALL_FEATURES, IS_TRAIN, build_model_matrix
from rinkline.operators.plays import PLAY_KEY
from rinkline.plans.inputs import load_archived_games
from rinkline.runtime import create_local_dataframe
from rinkline.sources.tables import read_table


def shot_waterfalls(
    spark: SparkSession,
    data_dir: str,
    model_name: str = DEFAULT_MODEL_NAME,
    model_version: str = DEFAULT_MODEL_VERSION,
    bars: int = WATERFALL_BARS,
    game_id: int | None = None,
    archive_path: str | None = None,
    contributions_path: str | None = None,
) -> DataFrame:
    """Build each shot's waterfall of top feature contributions from base value to prediction, optionally for one game."""
    contributions = _load_contributions(
        spark, data_dir, model_name, model_version, archive_path, contributions_path
    )
    return build_waterfalls(
        filter_by_values(contributions, game_id=None if game_id is None else [game_id]),
        bars,
    )


def shapley_feature_ranking(
    spark: SparkSession,
    data_dir: str,
    model_name: str = DEFAULT_MODEL_NAME,
    model_version: str = DEFAULT_MODEL_VERSION,
    keep: int = NUM_TOP_FEATURES,
    archive_path: str | None = None,
    contributions_path: str | None = None,
) -> DataFrame:
    """Rank features by mean absolute Shapley value and report the direction of each effect."""
    contributions = _load_contributions(
        spark, data_dir, model_name, model_version, archive_path, contributions_path
    )
    return rank_features(contributions, keep)


def feature_effect_curves(
    spark: SparkSession,
    data_dir: str,
    model_name: str = DEFAULT_MODEL_NAME,
    model_version: str = DEFAULT_MODEL_VERSION,
    bins: int = EFFECT_BINS,
    archive_path: str | None = None,
    contributions_path: str | None = None,
) -> DataFrame:
    """Compute dependence curves that show how each feature's contribution varies with its value."""
    contributions = _load_contributions(
        spark, data_dir, model_name, model_version, archive_path, contributions_path
    )
    return compute_feature_effects(contributions, bins)


def _load_contributions(
    spark: SparkSession,
    data_dir: str,
    name: str,
    version: str,
    archive_path: str | None,
    path: str | None,
) -> DataFrame:
    if path:
        return spark.read.parquet(path)
    model = load_model(read_table(spark, data_dir, "model_registry"), name, version)
    if model is None:
        return create_local_dataframe(
            spark, [], f"model_name string, {ATTRIBUTION_SCHEMA}"
        )
    shots = build_model_matrix(
        load_archived_games(spark, data_dir, archive_path=archive_path)
    )
    return with_columns(
        explain(shots, model, PLAY_KEY, ALL_FEATURES, shots.filter(IS_TRAIN)),
        model_name=literal(name),
    )
