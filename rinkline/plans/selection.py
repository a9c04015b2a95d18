"""Jobs that score and select features on the training seasons. Results are empty if either class has too few shots."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from rinkline.models import selection
from rinkline.models.neighbour_information import (
    NUM_NEIGHBOURS,
    compute_knn_mutual_information,
)
from rinkline.models.sampling import count_classes
from rinkline.models.study import FORWARD_SELECTION_FOLDS, NUM_TOP_FEATURES
from rinkline.operators.features import ALL_FEATURES, BASE_FEATURES
from rinkline.plans.inputs import ShotSource, load_training_shots
from rinkline.runtime import create_local_dataframe


def chi2_feature_scores(
    spark: SparkSession, data_dir: str, keep: int = 6, **source: Unpack[ShotSource]
) -> DataFrame:
    """Rank the base features by the chi-square statistic of their per-class sums and select the top `keep`."""
    return selection.compute_chi_square_scores(
        load_training_shots(spark, data_dir, BASE_FEATURES, **source),
        BASE_FEATURES,
        keep,
    )


def mutual_information_scores(
    spark: SparkSession,
    data_dir: str,
    keep: int = NUM_TOP_FEATURES,
    **source: Unpack[ShotSource]
) -> DataFrame:
    """Rank all features by mutual information with the goal label and select the top `keep`."""
    return selection.compute_mutual_information(
        load_training_shots(spark, data_dir, **source), ALL_FEATURES, keep
    )


def neighbour_information_scores(
    spark: SparkSession,
    data_dir: str,
    keep: int = NUM_TOP_FEATURES,
    neighbours: int = NUM_NEIGHBOURS,
    **source: Unpack[ShotSource]
) -> DataFrame:
    """Rank all features by mutual information with the goal label, using a k-NN estimator instead of binning."""
    return compute_knn_mutual_information(
        load_training_shots(spark, data_dir, **source), ALL_FEATURES, keep, neighbours
    )


def l1_feature_selection(
    spark: SparkSession, data_dir: str, cost: float = 0.01, **source: Unpack[ShotSource]
) -> DataFrame:
    """Select the base features with non-zero weights in an L1-regularised linear classifier."""
    train = load_training_shots(spark, data_dir, BASE_FEATURES, **source)
    if min(count_classes(train)) < 1:
        return create_local_dataframe(spark, [], selection.WEIGHTS_SCHEMA)
    return selection.compute_l1_weights(train, BASE_FEATURES, cost)


def tree_importance_selection(
    spark: SparkSession, data_dir: str, **source: Unpack[ShotSource]
) -> DataFrame:
    """Select the base features whose importance in a randomised tree ensemble is at or above the mean."""
    train = load_training_shots(spark, data_dir, BASE_FEATURES, **source)
    if min(count_classes(train)) < 1:
        return create_local_dataframe(spark, [], selection.IMPORTANCE_SCHEMA)
    return selection.compute_tree_importances(train, BASE_FEATURES)


def recursive_feature_elimination(
    spark: SparkSession, data_dir: str, folds: int = 2, **source: Unpack[ShotSource]
) -> DataFrame:
    """Recursively eliminate the weakest base feature and choose the number of features by cross-validation."""
    train = load_training_shots(spark, data_dir, BASE_FEATURES, **source)
    if min(count_classes(train)) < folds:
        return create_local_dataframe(spark, [], selection.ELIMINATION_SCHEMA)
    return selection.run_recursive_feature_elimination(train, BASE_FEATURES, folds)


def forward_feature_selection(
    spark: SparkSession,
    data_dir: str,
    folds: int = FORWARD_SELECTION_FOLDS,
    **source: Unpack[ShotSource]
) -> DataFrame:
    """Run greedy forward selection over all features and select the subset with the best cross-validated AUC."""
    train = load_training_shots(spark, data_dir, **source)
    if min(count_classes(train)) < folds:
        return create_local_dataframe(spark, [], selection.FORWARD_SELECTION_SCHEMA)
    return selection.run_forward_selection(train, ALL_FEATURES, folds)
