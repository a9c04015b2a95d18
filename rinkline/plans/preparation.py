"""Jobs that prepare model input: scaling, encoding, dimensionality reduction, splitting and resampling."""

from typing import Unpack

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rinkline.functions.sql import with_columns
from rinkline.models.sampling import (
    NUM_NEIGHBOURS,
    VALIDATION_FRACTION,
    in_minutes,
    holdout_predicate,
    sample,
    find_goal_neighbours,
    synthetic_goals,
    undersample,
    assign_stratified_folds,
)
from rinkline.models.scaling import (
    CATEGORICAL_FEATURES,
    CATEGORY_CODE_NOISE,
    Components,
    Scaling,
)
from rinkline.operators.features import ALL_FEATURES, IS_TRAIN
from rinkline.operators.neighbours import NUM_PROBES
from rinkline.operators.plays import PLAY_KEY
from rinkline.plans.inputs import ShotSource, build_model_matrix, load_training_shots
from rinkline.runtime import create_local_dataframe

_SHOT_SCHEMA = "game_id bigint, event_idx int, split string"
_NEIGHBOUR_KEY_EXPRS = [f"neighbour.{name} as neighbour_{name}" for name in PLAY_KEY]


def scaled_features(
    spark: SparkSession, data_dir: str, **source: Unpack[ShotSource]
) -> DataFrame:
    """Standardise numeric features and target-encode categorical ones, using statistics from the training split."""
    matrix, _ = build_model_matrix(spark, data_dir, **source)
    scaler = Scaling.fit(matrix.filter(IS_TRAIN))
    return scaler.apply(matrix) if scaler else matrix.filter("false")


def target_encoding(
    spark: SparkSession,
    data_dir: str,
    noise: float = CATEGORY_CODE_NOISE,
    **source: Unpack[ShotSource],
) -> DataFrame:
    """Target-encode period, shot type and previous play as goal rates, using leave-one-out for training rows."""
    matrix, _ = build_model_matrix(spark, data_dir, **source)
    scaler = Scaling.fit(matrix.filter(IS_TRAIN))
    if scaler is None:
        encoded_schema = ", ".join(
            f"{name}_code double" for name in CATEGORICAL_FEATURES
        )
        return create_local_dataframe(
            spark, [], f"{_SHOT_SCHEMA}, {encoded_schema}, noisy_codes array<double>"
        )
    return matrix.selectExpr(
        *PLAY_KEY,
        "split",
        *(f"{scaler.by_split(name)} as {name}_code" for name in CATEGORICAL_FEATURES),
        f"array({', '.join(scaler.by_split(name, noise) for name in CATEGORICAL_FEATURES)}) as noisy_codes",
    )


def pca_components(
    spark: SparkSession,
    data_dir: str,
    share: float = 0.99,
    **source: Unpack[ShotSource],
) -> DataFrame:
    """Return the fewest principal components that explain `share` of the variance in the scaled training features."""
    pca = Components.fit(
        scaled_features(spark, data_dir, **source).filter(IS_TRAIN),
        list(ALL_FEATURES),
        share,
    )
    columns = (
        (pca.variances, pca.shares, pca.shares.cumsum(), pca.loadings) if pca else ()
    )
    rows = [
        (component_no, *values)
        for component_no, values in enumerate(zip(*columns, strict=True), 1)
    ]
    schema = "component int, variance double, share double, cumulative_share double, loadings array<double>"
    return create_local_dataframe(spark, rows, schema)


def pca_projection(
    spark: SparkSession,
    data_dir: str,
    share: float = 0.99,
    **source: Unpack[ShotSource],
) -> DataFrame:
    """Project all training and test shots onto the principal components fitted on the training split."""
    scaled = scaled_features(spark, data_dir, **source)
    pca = Components.fit(scaled.filter(IS_TRAIN), list(ALL_FEATURES), share)
    if pca is None:
        return create_local_dataframe(
            spark,
            [],
            f"{_SHOT_SCHEMA}, components array<double>, squared_length double",
        )
    components = vector_to_array(col("components")).alias("components")
    projected = pca.projection.transform(scaled).select(*PLAY_KEY, "split", components)
    return with_columns(
        projected,
        squared_length="aggregate(components, 0D, (total, value) -> total + value * value)",
    )


def train_validation_split(
    spark: SparkSession,
    data_dir: str,
    share: float = VALIDATION_FRACTION,
    seed: int = 0,
    **source: Unpack[ShotSource],
) -> DataFrame:
    """Split the training shots, holding out a reproducible random fraction (`share`) for validation."""
    subset_expr = (
        f"if({holdout_predicate(share, seed=seed)}, 'validation', 'fit') as subset"
    )
    return _load_training_labels(spark, data_dir, **source).selectExpr("*", subset_expr)


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    folds: int = 3,
    seed: int = 0,
    **source: Unpack[ShotSource],
) -> DataFrame:
    """Randomly assign the training shots to folds, stratified by label."""
    return assign_stratified_folds(
        _load_training_labels(spark, data_dir, **source), folds, seed
    )


def seeded_shot_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = 500,
    seed: int = 0,
    **source: Unpack[ShotSource],
) -> DataFrame:
    """Return a reproducible random sample of the training shots."""
    train = load_training_shots(
        spark, data_dir, ["shot_distance", "shot_angle"], **source
    )
    return sample(train.drop("split"), size, seed)


def nearest_goals(
    spark: SparkSession,
    data_dir: str,
    neighbours: int = NUM_NEIGHBOURS,
    probes: int | None = NUM_PROBES,
    **source: Unpack[ShotSource],
) -> DataFrame:
    """Find each training goal's nearest neighbours among the goals, for use in oversampling.

    `probes` is the number of index cells to search; 0 searches all cells for an exact result.
    """
    pairs = find_goal_neighbours(
        load_training_shots(spark, data_dir, **source), neighbours, probes
    )
    return pairs.selectExpr("id.*", "neighbour_no", *_NEIGHBOUR_KEY_EXPRS, "distance")


def oversample_goals(
    spark: SparkSession,
    data_dir: str,
    neighbours: int = NUM_NEIGHBOURS,
    seed: int = 0,
    probes: int | None = NUM_PROBES,
    **source: Unpack[ShotSource],
) -> DataFrame:
    """Interpolate synthetic goals between `nearest_goals` pairs (SMOTE) to reach a 1:5 ratio of goals to non-goals."""
    synthetic = synthetic_goals(
        load_training_shots(spark, data_dir, **source),
        neighbours,
        seed=seed,
        probes=probes,
    )
    features_expr = f"array({', '.join(map(in_minutes, ALL_FEATURES))}) as features"
    return synthetic.selectExpr(
        "sample_no", "id.*", *_NEIGHBOUR_KEY_EXPRS, "step", features_expr
    )


def undersample_non_goals(
    spark: SparkSession, data_dir: str, seed: int = 0, **source: Unpack[ShotSource]
) -> DataFrame:
    """Randomly undersample non-goals in the training shots until the goal count is 40% of the non-goal count."""
    return undersample(_load_training_labels(spark, data_dir, **source), seed=seed)


def _load_training_labels(
    spark: SparkSession, data_dir: str, **source: Unpack[ShotSource]
) -> DataFrame:
    return load_training_shots(spark, data_dir, features=(), **source).drop("split")
