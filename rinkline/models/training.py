"""Fit recipes on training data to produce pipelines that can score any row of the model matrix."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import StrEnum
from functools import partial, reduce
from threading import Lock

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rinkline.functions.sql import with_columns
from rinkline.models.learners import Learner, Logistic
from rinkline.models.sampling import in_minutes, rebalance
from rinkline.models.scaling import (
    CATEGORY_CODE_NOISE,
    Components,
    Scaling,
    build_sql_transformer,
)
from rinkline.operators.features import ALL_FEATURES, encodings
from rinkline.operators.neighbours import NUM_PROBES
from rinkline.operators.plays import PLAY_KEY
from rinkline.runtime import checkpoint, concurrently

# At each tree level, every task shuffles histograms for all nodes regardless of its row count, so avoid small tasks.
MIN_ROWS_PER_TASK = 100_000
TARGET_TASKS = 12
MAX_ROWS_PER_TASK = 1_000_000


class InputMode(StrEnum):
    """How features are preprocessed before they are passed to the learner."""

    PLAIN = "plain"
    SCALED = "scaled"
    COMPONENTS = "components"


@dataclass(frozen=True)
class Recipe:
    """A training configuration. If `rebalance_neighbours` is set, rows are first resampled using that many neighbours.

    The nearest-neighbour search scans `probes` index cells, or is exact if `probes` is None or 0.
    """

    learner: Learner
    features: tuple[str, ...] = ALL_FEATURES
    inputs: InputMode = InputMode.PLAIN
    rebalance_neighbours: int | None = None
    probes: int | None = NUM_PROBES

    @property
    def balance(self) -> tuple[int | None, int | None]:
        return self.rebalance_neighbours, self.probes


@dataclass(frozen=True)
class TrainedModel:
    """A fitted `pipeline` and the SQL `encodings` that built the model matrix from shots at training time."""

    pipeline: PipelineModel
    features: tuple[str, ...]
    encodings: Mapping[str, str] = field(default_factory=encodings)

    def predict_shots(self, shots: DataFrame) -> DataFrame:
        """Apply the training-time feature encodings to new shots, then `predict`."""
        return self.predict(with_columns(shots, **self.encodings))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the predicted goal probability as `score`."""
        transformed = self.pipeline.transform(rows)
        score = (
            vector_to_array(col("chances"))[1]
            if "chances" in transformed.columns
            else col("score")
        )
        return transformed.select(*rows.columns, score.alias("score"))


def repartition_for_training(rows: DataFrame, row_count: int) -> DataFrame:
    """Repartition `rows` evenly and checkpoint them for iterative training.

    Partitioning and row order depend only on the keys, so seeded learners are reproducible across file layouts and clusters.
    """
    num_waves = math.ceil(row_count / MAX_ROWS_PER_TASK / TARGET_TASKS)
    num_partitions = max(
        min(num_waves * TARGET_TASKS, row_count // MIN_ROWS_PER_TASK), 2
    )
    return checkpoint(
        rows.repartition(num_partitions, *PLAY_KEY).sortWithinPartitions(*PLAY_KEY)
    )


class TrainingDataCache:
    """Lazily rebalance and repartition `train`, caching one result per rebalancing configuration."""

    def __init__(self, train: DataFrame):
        self.train = train
        self._rows = {}
        self._locks = {}

    def of(self, recipe: Recipe) -> DataFrame:
        if not recipe.features:
            return self.train
        with self._locks.setdefault(recipe.balance, Lock()):
            if recipe.balance not in self._rows:
                rows = (
                    rebalance(self.train, *recipe.balance)
                    if recipe.rebalance_neighbours
                    else self.train
                )
                self._rows[recipe.balance] = repartition_for_training(
                    rows, rows.count()
                )
            return self._rows[recipe.balance]


def fit_recipes(
    recipes: Mapping[str, Recipe],
    train: DataFrame,
    prepared: TrainingDataCache | None = None,
) -> dict[str, TrainedModel]:
    """Fit all recipes concurrently, starting each as soon as its training data is ready.

    Duplicate recipes are fitted once, and plain logistic recipes share passes over the data. Each rebalancing
    configuration is computed once, including across calls that share the same `prepared` cache of `train`.
    """

    def fit(recipe: Recipe) -> TrainedModel:
        return fit_recipe(recipe, prepared.of(recipe))

    spark, prepared = train.sparkSession, prepared or TrainingDataCache(train)
    unique_recipes = list(dict.fromkeys(recipes.values()))
    logistic_recipes = [
        recipe
        for recipe in unique_recipes
        if recipe == Recipe(Logistic(), recipe.features)
    ]
    other_recipes = [
        recipe for recipe in unique_recipes if recipe not in logistic_recipes
    ]
    fit_jobs = [partial(fit, recipe) for recipe in other_recipes]
    logistic_job = partial(
        Logistic().fit_each, train, [recipe.features for recipe in logistic_recipes]
    )
    logistic_stages, *models = concurrently(spark, [logistic_job, *fit_jobs])
    for recipe, stage in zip(logistic_recipes, logistic_stages, strict=True):
        models.append(TrainedModel(PipelineModel([stage]), recipe.features))
    return {
        name: models[[*other_recipes, *logistic_recipes].index(recipe)]
        for name, recipe in recipes.items()
    }


def predict_with_all_models(
    models: Mapping[str, TrainedModel], rows: DataFrame
) -> DataFrame:
    """Return one row per model and shot, with `model_name`, the shot's key, `split`, `label` and `score`."""
    predictions = (
        model.predict(rows).select(
            lit(name).alias("model_name"), *PLAY_KEY, "split", "label", "score"
        )
        for name, model in models.items()
    )
    return reduce(DataFrame.unionByName, predictions)


def fit_recipe(recipe: Recipe, rows: DataFrame) -> TrainedModel:
    """Fit `recipe` on `rows`. The caller must already have applied any rebalancing that the recipe requires."""
    input_to_feature = {f"input_{feature}": feature for feature in recipe.features}
    input_cols, stages = list(input_to_feature), []
    if recipe.inputs is not InputMode.PLAIN:
        scaling = Scaling.fit(rows)
        noise = CATEGORY_CODE_NOISE if recipe.inputs is InputMode.SCALED else 0.0
        stages = [
            build_sql_transformer(
                **{
                    name: scaling.for_new_rows(feature)
                    for name, feature in input_to_feature.items()
                }
            )
        ]
        rows = with_columns(
            rows,
            **{
                name: scaling.for_fitted_rows(feature, noise)
                for name, feature in input_to_feature.items()
            },
        )
    elif recipe.rebalance_neighbours:
        stages = [
            build_sql_transformer(
                **{
                    name: in_minutes(feature)
                    for name, feature in input_to_feature.items()
                }
            )
        ]
        rows = stages[0].transform(rows)
    else:
        input_cols = list(recipe.features)
    if recipe.inputs is InputMode.COMPONENTS and (
        components := Components.fit(rows, input_cols)
    ):
        stages += components.projection.stages
        rows = components.projection.transform(rows)
        input_cols = ["components"]
    return TrainedModel(
        PipelineModel(stages + recipe.learner.fit(rows, input_cols)), recipe.features
    )
