"""Learners for each model family. A learner holds hyperparameters and returns fitted Spark ML pipeline stages.

The stages add either the goal probability column `score` or the class probability vector `chances`.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from math import ceil, inf, log
from threading import BoundedSemaphore
from typing import Protocol, TypeVar

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, greatest, lit

from rinkline.functions.randomness import uniform
from rinkline.functions.sql import with_columns
from rinkline.models.averaged_network import fit_with_parameter_averaging
from rinkline.models.linear import (
    NO_FOLD,
    LinearFitState,
    LogOddsModel,
    fit_linear_boosting,
    fit_until_convergence,
    log_loss,
)
from rinkline.models.packed_forest import (
    PackedForest,
    StoredForest,
    Tree,
    packed_trees,
    tree_table,
)
from rinkline.models.sampling import nonempty_holdout_predicate, downsample
from rinkline.models.scaling import build_sql_transformer
from rinkline.operators.plays import PLAY_KEY
from rinkline.runtime import (
    checkpoint,
    concurrently,
    configure_broadcast_block_size,
    resolve_output_dir,
)

SEED = 7
MAX_TREE_DEPTH = 30
# Every task is sent all trees built since the booster's last checkpoint, so checkpoint every tree above this depth.
MAX_UNCACHED_DEPTH = 10
# Above this depth, serializing trees costs more than checkpointing a small dataset, so use the short interval.
SHALLOW_TREE_DEPTH = 8
SMALL_DATASET_ROWS = 500_000
SHORT_CHECKPOINT_INTERVAL = 3
# Above this node count, checkpoint the margins so calibration does not send the booster to every task in every iteration.
MAX_SERIALIZED_NODES = 2_000
# Without a depth limit, tree size grows with the data, so forest training jobs can sample down to about this many rows.
DEEP_TREE_ROWS = 1_000_000
# The driver holds the forest during training, so forests that could exceed this leaf count are trained in groups of trees.
GROUP_LEAVES = 100_000
MAX_CONCURRENT_TREE_GROUPS = 4
# Trained forests that could exceed this leaf count are written to shared storage instead of held on the driver.
MAX_LEAVES_IN_MEMORY = 2_500_000
# Every task shuffles one histogram per node, so limit the tasks per group unless each would exceed GROUP_TASK_ROWS.
TASKS_PER_TREE_GROUP = 3
GROUP_TASK_ROWS = 1_000_000
# Training rows for a large forest are sorted by their leaf index in a single tree with this depth and leaf size.
PARTITIONING_TREE_DEPTH = 12
PARTITIONING_TREE_LEAF_ROWS = 100
# L-BFGS makes one update per pass over the data, which is only efficient up to about this many rows.
FULL_BATCH_ROWS = 100_000
NETWORK_TASK_ROWS = 4_000

# Shared by all forests because a hyperparameter search fits several concurrently.
_TREE_GROUP_SEMAPHORE = BoundedSemaphore(MAX_CONCURRENT_TREE_GROUPS)

Classifier = TypeVar(
    "Classifier", GBTClassifier, LogisticRegression, MultilayerPerceptronClassifier
)


class Learner(Protocol):
    def fit(self, rows: DataFrame, columns: list[str]) -> list[Transformer]: ...


@dataclass(frozen=True)
class RandomBaseline:
    """Baseline that assigns each shot a uniform random score. Any useful model must outperform it."""

    def fit(self, rows: DataFrame, columns: list[str]) -> list[Transformer]:
        return [build_sql_transformer(score=uniform(PLAY_KEY, "guess"))]


@dataclass(frozen=True)
class Logistic:
    """L2-regularised logistic regression on unscaled features: minimises summed log-loss plus half the squared weights."""

    def fit(self, rows: DataFrame, columns: list[str]) -> list[Transformer]:
        return self.fit_each(rows, [columns])

    def fit_each(
        self, rows: DataFrame, feature_sets: Sequence[Sequence[str]]
    ) -> list[LogOddsModel]:
        """Fit one model per feature set, sharing each pass over the data."""
        columns = list(dict.fromkeys(chain.from_iterable(feature_sets)))
        unused_indices = (
            [index for index, name in enumerate(columns) if name not in feature_set]
            for feature_set in feature_sets
        )
        states = [
            LinearFitState(
                np.zeros(len(columns) + 1), free_intercept=True, dropped=dropped
            )
            for dropped in unused_indices
        ]
        fit_until_convergence(rows, columns, states, log_loss)
        return [
            LogOddsModel.of(
                feature_set,
                state.newton_point()[[*map(columns.index, feature_set), -1]],
            )
            for feature_set, state in zip(feature_sets, states, strict=True)
        ]


@dataclass(frozen=True)
class LinearBoosting:
    """Linear booster that starts from the base goal rate and takes `steps` Newton steps scaled by the learning rate."""

    learning_rate: float
    steps: int

    def fit(self, rows: DataFrame, columns: list[str]) -> list[Transformer]:
        (weights,) = fit_linear_boosting(
            rows, columns, [(self.learning_rate, self.steps, NO_FOLD)]
        )
        return [LogOddsModel.of(columns, weights)]


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees trained with log-loss.

    Setting `min_improvement` enables early stopping: 10% of the rows are held out, and trees are added only while
    each reduces the validation deviance by that much. Spark initialises from a regression tree rather than the base
    log-odds, so models with few trees overpredict rare goals; `calibrated` corrects this with Platt scaling.
    """

    learning_rate: float
    max_depth: int
    subsample: float = 1.0
    trees: int = 100
    min_leaf_rows: int = 50
    min_improvement: float | None = None
    calibrated: bool = True

    def fit(self, rows: DataFrame, columns: list[str]) -> list[Transformer]:
        booster = GBTClassifier(
            stepSize=self.learning_rate,
            maxDepth=min(self.max_depth, MAX_TREE_DEPTH),
            subsamplingRate=self.subsample,
            maxIter=self.trees,
            minInstancesPerNode=self.min_leaf_rows,
            seed=SEED,
        )
        configure_broadcast_block_size(rows.sparkSession)
        if self.max_depth > MAX_UNCACHED_DEPTH:
            booster.setCheckpointInterval(1)
        elif (
            self.max_depth > SHALLOW_TREE_DEPTH
            and self.trees > SHORT_CHECKPOINT_INTERVAL
            and rows.count() <= SMALL_DATASET_ROWS
        ):
            booster.setCheckpointInterval(SHORT_CHECKPOINT_INTERVAL)
        if self.calibrated or self.min_improvement is not None:
            row_count, goal_share = rows.selectExpr("count(*)", "avg(label)").first()
        if self.min_improvement is not None:
            rows = with_columns(
                rows, watched=nonempty_holdout_predicate(rows, "early stopping")
            )
            # Spark's tolerance is relative to the current deviance, which starts near the null deviance.
            tolerance = self.min_improvement / _compute_null_deviance(goal_share)
            booster.setParams(validationIndicatorCol="watched", validationTol=tolerance)
        assembler = _build_assembler(columns)
        rows = _with_feature_vector(rows, columns)
        if not self.calibrated:
            return [
                assembler,
                _set_output_columns(booster, chances="chances").fit(rows),
            ]
        model = _set_output_columns(booster, margins="margins").fit(rows)
        margins_df = model.transform(rows).select("label", "margins")
        if model.totalNumNodes > MAX_SERIALIZED_NODES:
            margins_df = checkpoint(margins_df)
        return [
            assembler,
            model,
            _build_logistic_regression(row_count)
            .setFeaturesCol("margins")
            .fit(margins_df),
        ]


@dataclass(frozen=True)
class Forest:
    """Random forest that scores each row with the mean goal rate of the leaves it reaches.

    Uses regression trees, which choose the same splits as Gini impurity on binary labels. Spark's classifier
    would merge leaves that predict the same class, which is nearly all of them because goals are rare.
    Setting `max_rows` bounds the model size by training on a sample of about that many rows.
    Large forests are trained in groups of trees, each on the same rows, and returned as a `PackedForest`
    or, if too large for the driver, a `StoredForest`.
    """

    max_depth: int = MAX_TREE_DEPTH
    min_leaf_rows: int = 50
    trees: int = 100
    max_rows: int | None = None

    def fit(self, rows: DataFrame, columns: list[str]) -> list[Transformer]:
        rows = downsample(rows, self.max_rows)
        row_count = rows.count()
        max_leaves = max(min(row_count // self.min_leaf_rows, 2**self.max_depth), 1)
        group_size = max(GROUP_LEAVES // max_leaves, 1)
        if group_size >= self.trees:
            return self.fit_at_once(rows, columns)
        rows = _colocate_similar_rows(
            rows, columns, max(TASKS_PER_TREE_GROUP, ceil(row_count / GROUP_TASK_ROWS))
        )

        spark = rows.sparkSession
        group_offsets = range(0, self.trees, group_size)
        # Reduce parallelism when a single tree can exceed GROUP_LEAVES.
        parallelism = min(
            max(
                MAX_CONCURRENT_TREE_GROUPS * GROUP_LEAVES // (group_size * max_leaves),
                1,
            ),
            MAX_CONCURRENT_TREE_GROUPS,
        )
        configure_broadcast_block_size(spark)

        def fit_group(offset: int) -> list[Tree]:
            # Spark seeds each partition with seed + partition index, so space the group seeds far apart.
            estimator = self._estimator(
                min(group_size, self.trees - offset), SEED + offset * 2**20
            )
            with _TREE_GROUP_SEMAPHORE:
                return packed_trees(
                    spark, estimator.fit(_with_feature_vector(rows, columns))
                )

        if max_leaves * self.trees <= MAX_LEAVES_IN_MEMORY:
            trees = chain(
                *concurrently(
                    spark,
                    [partial(fit_group, offset) for offset in group_offsets],
                    parallelism,
                )
            )
            return [_build_assembler(columns), PackedForest(list(trees))]
        output_dir = resolve_output_dir(spark, "forest")

        def fit_and_write_group(offset: int) -> str:
            tree_table(spark, fit_group(offset), offset).write.parquet(
                path := f"{output_dir}/{offset}"
            )
            return path

        paths = concurrently(
            spark,
            [partial(fit_and_write_group, offset) for offset in group_offsets],
            parallelism,
        )
        return [_build_assembler(columns), StoredForest(spark.read.parquet(*paths))]

    def fit_at_once(self, rows: DataFrame, columns: list[str]) -> list[Transformer]:
        """Fit a standard Spark ML random forest on all `rows`, regardless of the resulting model size."""
        return _fit_pipeline_stages(rows, columns, self._estimator(self.trees, SEED))

    def _estimator(self, trees: int, seed: int) -> RandomForestRegressor:
        return RandomForestRegressor(
            numTrees=trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            predictionCol="score",
            seed=seed,
        )


@dataclass(frozen=True)
class Network:
    """Multilayer perceptron with two sigmoid hidden layers, trained for at most `max_iterations` passes.

    Holds out 10% of the rows for early stopping, and keeps the best model once the validation loss improves by less
    than `min_improvement`. Up to `FULL_BATCH_ROWS` rows, it uses L-BFGS and validates every `check_every` passes.
    Larger datasets use `fit_with_parameter_averaging`, which validates after every pass.
    """

    hidden_units: int = 100
    max_iterations: int = 200
    check_every: int = 25
    min_improvement: float = 1e-4

    def fit(self, rows: DataFrame, columns: list[str]) -> list[Transformer]:
        # Binary flags and goal rates have low variance. Standardising the features only speeds up convergence.
        stages = _fit_pipeline_stages(
            rows,
            columns,
            StandardScaler(withMean=True, inputCol="features", outputCol="spread"),
        )
        scaled_df = PipelineModel(stages).transform(rows)
        is_validation = nonempty_holdout_predicate(rows, "early stopping")
        layers = [
            _get_input_size(rows, columns),
            self.hidden_units,
            self.hidden_units,
            2,
        ]
        if (row_count := rows.count()) > FULL_BATCH_ROWS:
            layer_sizes = (*layers[:-1], 1)
            fitted = fit_with_parameter_averaging(
                scaled_df,
                "spread",
                is_validation,
                layer_sizes,
                self.max_iterations,
                self.min_improvement,
            )
            return [
                *stages,
                fitted.classifier().setFeaturesCol("spread").fit(scaled_df.limit(1)),
            ]
        if (num_partitions := row_count // NETWORK_TASK_ROWS) > 2:
            scaled_df = checkpoint(
                scaled_df.repartition(num_partitions, *PLAY_KEY).sortWithinPartitions(
                    *PLAY_KEY
                )
            )
        network = MultilayerPerceptronClassifier(
            featuresCol="spread", layers=layers, tol=1e-7, seed=SEED
        )
        cross_entropy = -F.log(
            greatest(vector_to_array(col("chances"))[col("label")], lit(1e-15))
        )
        best_model, best_loss = None, inf
        for iteration in range(0, self.max_iterations, self.check_every):
            network.setMaxIter(min(self.check_every, self.max_iterations - iteration))
            model = _set_output_columns(network, chances="chances").fit(
                scaled_df.filter(f"not {is_validation}")
            )
            improvement = best_loss - (
                loss := model.transform(scaled_df.filter(is_validation))
                .agg(avg(cross_entropy))
                .first()[0]
            )
            if improvement > 0:
                best_model, best_loss = model, loss
            if improvement < self.min_improvement:
                break
            network.setInitialWeights(model.weights)
        return [*stages, best_model]


def _colocate_similar_rows(
    rows: DataFrame, columns: list[str], max_partitions: int
) -> DataFrame:
    """Checkpoint `rows` in at most `max_partitions` partitions, sorted so that similar rows are adjacent.

    Similar rows reach the same nodes during forest training, which keeps the node histograms in the CPU cache.
    """
    partitioning_tree = DecisionTreeRegressor(
        maxDepth=PARTITIONING_TREE_DEPTH,
        minInstancesPerNode=PARTITIONING_TREE_LEAF_ROWS,
        leafCol="_leaf",
        predictionCol="",
        seed=SEED,
    )
    features_df = _with_feature_vector(rows, columns)
    with_leaf_df = (
        partitioning_tree.fit(features_df)
        .transform(features_df)
        .select(*rows.columns, "_leaf")
    )
    if rows.rdd.getNumPartitions() > max_partitions:
        with_leaf_df = with_leaf_df.repartition(max_partitions, *PLAY_KEY)
    return checkpoint(
        with_leaf_df.sortWithinPartitions("_leaf", *PLAY_KEY).drop("_leaf")
    )


def _compute_null_deviance(goal_share: float) -> float:
    """Return twice the mean log-loss of a model that always predicts `goal_share`."""
    return -2 * sum(prior * log(prior) for prior in (goal_share, 1 - goal_share))


def _get_input_size(rows: DataFrame, columns: list[str]) -> int:
    """Return the input dimension. Vector sizes come from column metadata; any other column counts as one."""
    return sum(
        rows.schema[name].metadata.get("ml_attr", {}).get("num_attrs", 1)
        for name in columns
    )


def _build_logistic_regression(row_count: int) -> LogisticRegression:
    """Build an estimator with a unit penalty on the summed loss. Spark uses the mean loss, hence 1 / `row_count`."""
    regression = LogisticRegression(
        regParam=1 / row_count, standardization=False, maxIter=200
    )
    return _set_output_columns(regression, chances="chances")


def _set_output_columns(
    classifier: Classifier, chances: str = "", margins: str = ""
) -> Classifier:
    """Set the probability and raw prediction column names. Spark skips output columns with an empty name."""
    return (
        classifier.setProbabilityCol(chances)
        .setRawPredictionCol(margins)
        .setPredictionCol("")
    )


def _build_assembler(columns: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=columns, outputCol="features")


def _with_feature_vector(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add `features` more cheaply than `VectorAssembler` for iterative fits. Nulls become NaN, which the fits reject."""
    if any(isinstance(rows.schema[name].dataType, VectorUDT) for name in columns):
        return _build_assembler(columns).transform(rows)
    values_sql = ", ".join(
        f"coalesce(double(`{name}`), double('NaN'))" for name in columns
    )
    return rows.withColumn("features", array_to_vector(expr(f"array({values_sql})")))


def _fit_pipeline_stages(
    rows: DataFrame, columns: list[str], *estimators: Estimator
) -> list[Transformer]:
    return Pipeline(stages=[_build_assembler(columns), *estimators]).fit(rows).stages
