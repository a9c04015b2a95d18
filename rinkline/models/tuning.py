"""Cross-validation that retains per-fold metrics."""

import math
from collections import ChainMap, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import chain, islice, product
from statistics import fmean
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rinkline.models.learners import Boosting, LinearBoosting
from rinkline.models.linear import NO_FOLD, fit_linear_boosting, linear_log_odds
from rinkline.models.sampling import (
    rebalance,
    sample,
    downsample,
    assign_stratified_folds,
)
from rinkline.models.staged import compute_staged_aucs
from rinkline.models.tallies import (
    SCORE_COUNTS_SCHEMA,
    compute_metrics_from_counts,
    build_score_counts,
)
from rinkline.models.training import (
    InputMode,
    Recipe,
    TrainedModel,
    fit_recipe,
    repartition_for_training,
)
from rinkline.operators.evaluation import GOAL_THRESHOLD
from rinkline.operators.neighbours import NUM_PROBES
from rinkline.runtime import (
    BROADCAST_ROWS,
    CONCURRENT_JOBS,
    collect_parameters,
    concurrently,
    configure_broadcast_block_size,
)

# Approximate default number of labelled training rows per trial in the searches with the most trials.
TRIAL_ROWS = 500_000
# Forward selection needs about a thousand fits and Spark runs a job per level of each tree, so its trials use few trees.
TRIAL_TREES = 2
# Boosters spend most of their time waiting on small jobs, so they can run with higher concurrency than other models.
CONCURRENT_BOOSTERS = 16
# Approximate number of a trial's validation scores compared in one task.
SLICE_ROWS = 500_000
ROWS_PER_SLICE_BOUNDARY = 100
BATCHES_PER_FLUSH = 10

Metric = Literal["auc", "accuracy"]
# Maps a feature matrix to the log-odds of each row.
LogOddsFunction = Callable[[np.ndarray], np.ndarray]


class FoldResult(NamedTuple):
    """Validation metrics for one fold. `accuracy` may be None when the search ranks by AUC."""

    auc: float
    accuracy: float | None


@dataclass(frozen=True)
class SearchResult:
    """Per-fold validation results for each candidate, and the `metric` used to rank them."""

    candidates: Sequence[Recipe]
    folds: Sequence[Sequence[FoldResult]]
    metric: Metric

    @property
    def results(self) -> list[list[float]]:
        return [
            [getattr(result, self.metric) for result in results]
            for results in self.folds
        ]

    @property
    def means(self) -> list[float]:
        return list(map(fmean, self.results))

    @property
    def best_index(self) -> int:
        """The index of the first candidate with the highest mean metric."""
        return self.means.index(max(self.means))

    @property
    def best(self) -> Recipe:
        return self.candidates[self.best_index]

    def rows(self, param_grid: Sequence[tuple]) -> list[tuple]:
        """Return one row per candidate: its `param_grid` entry, per-fold results, their mean and whether it is the best."""
        return [
            (*params, results, fmean(results), index == self.best_index)
            for index, (params, results) in enumerate(
                zip(param_grid, self.results, strict=True)
            )
        ]


class CrossValidationFolds:
    """Training data split into `count` stratified folds, reusable across searches.

    `parts[k]` is the training split when fold k is held out. With `rebalance_neighbours`, each split is rebalanced
    separately, so held-out shots cannot leak into synthetic goals. Held-out folds are always evaluated in full.

    Every trial is a distributed fit using the same learner as the published model. With `trial_rows`, larger
    training splits are randomly downsampled to about that many rows.
    """

    def __init__(
        self,
        train: DataFrame,
        count: int,
        rebalance_neighbours: int | None = None,
        trial_rows: int | None = None,
        probes: int | None = NUM_PROBES,
    ):
        self.spark = train.sparkSession
        self.count = count
        row_count = train.count()
        self.rows = repartition_for_training(
            assign_stratified_folds(train, count), row_count
        )
        self._slices = math.ceil(row_count / count / SLICE_ROWS)
        self.is_resampled = bool(
            rebalance_neighbours or (trial_rows and trial_rows < row_count)
        )

        def build_training_split(held_out_fold: int) -> DataFrame:
            rows = self.rows.where(f"fold != {held_out_fold}").drop("fold")
            if not self.is_resampled:
                return rows
            rows = downsample(
                (
                    rebalance(rows, rebalance_neighbours, probes)
                    if rebalance_neighbours
                    else rows
                ),
                trial_rows,
            )
            return repartition_for_training(rows, rows.count())

        self.parts = concurrently(
            self.spark, [partial(build_training_split, fold) for fold in range(count)]
        )

    def held_out(self, fold: int) -> DataFrame:
        return self.rows.where(f"fold = {fold}")

    def search(self, candidates: Sequence[Recipe], metric: Metric) -> SearchResult:
        """Evaluate all candidates on all folds, sharing fits wherever that leaves the results unchanged.

        Duplicate candidates share their fits. So do boosters that differ only in tree count when ranked by AUC,
        which calibration doesn't affect. Linear boosters share passes over the data.
        """
        standalone_recipes = []
        staged_groups = defaultdict(list)
        linear_groups = defaultdict(list)
        for recipe in dict.fromkeys(candidates):
            is_rescaled = self.is_resampled and recipe.rebalance_neighbours
            if isinstance(recipe.learner, Boosting) and metric == "auc":
                staged_groups[without_calibration(recipe, trees=0)].append(recipe)
            elif (
                isinstance(recipe.learner, LinearBoosting)
                and recipe.inputs is InputMode.PLAIN
                and not is_rescaled
            ):
                linear_groups[recipe.features].append(recipe)
            else:
                standalone_recipes.append(recipe)
        folds = range(self.count)
        fit_jobs = [
            *(partial(self._try_linear, recipes) for recipes in linear_groups.values()),
            *(
                partial(self._try_stages, recipes, fold)
                for recipes, fold in product(staged_groups.values(), folds)
            ),
            *(
                partial(self._try_alone, recipe, fold, metric)
                for recipe, fold in product(standalone_recipes, folds)
            ),
        ]
        configure_broadcast_block_size(self.spark)
        results = ChainMap(
            *concurrently(
                self.spark,
                fit_jobs,
                CONCURRENT_JOBS if standalone_recipes else CONCURRENT_BOOSTERS,
            )
        )
        return SearchResult(
            candidates,
            [[results[recipe, fold] for fold in folds] for recipe in candidates],
            metric,
        )

    def search_additions(
        self, recipe: Recipe, subsets: Sequence[tuple[str, ...]]
    ) -> SearchResult:
        """Run `search` by AUC over `subsets` that each add one feature to a common base set.

        Removing a feature that a booster never splits on leaves its trees unchanged, so one fit with many added features
        covers all the unused ones. This does not hold with early stopping, which also depends on the discarded trees.
        """
        candidates = [replace(recipe, features=subset) for subset in subsets]
        learner = recipe.learner
        can_share_fits = (
            isinstance(learner, Boosting)
            and learner.min_improvement is None
            and len(subsets[0]) > 1
        )
        if not can_share_fits or recipe.inputs is not InputMode.PLAIN:
            return self.search(candidates, "auc")
        configure_broadcast_block_size(self.spark)
        folds = range(self.count)
        results = ChainMap(
            *concurrently(
                self.spark,
                [partial(self._try_additions, candidates, fold) for fold in folds],
            )
        )
        return SearchResult(
            candidates,
            [[results[candidate, fold] for fold in folds] for candidate in candidates],
            "auc",
        )

    def assess(
        self,
        features: Sequence[Sequence[str]],
        models: Mapping[tuple[int, int], LogOddsFunction],
    ) -> dict[tuple[int, int], FoldResult]:
        """Compute exact metrics in one pass for `models` keyed by (index, held-out fold). Model n uses `features[n]`."""

        def score_held_out(
            rows: pa.Table,
        ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
            folds = rows["fold"].to_numpy()
            held_out = {
                fold: rows.filter(folds == fold).combine_chunks()
                for fold in {fold for _, fold in models}
            }
            for (model_index, fold), model in models.items():
                probabilities = np.exp(
                    -np.logaddexp(
                        0,
                        -model(
                            _to_feature_matrix(held_out[fold], features[model_index])
                        ),
                    )
                )
                yield model_index, fold, probabilities, held_out[fold][
                    "label"
                ].to_numpy()

        def count_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            while chunk := list(islice(batches, BATCHES_PER_FLUSH)):
                for model_index, fold, probabilities, labels in score_held_out(
                    pa.Table.from_batches(chunk)
                ):
                    if records := list(
                        build_score_counts(
                            model_index,
                            fold,
                            probabilities,
                            labels,
                            boundaries.get((model_index, fold), []),
                        )
                    ):
                        yield pa.record_batch(list(zip(*records, strict=True)), schema)

        input_df, boundaries = (
            self.rows.select(
                "fold", "label", *dict.fromkeys(chain.from_iterable(features))
            ),
            {},
        )
        schema = to_arrow_schema(StructType.fromDDL(SCORE_COUNTS_SCHEMA))
        if self._slices > 1:
            quantiles = np.arange(1, self._slices) / self._slices
            boundaries = {
                (n, fold): np.quantile(scores, quantiles)
                for n, fold, scores, _ in score_held_out(self._cut_sample)
                if len(scores)
            }
        metrics = compute_metrics_from_counts(
            input_df.mapInArrow(count_scores, SCORE_COUNTS_SCHEMA)
        )
        rows = collect_parameters(metrics, len(models), "trials")
        return {
            (row.number, row.fold): FoldResult(row.auc, row.accuracy) for row in rows
        }

    @cached_property
    def _cut_sample(self) -> pa.Table:
        """A sample used to estimate slice boundaries. It only affects load balancing across tasks, not the results."""
        return sample(
            self.rows,
            min(self._slices * self.count * ROWS_PER_SLICE_BOUNDARY, BROADCAST_ROWS),
        ).toArrow()

    def _try_alone(
        self, recipe: Recipe, fold: int, metric: Metric
    ) -> dict[tuple[Recipe, int], FoldResult]:
        return {
            (recipe, fold): self._result(
                fit_recipe(recipe, self.parts[fold]), fold, metric
            )
        }

    def _try_stages(
        self, recipes: Sequence[Recipe], fold: int
    ) -> dict[tuple[Recipe, int], FoldResult]:
        tree_counts = [recipe.learner.trees for recipe in recipes]
        model = fit_recipe(
            without_calibration(recipes[0], trees=max(tree_counts)), self.parts[fold]
        )
        if len(recipes) == 1:
            return {(recipes[0], fold): self._result(model, fold, "auc")}
        aucs = compute_staged_aucs(model, self.held_out(fold), tree_counts)
        return {
            (recipe, fold): FoldResult(auc, None)
            for recipe, auc in zip(recipes, aucs, strict=True)
        }

    def _try_additions(
        self, recipes: Sequence[Recipe], fold: int
    ) -> dict[tuple[Recipe, int], FoldResult]:
        """Fit with all candidate features, then drop those the trees split on and refit until the rest are unused."""
        base_features, remaining, results = recipes[0].features[:-1], list(recipes), {}
        while remaining:
            combined_recipe = replace(
                recipes[0],
                features=(
                    *base_features,
                    *(recipe.features[-1] for recipe in remaining),
                ),
            )
            model = fit_recipe(
                without_calibration(combined_recipe, combined_recipe.learner.trees),
                self.parts[fold],
            )
            importances = model.pipeline.stages[-1].featureImportances.toArray()[
                len(base_features) :
            ]
            used = [
                recipe
                for recipe, importance in zip(remaining, importances, strict=True)
                if importance
            ]
            if len(used) <= 1:
                results |= dict.fromkeys(
                    ((recipe, fold) for recipe in used or remaining),
                    self._result(model, fold, "auc"),
                )
            remaining = [recipe for recipe in remaining if used and recipe not in used]
        fit_jobs = [
            partial(self._try_stages, [recipe], fold)
            for recipe in recipes
            if (recipe, fold) not in results
        ]
        return dict(
            ChainMap(
                results,
                *concurrently(
                    self.spark, fit_jobs, math.ceil(CONCURRENT_BOOSTERS / self.count)
                ),
            )
        )

    def _try_linear(
        self, recipes: Sequence[Recipe]
    ) -> dict[tuple[Recipe, int], FoldResult]:
        """Evaluate linear boosters. All folds share passes over the data, unless each has its own resampled split."""

        def fit_boosters(rows: DataFrame, folds: Sequence[int]) -> list[np.ndarray]:
            param_grid = [
                (recipe.learner.learning_rate, recipe.learner.steps, fold)
                for fold in folds
                for recipe in recipes
            ]
            return fit_linear_boosting(rows, recipes[0].features, param_grid)

        trials = [
            (model_index, fold)
            for fold in range(self.count)
            for model_index in range(len(recipes))
        ]
        if self.is_resampled:
            fitted_weights = chain(
                *concurrently(
                    self.spark,
                    [partial(fit_boosters, split, [NO_FOLD]) for split in self.parts],
                )
            )
        else:
            fitted_weights = fit_boosters(self.rows, range(self.count))
        models = {
            trial: partial(linear_log_odds, weights)
            for trial, weights in zip(trials, fitted_weights, strict=True)
        }
        results = self.assess([recipe.features for recipe in recipes], models)
        return {
            (recipes[model_index], fold): result
            for (model_index, fold), result in results.items()
        }

    def _result(self, model: TrainedModel, fold: int, metric: Metric) -> FoldResult:
        scored = model.predict(self.held_out(fold))
        accuracy_sql = f"avg(int(int(score > {GOAL_THRESHOLD}D) = label))"
        return FoldResult(
            BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
                scored
            ),
            (
                scored.selectExpr(accuracy_sql).first()[0]
                if metric == "accuracy"
                else None
            ),
        )


def without_calibration(recipe: Recipe, trees: int) -> Recipe:
    """Return a copy of a boosting `recipe` with the given number of `trees` and calibration disabled."""
    return replace(
        recipe, learner=replace(recipe.learner, trees=trees, calibrated=False)
    )


def _to_feature_matrix(rows: pa.Table, features: Sequence[str]) -> np.ndarray:
    return np.array([rows[name].to_numpy() for name in features]).T
