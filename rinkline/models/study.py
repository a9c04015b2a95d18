"""A study bundles a training set, an evaluation set and an output directory for models and results."""

from collections import ChainMap
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame

from rinkline.functions.sql import with_columns, literal
from rinkline.models.catalogue import Experiment, FeatureSelection, with_num_trees
from rinkline.models.learners import Boosting
from rinkline.models.reports import new_run, write_report
from rinkline.models.sampling import ClassCounts, count_classes, holdout_predicate
from rinkline.models.selection import (
    SelectionTrial,
    get_best_subset,
    run_forward_trials,
    compute_mutual_information,
    get_selected_features,
)
from rinkline.models.store import INITIAL_VERSION, ModelStore, TrainingProvenance
from rinkline.models.training import (
    TrainingDataCache,
    Recipe,
    TrainedModel,
    fit_recipes,
    predict_with_all_models,
)
from rinkline.models.tuning import (
    TRIAL_ROWS,
    TRIAL_TREES,
    CrossValidationFolds,
    SearchResult,
)
from rinkline.operators.evaluation import (
    compute_summary_metrics,
    compute_cumulative_score_counts,
)
from rinkline.runtime import cached, concurrently, create_local_dataframe
from rinkline.sources.folders import write_table

NUM_TOP_FEATURES = 10
FORWARD_SELECTION_FOLDS = 5
TUNING_FOLDS = 10

_REPORT_GROUP_COLUMNS = ("model_name", "model_version", "split")
_PREDICTIONS_SCHEMA = """model_name string, game_id bigint, event_idx int, split string, label int, score double,
    model_version string"""


@dataclass(frozen=True)
class EvaluationResult:
    """Each model's `score` for every evaluated shot, and its metrics per split."""

    predictions: DataFrame
    metrics: DataFrame


@dataclass(frozen=True)
class TunedExperiment:
    """An experiment's final recipe, with its forward selection trials and hyperparameter search result, if any."""

    recipe: Recipe
    trials: Sequence[SelectionTrial]
    search: SearchResult | None


@dataclass(frozen=True)
class Study:
    """Trains and evaluates models. `path` is both model store and report directory; studies can share it sequentially."""

    train: DataFrame
    test: DataFrame
    path: str
    version: str = INITIAL_VERSION
    origin: TrainingProvenance = TrainingProvenance()
    run: str = field(default_factory=new_run)

    @cached_property
    def counts(self) -> ClassCounts:
        return count_classes(self.train)

    @property
    def store(self) -> ModelStore:
        return ModelStore(self.train.sparkSession, self.path)

    def can_fill(self, folds: int = 1) -> bool:
        """Return whether the training set has at least one goal and one non-goal per fold."""
        return min(self.counts) >= folds

    def on_validation_rows(self) -> "Study":
        """Return a study that evaluates on a 10% holdout of the training set, leaving the test season unseen."""
        validation_df = with_columns(
            self.train.filter(holdout_predicate()), split="'validation'"
        )
        return replace(
            self,
            train=self.train.filter(f"not {holdout_predicate()}"),
            test=validation_df,
        )

    def write(self, table_name: str, df: DataFrame) -> DataFrame:
        """Write a table to this run's results directory."""
        return write_table(df, f"{self.path}/runs/{self.run}/{table_name}")

    def publish(self, recipes: Mapping[str, Recipe]) -> None:
        """Fit the recipes on the full training set and store the models."""
        self.keep(fit_recipes(recipes, self.train))

    def keep(self, models: Mapping[str, TrainedModel]) -> None:
        """Store models that were fitted on the full training set."""
        self.store.publish(models, sum(self.counts), self.version, self.origin)

    def evaluate(self, recipes: Mapping[str, Recipe]) -> EvaluationResult:
        """Fit the recipes and `record` the models. The result is empty unless the training set has both labels."""
        return self.record(fit_recipes(recipes, self.train) if self.can_fill() else {})

    def record(self, models: Mapping[str, TrainedModel]) -> EvaluationResult:
        """Store the models, and write their predictions, curves and metrics."""
        spark = self.train.sparkSession
        if not models:
            empty_df = create_local_dataframe(spark, [], _PREDICTIONS_SCHEMA)
            return EvaluationResult(
                empty_df,
                compute_summary_metrics(
                    compute_cumulative_score_counts(empty_df, _REPORT_GROUP_COLUMNS),
                    _REPORT_GROUP_COLUMNS,
                ),
            )

        def score_and_report() -> EvaluationResult:
            scored_df = with_columns(
                predict_with_all_models(models, self.test),
                model_version=literal(self.version),
            )
            predictions_df = self.write("predictions", scored_df)
            return EvaluationResult(
                predictions_df,
                write_report(
                    predictions_df, _REPORT_GROUP_COLUMNS, self.path, self.run
                ),
            )

        return concurrently(spark, [score_and_report, partial(self.keep, models)])[0]

    def conduct(
        self,
        experiments: Mapping[str, Experiment],
        max_trial_rows: int | None = TRIAL_ROWS,
        max_trial_trees: int | None = TRIAL_TREES,
    ) -> tuple[dict[str, Recipe], EvaluationResult]:
        """Tune (see `settle`) and evaluate the experiments. Those needing no search are fitted while the others tune.

        Final fits with the same rebalancing settings share their training data.
        """
        data_cache = TrainingDataCache(self.train)

        def tune_and_fit(
            names: Sequence[str],
        ) -> tuple[dict[str, Recipe], dict[str, TrainedModel]]:
            recipes = {
                name: self.settle(
                    experiments[name], max_trial_rows, max_trial_trees
                ).recipe
                for name in names
            }
            return recipes, fit_recipes(recipes, self.train, data_cache)

        untuned_names = [
            name
            for name, experiment in experiments.items()
            if experiment.selection is FeatureSelection.NONE
            and not experiment.candidates
        ]
        groups = [
            untuned_names,
            *([name] for name in experiments if name not in untuned_names),
        ]
        results = concurrently(
            self.train.sparkSession, [partial(tune_and_fit, names) for names in groups]
        )
        recipes, models = zip(*results, strict=True)
        return dict(ChainMap(*recipes)), self.record(dict(ChainMap(*models)))

    def settle(
        self,
        experiment: Experiment,
        max_trial_rows: int | None = TRIAL_ROWS,
        max_trial_trees: int | None = TRIAL_TREES,
    ) -> TunedExperiment:
        """Select features by AUC and tune hyperparameters by accuracy, using the experiment's learner and rebalancing.

        With forward selection, boosted trials are capped at `max_trial_trees` trees, unless that is None or 0. The
        final recipe keeps its full tree count.
        """
        is_forward = experiment.selection is FeatureSelection.FORWARD

        def cap_trial_trees(candidate: Recipe) -> Recipe:
            should_cap = (
                max_trial_trees
                and is_forward
                and isinstance(candidate.learner, Boosting)
            )
            return (
                with_num_trees(candidate, min(candidate.learner.trees, max_trial_trees))
                if should_cap
                else candidate
            )

        recipe, trials, search_result = experiment.recipe, [], None
        if experiment.selection is FeatureSelection.INFORMATION or experiment.shortlist:
            scores_df = compute_mutual_information(
                self.train, recipe.features, experiment.shortlist or NUM_TOP_FEATURES
            )
            recipe = replace(
                recipe, features=get_selected_features(scores_df, recipe.features)
            )
        if is_forward:
            folds = CrossValidationFolds(
                self.train,
                FORWARD_SELECTION_FOLDS,
                recipe.rebalance_neighbours,
                max_trial_rows,
                recipe.probes,
            )
            # Cache for column pruning: the many short fits each rescan a few columns, but a checkpoint stores whole rows.
            with cached(folds.rows):
                trials = run_forward_trials(
                    recipe.features,
                    partial(_cross_validate_subsets, folds, cap_trial_trees(recipe)),
                )
            recipe = replace(recipe, features=get_best_subset(trials))
        if experiment.candidates:
            folds = CrossValidationFolds(
                self.train,
                TUNING_FOLDS,
                recipe.rebalance_neighbours,
                max_trial_rows,
                recipe.probes,
            )
            candidates = [
                replace(recipe, learner=learner) for learner in experiment.candidates
            ]
            with cached(folds.rows) if is_forward else nullcontext():
                search_result = folds.search(
                    list(map(cap_trial_trees, candidates)), "accuracy"
                )
            recipe = candidates[search_result.best_index]
        return TunedExperiment(recipe, trials, search_result)


def _cross_validate_subsets(
    folds: CrossValidationFolds, recipe: Recipe, subsets: Sequence[tuple[str, ...]]
) -> list[float]:
    return folds.search_additions(recipe, subsets).means
