"""Six feature selection methods. All use the full training set."""

from collections.abc import Callable, Sequence
from functools import partial
from statistics import fmean
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from rinkline.functions.bins import quantile_bin
from rinkline.functions.sql import aggregate, with_columns
from rinkline.models.learners import Forest
from rinkline.models.linear import (
    NO_FOLD,
    LinearFitState,
    fit_until_convergence,
    linear_log_odds,
    solve_psd_system,
    sum_over_rows,
)
from rinkline.models.sampling import assign_stratified_folds
from rinkline.models.training import repartition_for_training
from rinkline.models.tuning import CrossValidationFolds
from rinkline.operators.ordering import with_running_totals
from rinkline.runtime import create_local_dataframe

MUTUAL_INFORMATION_BINS = 20
MIN_SELECTED_WEIGHT = 1e-5

WEIGHTS_SCHEMA = "term string, weight double, selected boolean"
IMPORTANCE_SCHEMA = "feature string, importance double, selected boolean"
ELIMINATION_SCHEMA = (
    "n_features int, features array<string>, cv_accuracy double, is_best boolean"
)
FORWARD_SELECTION_SCHEMA = "step int, feature string, cv_auc double, selected boolean"


class SelectionTrial(NamedTuple):
    """A forward selection trial: its `features` in the order added, and whether the last one was selected."""

    features: tuple[str, ...]
    score: float
    chosen: bool


def get_selected_features(
    scores_df: DataFrame, features: Sequence[str]
) -> tuple[str, ...]:
    """Return the `features` marked as selected in `scores_df` (one row per feature), preserving their order."""
    selected = {row.feature for row in scores_df.filter("selected").collect()}
    return tuple(name for name in features if name in selected)


def compute_chi_square_scores(
    train_df: DataFrame, features: Sequence[str], top_k: int
) -> DataFrame:
    """Compute the chi-square statistic of each feature's per-label sums. Only non-negative features are eligible."""
    sums_df = aggregate(
        train_df.unpivot("label", list(features), "feature", "value"),
        ["feature"],
        eligible="min(value) >= 0 and sum(value) > 0",
        total="sum(value)",
        goal_total="sum(value * label)",
        goal_share="avg(label)",
    )
    # Both labels deviate from their expected sums by the same amount, so their terms simplify to one.
    chi2_expr = "pow(goal_total - total * goal_share, 2) / (total * goal_share * (1 - goal_share))"
    scores_df = with_columns(
        sums_df.filter("goal_share > 0 and goal_share < 1"),
        chi2=f"if(eligible, {chi2_expr}, null)",
    )
    return scores_df.selectExpr(
        "feature",
        "eligible",
        "chi2",
        f"eligible and {_is_top_k_sql('chi2', top_k)} as selected",
    )


def compute_mutual_information(
    train_df: DataFrame,
    features: Sequence[str],
    top_k: int,
    num_bins: int = MUTUAL_INFORMATION_BINS,
) -> DataFrame:
    """Compute each feature's mutual information with the label, in nats.

    Features with more than `num_bins` distinct values are binned by quantile.
    """
    unpivoted_df = train_df.unpivot("label", list(features), "feature", "value")
    counts_df = aggregate(
        unpivoted_df,
        ["feature", "value"],
        shots="count(*)",
        goals="sum(label)",
        kinds="1L",
    )
    cumulative_df = with_running_totals(
        counts_df, ["feature"], ["value"], ["shots", "goals", "kinds"]
    )
    quantile_expr = (
        f"coalesce({quantile_bin('shots_before', 'shots_total', num_bins)}, 0)"
    )
    binned_df = with_columns(
        cumulative_df,
        bin=f"if(kinds_total <= {num_bins}, kinds_before, {quantile_expr})",
    )
    contingency_df = aggregate(
        binned_df,
        ["feature", "shots_total", "goals_total", "bin"],
        shots="sum(shots)",
        goals="sum(goals)",
    )

    def build_term_sql(joint_count: str, label_count: str) -> str:
        return f"if({joint_count} = 0, 0, {joint_count} / shots_total * ln(({joint_count} / shots) / ({label_count} / shots_total)))"

    bin_term_expr = f"{build_term_sql('goals', 'goals_total')} + {build_term_sql('(shots - goals)', '(shots_total - goals_total)')}"
    # Sum each feature's few terms in sorted order so that floating-point rounding can't break exact ties.
    information_expr = f"aggregate(sort_array(collect_list({bin_term_expr})), 0D, (total, term) -> total + term)"
    return with_columns(
        aggregate(contingency_df, ["feature"], information=information_expr),
        selected=_is_top_k_sql("information", top_k),
    )


def compute_l1_weights(
    train_df: DataFrame, features: Sequence[str], cost: float
) -> DataFrame:
    """Return the weights of an L1-penalised linear classifier; a lower `cost` drives more of them to zero."""
    fit_state = LinearFitState(np.zeros(len(features) + 1), cost, sparse=True)
    fit_until_convergence(train_df, features, [fit_state])
    *weights, intercept = fit_state.weights.tolist()
    terms = [
        (name, weight, abs(weight) >= MIN_SELECTED_WEIGHT)
        for name, weight in zip(features, weights, strict=True)
    ]
    return create_local_dataframe(
        train_df.sparkSession, [*terms, ("intercept", intercept, False)], WEIGHTS_SCHEMA
    )


def compute_tree_importances(
    train_df: DataFrame, features: Sequence[str], num_trees: int = 50
) -> DataFrame:
    """Compute impurity-based random forest feature importances and select those at or above the mean."""
    learner = Forest(max_depth=8, min_leaf_rows=20, trees=num_trees, max_rows=None)
    forest = learner.fit_at_once(
        repartition_for_training(train_df, train_df.count()), list(features)
    )[-1]
    importances = forest.featureImportances.toArray().tolist()
    rows = [
        (name, importance, importance >= fmean(importances))
        for name, importance in zip(features, importances, strict=True)
    ]
    return create_local_dataframe(train_df.sparkSession, rows, IMPORTANCE_SCHEMA)


def run_recursive_feature_elimination(
    train_df: DataFrame, features: Sequence[str], folds: int
) -> DataFrame:
    """Repeatedly drop a linear SVM's weakest feature and report the cross-validated accuracy at each feature count.

    Each fold runs its own elimination, sharing data passes with the elimination over all rows.
    """
    folds_df = repartition_for_training(
        assign_stratified_folds(train_df, folds), train_df.count()
    )
    initial_weights = np.zeros(len(features) + 1)
    fit_states = [
        LinearFitState(initial_weights, held_out=fold, tolerance=1e-7)
        for fold in (NO_FOLD, *range(folds))
    ]
    steps = []
    for _ in features:
        fit_until_convergence(folds_df, features, fit_states)
        remaining = [
            name
            for index, name in enumerate(features)
            if index not in fit_states[0].dropped
        ]
        accuracy = fmean(
            state.measurement.held_out_hits / state.measurement.held_out_rows
            for state in fit_states[1:]
        )
        steps.append((len(remaining), remaining, accuracy))
        for state in fit_states:
            state.drop_weakest()
    best_step = max(reversed(steps), key=lambda step: step[-1])
    return create_local_dataframe(
        train_df.sparkSession,
        [(*step, step is best_step) for step in steps],
        ELIMINATION_SCHEMA,
    )


def run_forward_trials(
    features: Sequence[str],
    score_subsets: Callable[[list[tuple[str, ...]]], list[float]],
) -> list[SelectionTrial]:
    """Run greedy forward selection and return all trials. Each step adds the best feature, the first on ties."""
    selected, trials = (), []
    while subsets := [(*selected, name) for name in features if name not in selected]:
        scores = score_subsets(subsets)
        selected = subsets[scores.index(max(scores))]
        trials += [
            SelectionTrial(subset, score, subset == selected)
            for subset, score in zip(subsets, scores, strict=True)
        ]
    return trials


def get_best_subset(trials: Sequence[SelectionTrial]) -> tuple[str, ...]:
    """Return the features of the highest-scoring trial, the earliest on ties."""
    return max(trials, key=lambda trial: trial.score).features


def run_forward_selection(
    train_df: DataFrame, features: Sequence[str], folds: int
) -> DataFrame:
    """Add features one at a time by exact held-out AUC, and select those up to the best step.

    The classifier is Fisher's linear discriminant. One pass computes each fold's moments, which suffice to
    fit it on any feature subset. One pass per step then evaluates all candidates on all folds.
    """
    cv_folds = CrossValidationFolds(train_df, folds)
    moments = _compute_training_moments(cv_folds.rows, features, folds)

    def compute_mean_aucs(subsets: list[tuple[str, ...]]) -> list[float]:
        models = {
            (index, fold): partial(
                linear_log_odds,
                _fit_linear_discriminant(
                    moments[fold], list(map(features.index, subset))
                ),
            )
            for index, subset in enumerate(subsets)
            for fold in range(folds)
        }
        results = cv_folds.assess(subsets, models)
        return [
            fmean(results[index, fold].auc for fold in range(folds))
            for index in range(len(subsets))
        ]

    steps = [
        trial
        for trial in run_forward_trials(features, compute_mean_aucs)
        if trial.chosen
    ]
    best_subset = get_best_subset(steps)
    rows = [
        (len(subset), subset[-1], auc, subset[-1] in best_subset)
        for subset, auc, _ in steps
    ]
    return create_local_dataframe(train_df.sparkSession, rows, FORWARD_SELECTION_SCHEMA)


def _is_top_k_sql(score_col: str, top_k: int) -> str:
    """Return a SQL predicate for the `top_k` scores. The window is unpartitioned, as there is only one row per feature."""
    return (
        f"row_number() over (order by {score_col} desc nulls last, feature) <= {top_k}"
    )


def _compute_training_moments(
    df: DataFrame, features: Sequence[str], folds: int
) -> np.ndarray:
    """Compute, for each fold, the second-moment matrix of (features, 1, label) over the rows outside that fold."""

    def compute_gram_matrices(
        inputs: np.ndarray, labels: np.ndarray, fold_ids: np.ndarray
    ) -> np.ndarray:
        augmented = np.column_stack([inputs, labels])
        return np.array(
            [
                (train_rows := augmented[fold_ids != fold]).T @ train_rows
                for fold in range(folds)
            ]
        )

    sums = sum_over_rows(
        df,
        features,
        compute_gram_matrices,
        (folds, len(features) + 2, len(features) + 2),
    )
    return sums / sums[:, -2, -2, None, None]


def _fit_linear_discriminant(
    moments: np.ndarray, feature_indices: Sequence[int]
) -> np.ndarray:
    """Return the feature weights followed by the intercept. Least squares on the label gives Fisher's direction."""
    term_indices = [*feature_indices, len(moments) - 2]
    return solve_psd_system(
        moments[np.ix_(term_indices, term_indices)], moments[term_indices, -1]
    )
