import numpy as np
import pytest

from rinkline.models import selection
from rinkline.models.sampling import assign_stratified_folds
from rinkline.operators.features import ALL_FEATURES, BASE_FEATURES
from rinkline.plans.selection import l1_feature_selection
from tests.comparing import pairwise_auc

FEATURE_SUBSET = ["game_seconds", "shot_distance", "rebound", "speed", "empty_net"]


def add_intercept_column(pdf, features):
    return np.column_stack([pdf[list(features)], np.ones(len(pdf))])


def fit_svm_weights(pdf, features):
    """Fit a linear SVM by iterating ridge regression on the margin-violating rows so the active set converges."""
    inputs = add_intercept_column(pdf, features)
    signs = 2 * pdf.label.to_numpy() - 1
    weights = np.zeros(inputs.shape[1])
    for _ in range(50):
        is_active = signs * (inputs @ weights) < 1
        weights = np.linalg.solve(
            inputs[is_active].T @ inputs[is_active] + np.eye(len(weights)) / 2,
            signs[is_active] @ inputs[is_active],
        )
    return weights


def iter_elimination_steps(pdf):
    features = list(FEATURE_SUBSET)
    while features:
        weights = fit_svm_weights(pdf, features)
        yield list(features), weights
        features.pop(np.abs(weights[:-1]).argmin())


def test_tree_importances_select_informative_features(train):
    scores_df = selection.compute_tree_importances(train, BASE_FEATURES)
    importances = {row.feature: row.importance for row in scores_df.collect()}
    assert (
        sum(importances.values()) == pytest.approx(1) and importances["empty_net"] == 0
    )
    assert selection.get_selected_features(scores_df, BASE_FEATURES) == (
        "shot_distance",
        "rebound",
    )


def test_recursive_feature_elimination_matches_numpy_reference(train):
    pdf = assign_stratified_folds(train, 2).toPandas()
    accuracies = [
        [
            (
                (add_intercept_column(held_out, features) @ weights > 0)
                == held_out.label
            ).mean()
            for features, weights in iter_elimination_steps(pdf[pdf.fold != fold])
        ]
        for fold, held_out in pdf.groupby("fold")
    ]
    steps = sorted(
        selection.run_recursive_feature_elimination(
            train, FEATURE_SUBSET, folds=2
        ).collect(),
        reverse=True,
    )
    assert [step.features for step in steps] == [
        features for features, _ in iter_elimination_steps(pdf)
    ]
    assert [step.cv_accuracy for step in steps] == pytest.approx(
        np.mean(accuracies, axis=0), abs=0.001
    )
    assert [step for step in steps if step.is_best] == [
        max(steps, key=lambda s: (s.cv_accuracy, -s.n_features))
    ]


def test_forward_selection_adds_best_feature_at_each_step(train):
    pdf = assign_stratified_folds(train, 3).toPandas()

    def compute_cv_auc(features):
        aucs = []
        for fold, held_out in pdf.groupby("fold"):
            train_pdf = pdf[pdf.fold != fold]
            weights = np.linalg.lstsq(
                add_intercept_column(train_pdf, features), train_pdf.label, rcond=None
            )[0]
            aucs.append(
                pairwise_auc(
                    add_intercept_column(held_out, features) @ weights, held_out.label
                )
            )
        return np.mean(aucs)

    steps = sorted(
        selection.run_forward_selection(train, ALL_FEATURES, folds=3).collect()
    )
    order = [step.feature for step in steps]
    assert sorted(order) == sorted(ALL_FEATURES) and order[:2] == [
        "shot_distance",
        "rebound",
    ]
    for num_selected, step in enumerate(steps):
        best_auc = max(
            compute_cv_auc([*order[:num_selected], candidate])
            for candidate in order[num_selected:]
        )
        assert step.cv_auc == pytest.approx(best_auc, abs=1e-12)
    best_step = max(steps, key=lambda step: step.cv_auc).step
    assert [step.selected for step in steps] == [
        step.step <= best_step for step in steps
    ]
