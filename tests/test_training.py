from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from rinkline.cli import discover_jobs
from rinkline.models import catalogue
from rinkline.models import tuning as searching
from rinkline.models.export import as_registered, register
from rinkline.models.learners import (
    Boosting,
    Forest,
    LinearBoosting,
    Logistic,
    Network,
    RandomBaseline,
)
from rinkline.models.registry import load_usable_models
from rinkline.models.reports import read_metrics
from rinkline.models.sampling import assign_stratified_folds
from rinkline.models.study import Study
from rinkline.models.training import (
    InputMode,
    Recipe,
    fit_recipe,
    repartition_for_training,
)
from rinkline.models.tuning import CrossValidationFolds
from rinkline.operators.features import IS_TEST
from rinkline.plans import training
from rinkline.runtime import concurrently
from tests.builders import feed, make_play
from tests.comparing import pairwise_auc, values

KEY = ["game_id", "event_idx"]
QUICK_BOOSTING = Boosting(learning_rate=0.3, max_depth=3, trees=3)
RECIPES = {
    "logistic": Recipe(Logistic()),
    "linear": Recipe(LinearBoosting(1.0, steps=4)),
    "boosted": Recipe(replace(QUICK_BOOSTING, subsample=0.5)),
    "early_stopped": Recipe(catalogue.EARLY_STOPPING_BOOSTING),
    "balanced": Recipe(QUICK_BOOSTING, rebalance_neighbours=3),
    "forest": Recipe(Forest(trees=30)),
    "network": Recipe(Network(8, 20), inputs=InputMode.SCALED),
    "components": Recipe(Network(8, 20), inputs=InputMode.COMPONENTS),
}
MODEL_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if job.__module__.rpartition(".")[2]
    in ("preparation", "selection", "training", "tuning")
}


def fit_reference_logistic(pdf, features):
    """Return the weights (intercept last) that minimise total log loss plus an L2 penalty of half the squared weights."""
    inputs = np.column_stack([pdf[list(features)], np.ones(len(pdf))])
    penalty = np.diag([1.0] * len(features) + [0.0])
    weights = np.zeros(len(features) + 1)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-inputs @ weights))
        hessian = (inputs.T * probabilities * (1 - probabilities)) @ inputs + penalty
        weights -= np.linalg.solve(
            hessian, (probabilities - pdf.label.to_numpy()) @ inputs + penalty @ weights
        )
    return weights


def predict_logistic_probabilities(pdf, features, weights):
    return 1 / (
        1 + np.exp(-pdf[list(features)].to_numpy() @ weights[:-1] - weights[-1])
    )


def shrink_experiment(experiment):
    def shrink_learner(learner):
        return (
            replace(learner, max_iterations=5)
            if isinstance(learner, Network)
            else replace(learner, trees=2)
        )

    recipe = replace(
        experiment.recipe, learner=shrink_learner(experiment.recipe.learner)
    )
    return replace(
        experiment,
        recipe=recipe,
        candidates=tuple(map(shrink_learner, experiment.candidates)),
    )


@pytest.fixture(scope="module")
def study(matrix, train, tmp_path_factory):
    return Study(train, matrix.where(IS_TEST), str(tmp_path_factory.mktemp("study")))


@pytest.fixture(scope="module")
def outcome(study):
    return study.evaluate(RECIPES)


@pytest.mark.parametrize("name", RECIPES)
def test_models_meet_auc_threshold_and_round_trip_through_store(
    spark, study, outcome, name
):
    predictions = (
        outcome.predictions.where(f"model_name = '{name}'").toPandas().sort_values(KEY)
    )
    auc = pairwise_auc(predictions.score, predictions.label)
    goal_rate = study.counts.goals / sum(study.counts)
    assert (
        len(predictions) == study.test.count() and predictions.score.between(0, 1).all()
    )
    assert auc > 0.85
    if name == "balanced":
        assert predictions.score.mean() > goal_rate
    else:
        assert predictions.score.mean() == pytest.approx(goal_rate, abs=0.02)

    logged_metrics = (
        read_metrics(spark, study.path).where(f"model_name = '{name}'").first()
    )
    assert (logged_metrics.split, logged_metrics.auc) == (
        "test_regular",
        pytest.approx(auc),
    )
    reloaded_predictions = (
        study.store.load(name)
        .predict(study.test.drop("label", "split"))
        .toPandas()
        .sort_values(KEY)
    )
    assert np.allclose(reloaded_predictions.score, predictions.score)


def test_early_stopping_reduces_tree_count(study, outcome):
    booster = study.store.load("early_stopped").pipeline.stages[-2]
    assert booster.getNumTrees < catalogue.EARLY_STOPPING_BOOSTING.trees / 5


def test_promoted_models_have_no_training_serving_skew(spark, sample_dir, tmp_path):
    path = str(tmp_path / "model_registry.parquet")
    checks = training.promote_models(spark, sample_dir, registry_path=path).collect()
    assert {row.model_name for row in checks} == set(catalogue.SERVABLE_RECIPES)
    assert all(row.largest_gap < 1e-12 for row in checks)
    models = load_usable_models(spark.read.parquet(path))
    assert values(
        register(spark, path, [*models, replace(models[0], version="2")]), "entry_id"
    ) == [(1,), (2,), (3,)]
    for tree in models[-1].trees:
        split_ids = [node_id for node_id, node in tree.items() if node.feature]
        assert all(
            tree[n].cover == tree[2 * n].cover + tree[2 * n + 1].cover
            for n in split_ids
        )


def test_only_linear_and_tree_models_can_be_registered(study, outcome):
    with pytest.raises(ValueError, match="no sum of weights or trees"):
        as_registered(study.store, "network", study.version)


def test_distance_angle_model_beats_random_baseline_on_validation_set(
    spark, sample_dir
):
    aucs = dict(
        training.validate_base_models(spark, sample_dir)
        .select("model_name", "auc")
        .collect()
    )
    assert (
        aucs.keys() == catalogue.BASELINE_RECIPES.keys()
        and aucs["distance_angle"] > aucs["uniform"]
    )


@pytest.mark.parametrize("metric", ["auc", "accuracy"])
def test_cross_validation_evaluates_on_held_out_folds(train, metric):
    features = ["shot_distance", "rebound"]
    pdf = assign_stratified_folds(train, 3).toPandas()
    expected = []
    for fold, held_out in pdf.groupby("fold"):
        probabilities = predict_logistic_probabilities(
            held_out, features, fit_reference_logistic(pdf[pdf.fold != fold], features)
        )
        is_correct = (probabilities > 0.5) == held_out.label
        expected.append(
            pairwise_auc(probabilities, held_out.label)
            if metric == "auc"
            else is_correct.mean()
        )
    candidates = [
        Recipe(learner, tuple(features))
        for learner in (RandomBaseline(), Logistic(), Logistic())
    ]
    search = CrossValidationFolds(train, 3).search(candidates, metric)
    assert search.results[1] == search.results[2] == pytest.approx(expected)
    assert [row[-1] for row in search.rows([()] * 3)] == [False, True, False]


def test_trials_with_shared_training_match_separate_fits(train, monkeypatch):
    boosters = [
        replace(QUICK_BOOSTING, subsample=0.5, trees=trees) for trees in (1, 2, 5)
    ]
    learners = [*boosters, LinearBoosting(0.5, 3), LinearBoosting(1.0, 20)]
    candidates = [
        Recipe(learner, ("shot_distance", "rebound", "speed")) for learner in learners
    ]
    folds = CrossValidationFolds(train, 2)
    fitted_recipes = []
    monkeypatch.setattr(
        searching,
        "fit_recipe",
        lambda *args: fitted_recipes.append(args[0]) or fit_recipe(*args),
    )
    search = folds.search(candidates, "auc")
    assert [recipe.learner.trees for recipe in fitted_recipes] == [5, 5]
    for recipe, aucs in zip(candidates, search.results, strict=True):
        predictions = (
            fit_recipe(recipe, folds.parts[1]).predict(folds.held_out(1)).toPandas()
        )
        assert aucs[1] == pytest.approx(
            pairwise_auc(predictions.score, predictions.label), abs=1e-9
        )


def test_min_leaf_rows_is_respected_on_large_input(spark):
    columns = [
        "int(id % 5000 = 0) as label",
        "double(id % 625 = 0) as a",
        "double(id % 8 = 0) as b",
    ]
    df = repartition_for_training(
        spark.range(250_000).selectExpr("id as game_id", "0 as event_idx", *columns),
        250_000,
    )
    for learner, leaves in [
        (Boosting(0.1, 2, trees=1, min_leaf_rows=50), 3),
        (Boosting(0.1, 2, 1.0, 1, 51), 2),
    ]:
        assert (
            replace(learner, calibrated=False).fit(df, ["a", "b"])[-1].totalNumNodes
            == 2 * leaves - 1
        )
    assert Forest(min_leaf_rows=20, trees=1).fit(df, ["a", "b"])[-1].totalNumNodes == 5


def row_counts(spark, data_dir):
    def count_rows(job):
        return len(job(spark, data_dir).collect())

    return dict(
        zip(
            MODEL_JOBS,
            concurrently(
                spark, [partial(count_rows, job) for job in MODEL_JOBS.values()]
            ),
            strict=True,
        )
    )


def test_empty_training_set_returns_empty_results(spark, tables):
    test_only_dir = tables(
        game_feeds=[feed(1, [make_play("SHOT"), make_play("GOAL")], 2020020001)]
    )
    assert row_counts(spark, test_only_dir) == dict.fromkeys(MODEL_JOBS, 0)
