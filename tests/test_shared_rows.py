"""Tests that model fits reuse preprocessed data and do not block on unrelated preprocessing."""

from dataclasses import replace
from threading import Event

from rinkline.models import training
from rinkline.models.catalogue import Experiment, FeatureSelection
from rinkline.models.learners import Boosting
from rinkline.models.study import Study
from rinkline.models.training import Recipe, fit_recipe, fit_recipes

STUMP = Boosting(0.3, 1, trees=1, calibrated=False)
PLAIN = Recipe(STUMP, ("shot_distance",))
BALANCED_RECIPE = Recipe(STUMP, ("shot_distance",), rebalance_neighbours=3)


def test_plain_fit_does_not_block_on_rebalancing_for_another_recipe(train, monkeypatch):
    fit_started, overlaps = Event(), []
    monkeypatch.setattr(
        training,
        "rebalance",
        lambda df, *_: overlaps.append(fit_started.wait(30)) or df,
    )
    monkeypatch.setattr(
        training, "fit_recipe", lambda *args: fit_started.set() or fit_recipe(*args)
    )
    assert list(fit_recipes({"balanced": BALANCED_RECIPE, "plain": PLAIN}, train)) == [
        "balanced",
        "plain",
    ]
    assert overlaps == [True]


def test_experiments_with_and_without_feature_selection_share_rebalanced_data(
    train, tmp_path, monkeypatch
):
    row_counts = []
    selection_recipe = replace(BALANCED_RECIPE, features=("shot_distance", "speed"))
    experiments = {
        "fixed": Experiment("a", BALANCED_RECIPE),
        "settled": Experiment("b", selection_recipe, FeatureSelection.INFORMATION),
    }
    monkeypatch.setattr(
        training, "rebalance", lambda df, *_: row_counts.append(df.count()) or df
    )
    monkeypatch.setattr(Study, "record", lambda _, models: models)
    recipes, models = Study(train, train, str(tmp_path)).conduct(experiments)
    assert recipes.keys() == models.keys() == experiments.keys() and row_counts == [
        train.count()
    ]
