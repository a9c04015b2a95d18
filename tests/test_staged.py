import pytest
from pyspark.ml.classification import GBTClassificationModel

from rinkline.models.learners import Boosting
from rinkline.models.training import Recipe, fit_recipe
from rinkline.models.tuning import CrossValidationFolds, without_calibration
from tests.comparing import pairwise_auc


def test_staged_evaluation_scores_each_tree_once_and_matches_separate_fits(
    train, monkeypatch
):
    candidates = [
        Recipe(Boosting(0.3, 3, trees=trees), ("shot_distance", "rebound", "speed"))
        for trees in (4, 1, 2)
    ]
    folds = CrossValidationFolds(train, 2)
    tree_counts = []
    original_transform = GBTClassificationModel._transform

    def transform_spy(booster, df):
        tree_counts.append(booster.getNumTrees)
        return original_transform(booster, df)

    with monkeypatch.context() as patch:
        patch.setattr(GBTClassificationModel, "_transform", transform_spy)
        search = folds.search(candidates, "auc")
    assert sum(tree_counts) == 4 * folds.count
    for recipe, aucs in zip(candidates, search.results, strict=True):
        model = fit_recipe(
            without_calibration(recipe, recipe.learner.trees), folds.parts[0]
        )
        predictions = model.predict(folds.held_out(0)).toPandas()
        assert aucs[0] == pytest.approx(
            pairwise_auc(predictions.score, predictions.label), rel=0, abs=1e-12
        )
