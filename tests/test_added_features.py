from dataclasses import replace

import numpy as np
import pytest

from rinkline.models import tuning
from rinkline.models.learners import Boosting
from rinkline.models.training import Recipe, fit_recipe
from rinkline.models.tuning import CrossValidationFolds
from rinkline.operators.features import ALL_FEATURES


@pytest.mark.parametrize(
    "chosen", [("shot_distance",), ("shot_distance", "rebound", "speed")]
)
def test_unused_features_share_a_fit_and_match_independent_scores(
    train, monkeypatch, chosen
):
    recipe = Recipe(Boosting(0.2, 2, trees=2))
    folds = CrossValidationFolds(train, 2)
    fitted_recipes = []
    subsets = [(*chosen, name) for name in ALL_FEATURES if name not in chosen]
    expected = folds.search(
        [replace(recipe, features=subset) for subset in subsets], "auc"
    )
    monkeypatch.setattr(
        tuning,
        "fit_recipe",
        lambda *args: fitted_recipes.append(args[0]) or fit_recipe(*args),
    )
    actual = folds.search_additions(recipe, subsets)
    assert actual.candidates == expected.candidates
    assert np.array(actual.results) == pytest.approx(
        np.array(expected.results), rel=0, abs=1e-12
    )
    assert len(fitted_recipes) < len(subsets) * folds.count * 0.75
