import pytest

from rinkline.models import linear
from rinkline.models.learners import LinearBoosting
from rinkline.models.training import Recipe, fit_recipe
from rinkline.models.tuning import CrossValidationFolds
from tests.comparing import pairwise_auc


def test_linear_boosters_share_passes_over_downsampled_folds(train, monkeypatch):
    candidates = [
        Recipe(LinearBoosting(learning_rate, 2), ("shot_distance", "rebound", "speed"))
        for learning_rate in (1.0, 0.5, 0.1)
    ]
    folds = CrossValidationFolds(train, 2, trial_rows=500)
    passes = []
    measure = linear.measure
    monkeypatch.setattr(
        linear, "measure", lambda *args: passes.append(1) or measure(*args)
    )
    search = folds.search(candidates, "auc")
    assert len(passes) == 3 * folds.count
    for candidate_idx, fold in [(0, 1), (1, 0), (2, 1)]:
        scored_pdf = (
            fit_recipe(candidates[candidate_idx], folds.parts[fold])
            .predict(folds.held_out(fold))
            .toPandas()
        )
        assert search.results[candidate_idx][fold] == pytest.approx(
            pairwise_auc(scored_pdf.score, scored_pdf.label), rel=0, abs=1e-9
        )
