from functools import partial

import numpy as np
import pytest

from rinkline.models import tuning
from rinkline.models.linear import linear_log_odds
from rinkline.models.tallies import build_score_counts
from rinkline.models.tuning import CrossValidationFolds
from tests.comparing import pairwise_auc


def test_tied_scores_are_aggregated_before_shuffle():
    records = list(
        build_score_counts(
            0,
            0,
            np.full(100_000, 0.25),
            np.arange(100_000) % 2,
            np.array([0.1, 0.25, 0.25]),
        )
    )
    assert [len(record[-1]) for record in records] == [12, 12]


@pytest.mark.parametrize("slice_rows", [200, tuning.SLICE_ROWS])
def test_range_partitioned_metrics_match_pairwise_reference(
    train, monkeypatch, slice_rows
):
    monkeypatch.setattr(tuning, "SLICE_ROWS", slice_rows)
    features = [["shot_distance", "speed"], ["rebound"], ["period"]]
    weights = [np.array([-0.1, 0.01, 2.0]), np.array([1.0, -0.5]), np.zeros(2)]
    models = {
        (trial, fold): partial(linear_log_odds, weights[trial])
        for trial in range(3)
        for fold in range(2)
    }
    folds = CrossValidationFolds(train, 2)
    results = folds.assess(features, models)
    pdf = folds.rows.toPandas()
    assert results.keys() == models.keys()
    for (trial, fold), model in models.items():
        held_out = pdf[pdf.fold == fold]
        probabilities = np.exp(
            -np.logaddexp(0, -model(held_out[features[trial]].to_numpy()))
        )
        expected = (
            pairwise_auc(probabilities, held_out.label),
            ((probabilities > 0.5) == held_out.label).mean(),
        )
        assert results[trial, fold] == pytest.approx(expected, abs=1e-12)
