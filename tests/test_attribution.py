import math
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from rinkline.models.attribution import compute_attributions
from rinkline.models.learners import Boosting, Forest, Logistic, Network
from rinkline.models.scaling import build_sql_transformer
from rinkline.models.training import InputMode, Recipe, TrainedModel, fit_recipes
from rinkline.operators.features import IS_TEST
from rinkline.runtime import checkpoint
from tests.builders import feed

KEY = ["game_id", "event_idx"]
FEATURE_SUBSET = ("shot_distance", "rebound", "period", "speed")
RECIPES = {
    "logistic": Recipe(Logistic(), FEATURE_SUBSET),
    "scaled_logistic": Recipe(Logistic(), FEATURE_SUBSET, InputMode.SCALED),
    "forest": Recipe(Forest(min_leaf_rows=20, trees=10), FEATURE_SUBSET),
    "boosted": Recipe(Boosting(0.5, 3, trees=3), FEATURE_SUBSET),
    "network": Recipe(Network(6, 25), FEATURE_SUBSET, InputMode.SCALED),
}


def root_mean_square(values):
    return math.sqrt(np.mean(np.square(values)))


def brute_force_shapley_values(model, shots_pdf, background_df, use_log_odds):
    """Return Shapley values per shot and feature, and coalition values, using all coalitions and background rows."""
    masks = np.array(list(product([False, True], repeat=len(FEATURE_SUBSET))))
    shot_features = shots_pdf[list(FEATURE_SUBSET)].to_numpy()
    background_features = background_df.select(*FEATURE_SUBSET).toPandas().to_numpy()
    masked_pdf = pd.DataFrame(
        np.where(
            masks[:, None], shot_features[:, None, None], background_features
        ).reshape(-1, len(FEATURE_SUBSET)),
        columns=FEATURE_SUBSET,
    )
    scored_df = model.predict(
        background_df.sparkSession.createDataFrame(masked_pdf.reset_index())
    ).select("index", "score")
    scores = scored_df.toArrow().sort_by("index")["score"].to_numpy()
    outputs = np.log(scores / (1 - scores)) if use_log_odds else scores
    coalition_values = outputs.reshape(len(shot_features), len(masks), -1).mean(axis=2)
    coalition_sizes = masks.sum(axis=1, keepdims=True)
    inverse_weights = np.vectorize(math.comb)(
        len(FEATURE_SUBSET) - 1, coalition_sizes - masks
    ) * len(FEATURE_SUBSET)
    return (
        coalition_values @ (np.where(masks, 1, -1) / inverse_weights),
        coalition_values,
    )


@pytest.fixture(scope="module")
def models(train):
    return fit_recipes(RECIPES, train)


@pytest.fixture(scope="module")
def shots(matrix):
    return checkpoint(matrix.where(f"{IS_TEST} and event_idx < 2"))


@pytest.mark.parametrize("name", RECIPES)
def test_contributions_match_exact_shapley_values_and_are_additive(
    models, shots, train, name
):
    background_df = train.where("game_id <= 4")
    is_linear = "logistic" in name
    shots_pdf = shots.orderBy(*KEY).toPandas()
    expected, coalition_values = brute_force_shapley_values(
        models[name], shots_pdf, background_df, is_linear
    )
    actual_pdf = (
        compute_attributions(models[name], shots, background_df, walks=48)
        .toPandas()
        .pivot(index=KEY, columns="feature")
    )
    contributions, errors = (
        actual_pdf[column][list(FEATURE_SUBSET)].to_numpy()
        for column in ("contribution", "error")
    )
    assert (
        actual_pdf.value[list(FEATURE_SUBSET)].to_numpy()
        == shots_pdf[list(FEATURE_SUBSET)].to_numpy()
    ).all()
    assert actual_pdf.base_value.speed.tolist() == pytest.approx(coalition_values[:, 0])
    assert actual_pdf.output.speed.tolist() == pytest.approx(coalition_values[:, -1])
    assert contributions.sum(axis=1) == pytest.approx(
        coalition_values[:, -1] - coalition_values[:, 0], abs=1e-9
    )
    assert root_mean_square(contributions - expected) < (
        1e-9 if is_linear else 0.15
    ) * root_mean_square(expected)
    assert (
        not errors.any()
        if is_linear
        else 0.5
        < root_mean_square(errors) / root_mean_square(contributions - expected)
        < 3
    )


def test_contributions_are_zero_for_unused_features_and_shots_equal_to_background(
    shots, train
):
    model = TrainedModel(
        PipelineModel([build_sql_transformer(score="rebound / 4 + 0.125D")]),
        FEATURE_SUBSET,
    )
    actual_pdf = compute_attributions(model, shots, train).toPandas()
    rebound_pdf = actual_pdf[actual_pdf.feature == "rebound"]
    assert not actual_pdf.contribution.drop(rebound_pdf.index).any()
    assert rebound_pdf.contribution.tolist() == pytest.approx(
        (rebound_pdf.output - rebound_pdf.base_value).tolist()
    )
    single_shot_df = checkpoint(shots.limit(1))
    assert [
        row.contribution
        for row in compute_attributions(model, single_shot_df, single_shot_df).collect()
    ] == [0.0] * len(FEATURE_SUBSET)
    with pytest.raises(ValueError, match="no background"):
        compute_attributions(model, single_shot_df, single_shot_df.where("false"))
