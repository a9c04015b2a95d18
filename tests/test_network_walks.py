import numpy as np
import pytest

from rinkline.models import attribution
from rinkline.models.learners import Network
from rinkline.models.training import InputMode, Recipe, TrainedModel, fit_recipe


def test_batch_scored_network_attributions_match_model_scoring(train, monkeypatch):
    recipe = Recipe(
        Network(8, 10), ("shot_distance", "rebound", "speed"), InputMode.SCALED
    )
    model = fit_recipe(recipe, train)
    shots_df = train.orderBy("game_id", "event_idx").limit(20)

    def compute_contributions():
        attributions_pdf = attribution.compute_attributions(
            model, shots_df, train
        ).toPandas()
        return attributions_pdf.sort_values(
            ["game_id", "event_idx", "feature"]
        ).contribution.to_numpy()

    predict_input_columns = []
    predict = TrainedModel.predict
    monkeypatch.setattr(
        TrainedModel,
        "predict",
        lambda self, df: predict_input_columns.extend(df.columns) or predict(self, df),
    )
    batch_contributions = compute_contributions()
    assert (
        "changed" not in predict_input_columns
        and np.abs(batch_contributions).max() > 1e-3
    )
    monkeypatch.setattr(attribution, "_scored", predict)
    assert batch_contributions == pytest.approx(
        compute_contributions(), rel=0, abs=1e-12
    )
