import inspect

from rinkline.models import tuning
from rinkline.models.catalogue import Experiment, FeatureSelection
from rinkline.models.learners import Boosting
from rinkline.models.study import FORWARD_SELECTION_FOLDS, Study
from rinkline.models.training import Recipe, fit_recipe


def is_cached(df):
    return (
        "InMemoryRelation"
        in df.select("label")._jdf.queryExecution().optimizedPlan().toString()
    )


def test_trials_read_cached_columns_and_unpersist_them_afterwards(
    train, tmp_path, monkeypatch
):
    recipe = Recipe(Boosting(0.2, 2, trees=2), ("shot_distance",))
    fit_inputs = []
    expected = (
        tuning.CrossValidationFolds(train, FORWARD_SELECTION_FOLDS)
        .search([recipe], "auc")
        .means
    )
    monkeypatch.setattr(
        tuning,
        "fit_recipe",
        lambda *args: fit_inputs.append((args[1], is_cached(args[1])))
        or fit_recipe(*args),
    )
    result = Study(train, train, str(tmp_path)).settle(
        Experiment("boosting", recipe, FeatureSelection.FORWARD)
    )
    assert [(was_cached, is_cached(df)) for df, was_cached in fit_inputs] == [
        (True, False)
    ] * FORWARD_SELECTION_FOLDS
    assert [trial.score for trial in result.trials] == expected
