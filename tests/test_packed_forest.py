import inspect

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from rinkline.models import learners
from rinkline.models.attribution import compute_attributions
from rinkline.models.learners import Forest
from rinkline.models.store import ModelStore
from rinkline.models.training import Recipe, fit_recipe
from rinkline.plans.training import train_forest_on_top_features
from tests.comparing import pairwise_auc

KEY = ["game_id", "event_idx"]
FEATURES = ("shot_distance", "rebound", "speed", "period")


def test_large_forest_trains_in_groups_and_round_trips_through_store(
    spark, train, tmp_path, monkeypatch
):
    group_sizes = []
    original_fit = RandomForestRegressor._fit
    monkeypatch.setattr(learners, "GROUP_LEAVES", 2 * (train.count() // 50))
    monkeypatch.setattr(
        RandomForestRegressor,
        "_fit",
        lambda self, df: group_sizes.append(self.getNumTrees())
        or original_fit(self, df),
    )
    model = fit_recipe(Recipe(Forest(trees=5), FEATURES), train)
    store = ModelStore(spark, str(tmp_path))
    assert sorted(group_sizes) == [1, 2, 2]
    assert len({tree.value.tobytes() for tree in model.pipeline.stages[-1].trees}) == 5

    store.publish({"forest": model}, train.count())
    before, after = (
        forest.predict(train).toPandas().sort_values(KEY)
        for forest in (model, store.load("forest"))
    )
    assert (
        after.score.tolist() == before.score.tolist()
        and pairwise_auc(after.score, after.label) > 0.8
    )
    assert after.score.mean() == pytest.approx(after.label.mean(), abs=0.02)


def test_packed_forest_attributions_sum_to_model_output(train, monkeypatch):
    monkeypatch.setattr(learners, "GROUP_LEAVES", 1)
    model = fit_recipe(Recipe(Forest(trees=2), FEATURES), train)
    shots = (
        compute_attributions(model, train.orderBy(*KEY).limit(5), train)
        .toPandas()
        .groupby(KEY)
    )
    totals = shots.contribution.sum() + shots.base_value.first()
    assert len(totals) == 5 and totals.tolist() == pytest.approx(
        shots.output.first().tolist()
    )


@pytest.mark.parametrize(("task_share", "tasks"), [(1, 3), (0.21, 5)])
def test_tree_groups_train_on_all_rows_in_size_bounded_partitions(
    train, monkeypatch, task_share, tasks
):
    fit_inputs = []
    original_fit = RandomForestRegressor._fit
    row_count = train.count()
    monkeypatch.setattr(learners, "GROUP_LEAVES", 1)
    monkeypatch.setattr(learners, "GROUP_TASK_ROWS", task_share * row_count)
    monkeypatch.setattr(
        RandomForestRegressor,
        "_fit",
        lambda self, df: fit_inputs.append(df) or original_fit(self, df),
    )
    fit_recipe(Recipe(Forest(trees=2), FEATURES), train.repartition(12))
    assert [(df.rdd.getNumPartitions(), df.count()) for df in fit_inputs] == [
        (tasks, row_count)
    ] * 2


def test_concurrency_is_reduced_when_trees_exceed_group_leaf_limit(train, monkeypatch):
    concurrency_limits = []
    concurrently = learners.concurrently
    monkeypatch.setattr(learners, "GROUP_LEAVES", train.count() // 50 // 2 + 1)
    monkeypatch.setattr(
        learners,
        "concurrently",
        lambda *args: concurrency_limits.append(args[-1]) or concurrently(*args),
    )
    fit_recipe(Recipe(Forest(trees=2), FEATURES), train)
    assert concurrency_limits == [2]


def test_forest_on_top_features_does_not_sample_by_default():
    assert (
        inspect.signature(train_forest_on_top_features).parameters["max_rows"].default
        is None
    )


def test_tree_groups_train_on_all_rows_sorted_within_partitions(spark, monkeypatch):
    columns = [
        "id as game_id",
        "0 as event_idx",
        "double(id % 2) as a",
        "int(id % 2) as label",
    ]
    train_df = spark.range(0, 1000, 1, 2).selectExpr(*columns)
    fit_inputs = []
    original_fit = RandomForestRegressor._fit
    monkeypatch.setattr(learners, "GROUP_LEAVES", 1)
    monkeypatch.setattr(
        RandomForestRegressor,
        "_fit",
        lambda self, df: fit_inputs.append(df) or original_fit(self, df),
    )
    Forest(trees=2).fit(train_df, ["a"])
    input_pdf = fit_inputs[0].select("game_id", "a").toPandas()
    assert sorted(input_pdf.game_id) == list(range(1000))
    assert input_pdf.a.tolist() == ([0] * 250 + [1] * 250) * 2
