import numpy as np
import pyarrow as pa
import pytest

from rinkline.models import averaged_network, learners
from rinkline.models.learners import Network
from rinkline.models.training import InputMode, Recipe, fit_recipe
from rinkline.operators.features import IS_TEST
from tests.comparing import pairwise_auc


def test_large_input_uses_mini_batch_training_with_few_passes(
    matrix, train, monkeypatch
):
    passes = []
    sum_batches = averaged_network.sum_batches
    monkeypatch.setattr(learners, "FULL_BATCH_ROWS", 1_000)
    monkeypatch.setattr(averaged_network, "MIN_TASKS", 2)
    monkeypatch.setattr(
        averaged_network,
        "sum_batches",
        lambda *args: passes.append(1) or sum_batches(*args),
    )
    model = fit_recipe(
        Recipe(Network(max_iterations=12), inputs=InputMode.COMPONENTS), train
    )
    scored_pdf = model.predict(matrix.where(IS_TEST)).toPandas()
    assert 1 < len(passes) <= 12 and model.pipeline.stages[-1].getLayers()[1:] == [
        100,
        100,
        2,
    ]
    assert pairwise_auc(scored_pdf.score, scored_pdf.label) > 0.8
    assert scored_pdf.score.mean() == pytest.approx(
        train.selectExpr("avg(label)").first()[0], abs=0.04
    )


def test_small_input_is_repartitioned_for_full_batch_training(train, monkeypatch):
    checkpointed_dfs = []
    checkpoint = learners.checkpoint
    monkeypatch.setattr(learners, "NETWORK_TASK_ROWS", train.count() // 4)
    monkeypatch.setattr(
        learners,
        "checkpoint",
        lambda df: checkpointed_dfs.append(checkpoint(df)) or checkpointed_dfs[-1],
    )
    scored_pdf = (
        fit_recipe(Recipe(Network(8, 20), inputs=InputMode.SCALED), train)
        .predict(train)
        .toPandas()
    )
    assert [df.rdd.getNumPartitions() for df in checkpointed_dfs] == [
        4
    ] and pairwise_auc(scored_pdf.score, scored_pdf.label) > 0.85
