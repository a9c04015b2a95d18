"""The training jobs with their default settings, on over 20,000 training and 5,000 test shots."""

import inspect

import numpy as np
import pandas as pd
import pytest

from rinkline.functions.sql import with_columns
from rinkline.models.attribution import compute_attributions
from rinkline.operators.features import ALL_FEATURES, BASE_FEATURES, build_feature_table
from rinkline.plans import training
from rinkline.plans.inputs import load_archived_games
from rinkline.sources.feature_tables import write_feature_table
from rinkline.sources.tables import read_table
from tests.comparing import pairwise_auc

KEY = ["game_id", "event_idx"]
FOREST = {
    "numTrees": 100,
    "maxDepth": 30,
    "minInstancesPerNode": 50,
    "minWeightFractionPerNode": 0,
}

# For each job: its model's name, by how much its AUC beats ranking by distance, its features and its saved settings.
STANDARD_MODEL_SPECS = {
    training.train_boosted_trees: (
        *("boosted", -0.01, BASE_FEATURES),
        {"stepSize": 0.05, "maxDepth": 10, "subsamplingRate": 0.5, "maxIter": 100},
    ),
    training.train_balanced_boosting: (
        "balanced_boosted",
        0.02,
        ALL_FEATURES,
        {"stepSize": 0.2},
    ),
    training.train_neural_network: (
        "network",
        0.02,
        ALL_FEATURES,
        {"layers": [19, 100, 100, 2]},
    ),
    training.train_network_on_components: (
        "network_on_components",
        -0.01,
        ALL_FEATURES,
        {"k": 19},
    ),
    training.train_random_forest: ("forest", 0.02, ALL_FEATURES, FOREST),
    training.train_forest_on_top_features: (
        "forest_on_top_features",
        0.02,
        None,
        FOREST,
    ),
    training.train_early_stopped_boosting: (
        "early_stopped",
        0.02,
        ALL_FEATURES,
        {"stepSize": 0.6},
    ),
    training.train_boosted_distance_angle: (
        "boosted_distance_angle",
        -0.01,
        ("shot_distance", "shot_angle"),
        {},
    ),
}


@pytest.fixture(scope="module")
def runs(spark, large_dir, features_path, tmp_path_factory, side_by_side):
    folder = tmp_path_factory.mktemp("standard")

    def run(job):
        path = folder / job.__name__
        return (
            job(spark, large_dir, str(path), features_path=features_path).toPandas(),
            path,
        )

    return side_by_side(run, [training.compare_models_on_test, *STANDARD_MODEL_SPECS])


def test_the_comparison_agrees_with_its_written_predictions(spark, runs):
    metrics, path = runs[training.compare_models_on_test].result()
    written = (
        spark.read.parquet(f"{path}/runs/*/predictions")
        .toPandas()
        .groupby(["model_name", "split"])
    )
    assert len(metrics) == 12
    for row in metrics.itertuples():
        shots = written.get_group((row.model_name, row.split))
        said, scored = shots.score > 0.5, shots.label == 1
        f1 = 2 * (said & scored).sum() / (said.sum() + scored.sum())
        expected = (
            len(shots),
            scored.sum(),
            pairwise_auc(shots.score, shots.label),
            (said == scored).mean(),
            f1,
        )
        assert row[3:] == pytest.approx(expected)
    aucs = metrics.query("split == 'test_regular'").set_index("model_name").auc
    assert (
        0.45
        < aucs.uniform
        < 0.55
        < aucs.distance
        < min(aucs.boosted, aucs.balanced_boosted)
    )


def test_flipping_the_test_labels_changes_no_probability(
    spark, messy_dir, tmp_path, side_by_side
):
    features = write_feature_table(
        build_feature_table(load_archived_games(spark, messy_dir)), f"{tmp_path}/true"
    )
    flipped = "if((season <=> '2020-2021') = (event_type = 'GOAL'), 'SHOT', 'GOAL')"
    write_feature_table(
        with_columns(features, event_type=flipped), f"{tmp_path}/flipped"
    )

    def run(case):
        job, labels = case
        few_trees = {"trees": 2} if "trees" in inspect.signature(job).parameters else {}
        return (
            job(spark, messy_dir, features_path=f"{tmp_path}/{labels}", **few_trees)
            .orderBy(*KEY)
            .toPandas()
        )

    results = side_by_side(
        run,
        [
            (job, labels)
            for job in STANDARD_MODEL_SPECS
            for labels in ("true", "flipped")
        ],
    )
    for job in STANDARD_MODEL_SPECS:
        true = results[job, "true"].result()
        other = results[job, "flipped"].result()
        assert len(true) and (true.label != other.label).all()
        assert other.probability.tolist() == pytest.approx(
            true.probability.tolist(), abs=1e-6
        )
