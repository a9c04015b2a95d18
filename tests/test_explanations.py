import numpy as np
import pytest
from rinkline.operators.contributions import (
    compute_feature_effects,
    rank_features,
    build_waterfalls,
)
from rinkline.plans import explanations
from rinkline.runtime import create_local_dataframe
from rinkline.sources.tables import read_table
from tests.comparing import assert_same_rows, values

KEY = ["game_id", "event_idx"]
SCHEMA = """model_name string, game_id bigint, event_idx int, feature string, value double, contribution double,
    base_value double"""
SHOTS = [
    {
        "angle": (10.0, 0.5),
        "distance": (5.0, 2.0),
        "period": (1.0, 0.0),
        "speed": (7.0, -0.5),
    },
    {
        "angle": (30.0, 1.5),
        "distance": (45.0, -4.0),
        "period": (2.0, 0.0),
        "speed": (7.0, 1.5),
    },
]


@pytest.fixture(scope="module")
def contributions(spark):
    rows = [
        ("first", game_id, 0, feature, *fields, -2.0)
        for game_id, shot in enumerate(SHOTS)
        for feature, fields in shot.items()
    ]
    return create_local_dataframe(
        spark, [*rows, ("second", 0, 0, "angle", 10.0, 0.25, 0.5)], SCHEMA
    ).repartition(3)


def test_waterfall_accumulates_from_base_value_and_groups_smallest_contributions(
    contributions,
):
    assert values(
        build_waterfalls(contributions.filter("game_id = 0"), bars=3).drop(*KEY)
    ) == [
        ("first", 1, "distance", 5.0, 1, 2.0, -2.0, 0.0),
        ("first", 2, "angle", 10.0, 1, 0.5, -2.5, -2.0),
        ("first", 3, None, None, 2, -0.5, -2.0, -2.5),
        ("second", 1, "angle", 10.0, 1, 0.25, 0.5, 0.75),
    ]
    assert build_waterfalls(contributions, bars=4).filter("feature is null").isEmpty()


def test_features_are_ranked_per_model_and_not_selected_if_importance_is_zero(
    contributions,
):
    assert_same_rows(
        values(rank_features(contributions, keep=4)),
        [
            ("first", "distance", 2, 3.0, -1.0, 0.6, 1, True),
            ("first", "angle", 2, 1.0, 1.0, 0.2, 2, True),
            ("first", "speed", 2, 1.0, None, 0.2, 3, True),
            ("first", "period", 2, 0.0, None, 0.0, 4, False),
            ("second", "angle", 1, 0.25, None, 1.0, 1, True),
        ],
    )


def test_effects_cover_full_range_and_handle_constant_features(contributions):
    effects_df = (
        compute_feature_effects(contributions, bins=4)
        .filter("feature in ('distance', 'speed')")
        .drop("model_name")
    )
    assert values(effects_df) == [
        ("distance", 0, 1, 5.0, 5.0, 2.0, 0.0),
        ("distance", 3, 1, 45.0, 45.0, -4.0, 0.0),
        ("speed", 0, 2, 7.0, 7.0, 0.5, 1.0),
    ]


def test_stored_contributions_are_read_instead_of_source_tables(
    spark, contributions, tmp_path
):
    contributions.write.parquet(path := str(tmp_path / "contributions"))
    actual_df = explanations.shot_waterfalls(
        spark, str(tmp_path / "no tables"), bars=1, game_id=1, contributions_path=path
    )
    assert values(actual_df) == [("first", 1, 0, 1, None, None, 4, -1.0, -2.0, -3.0)]
