"""Tests against hand-computed results for a game with four shots and a log of five predictions."""

import math

import pytest

from rinkline.cli import discover_jobs
from tests.builders import (
    AWAY_TEAM,
    HOME_TEAM,
    at,
    feed,
    make_penalty,
    make_play,
    prediction,
    make_tree_nodes,
)
from tests.comparing import assert_same_rows

OWLS = HOME_TEAM["name"]
FOXES = AWAY_TEAM["name"]
SEASON = "2018-2019"
# Distances 10, 28.28, 50 and 5; angles 0, 45, 53.13 and -53.13.
PLAYS = [
    make_play("FACEOFF", "00:00", x=0.0, y=None, names=()),
    make_play("SHOT", "01:00", x=79.0, y=0.0, secondaryType="Wrist Shot"),
    make_play("GOAL", "02:00", x=69.0, y=20.0, emptyNet=True),
    make_play("SHOT", "03:00", AWAY_TEAM, x=-59.0, y=-40.0, secondaryType="Wrist Shot"),
    make_play(
        "GOAL",
        "04:10",
        AWAY_TEAM,
        x=-86.0,
        y=4.0,
        secondaryType="Backhand",
        strength={"name": "Power Play"},
    ),
    make_penalty("18:30", HOME_TEAM),
    make_penalty(" 19:00 ", AWAY_TEAM),
    make_penalty("19:30", None),
]
# Predicts a goal probability of 0.8 for shots from under 20 feet and 0.1 otherwise.
MODEL = make_tree_nodes(
    {1: ("shot_distance", 20.0, 4), 2: (math.log(4), 2), 3: (-math.log(9), 2)}
)
PREDICTIONS = [
    prediction(*row)
    for row in [(1, 0.0, 0), (2, 0.3, 1), (3, 0.3, 0), (4, 0.6, 0), (5, 1.0, 1)]
]
PROFILE = {"player_id": 3, "position_type": "Forward", "birth_date": "1990-01-02"}


def test_goal_share_by_type_is_null_below_30_attempts(spark, tables):
    def make_attempts(count, shot_type):
        return [
            make_play(event_type, x=78.0, y=0.0, secondaryType=shot_type)
            for event_type in ["GOAL"] * 3 + ["SHOT"] * (count - 3)
        ]

    data_dir = tables(
        game_feeds=[
            feed(1, make_attempts(29, "Backhand") + make_attempts(30, "Tip-In"))
        ]
    )
    shares_df = discover_jobs()["goal_share_by_distance_and_type"](
        spark, data_dir
    ).filter("attempts > 0")
    assert_same_rows(
        shares_df.collect(),
        [(2018, 1, "Backhand", 29, 3, None), (2018, 1, "Tip-In", 30, 3, 0.1)],
    )
