"""Builders for small input tables. All teams, players and games are synthetic test data."""

import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rinkline.models.scaling import CATEGORICAL_FEATURES, BINARY_FEATURES
from rinkline.operators.features import ALL_FEATURES
from rinkline.sources.schemas import TABLE_SCHEMAS

HOME_TEAM = {"id": 1, "name": "Hôme Owls", "triCode": "HOM"}
AWAY_TEAM = {"id": 2, "name": "Away Foxes", "triCode": "AWA"}
GAME_ID = 2018020001


def at(minutes):
    return datetime(2021, 10, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def make_play(
    event_type,
    period_time="01:00",
    team=HOME_TEAM,
    period=1,
    x=60.0,
    y=10.0,
    names=("Ash", "Bo"),
    shootout=False,
    **result,
):
    return {
        "result": {
            "event": event_type.title(),
            "eventTypeId": event_type,
            "description": "A play",
            **result,
        },
        "about": {
            "period": period,
            "periodType": "SHOOTOUT" if shootout else "REGULAR",
            "periodTime": period_time,
            "periodTimeRemaining": "05:00",
            "ordinalNum": f"P{period}",
            "dateTime": "2018-10-05T00:10:00Z",
        },
        "coordinates": {"x": x, "y": y},
        "team": team,
        "players": [
            {"player": {"id": len(name), "fullName": name}, "playerType": "Any"}
            for name in names
        ],
    }


def make_penalty(period_time, team, minutes=2, period=1):
    return make_play("PENALTY", period_time, team, period, penaltyMinutes=minutes)


def make_feed_body(plays=(), game=GAME_ID, state="Final", start="2018-10-05T00:00:00Z"):
    year = game // 10**6 % 10**4
    teams = {"home": HOME_TEAM, "away": AWAY_TEAM}
    return {
        "gameData": {
            "game": {
                "pk": game,
                "season": f"{year}{year + 1}",
                "type": "R" if game // 10**4 % 100 == 2 else "P",
            },
            "datetime": {"dateTime": start},
            "status": {"statusCode": "7", "abstractGameState": state},
            "teams": teams,
            "players": {
                "ID3": {
                    "id": 3,
                    "fullName": "Ash",
                    "primaryPosition": {"type": "Forward"},
                },
                "ID2": {
                    "id": 2,
                    "fullName": "Bo",
                    "primaryPosition": {"type": "Goalie"},
                },
            },
        },
        "liveData": {
            "plays": {"allPlays": list(plays)},
            "linescore": {
                "periods": [
                    {"home": {"rinkSide": "right"}, "away": {"rinkSide": "left"}}
                ],
                "teams": {
                    side: {
                        "team": {"triCode": team["triCode"]},
                        "goals": team["id"],
                        "shotsOnGoal": 20 + team["id"],
                    }
                    for side, team in teams.items()
                },
            },
        },
    }


def feed(feed_id, plays=(), game=GAME_ID, minute=0, content=None):
    content = content or make_feed_body(plays, game)
    return {
        "feed_id": feed_id,
        "game_pk": game,
        "fetched_at": at(minute),
        "game_data": content.get("gameData") or {},
        "live_data": content.get("liveData"),
    }


def make_response(poll_id, body, game=GAME_ID, minute=None, status=200):
    minute = poll_id if minute is None else minute
    return {
        "poll_id": poll_id,
        "game_pk": game,
        "polled_at": at(minute),
        "http_status": status,
        "body": body,
    }


def make_poll(
    poll_id, plays=(), game=GAME_ID, minute=None, state="Live", **body_kwargs
):
    return make_response(
        poll_id,
        json.dumps(make_feed_body(plays, game, state, **body_kwargs)),
        game,
        minute,
    )


def make_tree_nodes(*trees):
    """Build registry nodes from trees given as {node: (feature, threshold, cover)} and {leaf: (value, cover)}."""
    fields_by_length = {3: ("feature", "threshold", "cover"), 2: ("leaf", "cover")}
    return [
        {
            "tree": tree_id,
            "node": node_id,
            **dict(zip(fields_by_length[len(values)], values, strict=True)),
        }
        for tree_id, tree in enumerate(trees)
        for node_id, values in tree.items()
    ]


def make_registry_entry(
    entry_id, name, version="1.0.0", intercept=-1.0, weights=None, nodes=None
):
    features = list(weights or {}) + sorted(
        {node["feature"] for node in nodes or [] if "feature" in node}
    )
    return {
        "entry_id": entry_id,
        "model_name": name,
        "model_version": version,
        "features": features or ["shot_distance"],
        "intercept": intercept,
        "weights": weights
        and [
            {"feature": feature, "weight": weight}
            for feature, weight in weights.items()
        ],
        "nodes": nodes,
    }


REGISTRY = [
    make_registry_entry(
        1,
        "boosted-extra",
        nodes=make_tree_nodes(
            {
                1: ("shot_distance", 30.0, 10),
                2: ("shot_type", 4.0, 4),
                3: (-1.0, 6),
                4: (1.5, 1),
                5: (0.25, 3),
            },
            {1: (0.125, 10)},
        ),
    ),
    make_registry_entry(
        2, "linear", weights={"shot_distance": -0.03, "shot_angle": 0.01}
    ),
    make_registry_entry(
        3, "linear", "2.0.0", intercept=0.5, weights={"shot_angle": -0.02}
    ),
    make_registry_entry(4, "it's \\odd", weights={"speed": 1e-05}),
    make_registry_entry(5, "broken", intercept=None),
]


def make_swap(swap_id, minute, name, version="1.0.0"):
    return {
        "swap_id": swap_id,
        "requested_at": at(minute),
        "model_name": name,
        "model_version": version,
    }


def prediction(prediction_id, score, label, model="model", **overrides):
    row = {
        "logged_at": at(0),
        "game_pk": GAME_ID,
        "shot_no": prediction_id,
        "team": "Owls",
        "period": 1,
        **overrides,
    }
    return {
        "prediction_id": prediction_id,
        "model_name": model,
        "preds_prob": score,
        "label": label,
        **row,
    }


def append_rows(data_dir, table_name, rows):
    """Append `rows` to an input table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def write_tables(data_dir, **rows):
    for table_name in TABLE_SCHEMAS:
        append_rows(data_dir, table_name, rows.get(table_name, []))
    return str(data_dir)


def make_random_matrix(rows, seed=0):
    """Build a model matrix where close shots and rebounds score more often, `empty_net` is constant and the rest is noise."""
    rng = np.random.default_rng(seed)
    matrix = pd.DataFrame(
        {name: rng.normal(0, 10, rows).round(1) for name in ALL_FEATURES}
    )
    for name in (*CATEGORICAL_FEATURES, *BINARY_FEATURES):
        matrix[name] = rng.integers(
            0, 4 if name in CATEGORICAL_FEATURES else 2, rows
        ).astype(float)
    matrix["game_seconds"] = rng.integers(0, 3600, rows).astype(float)
    matrix["shot_distance"] = rng.uniform(0, 90, rows).round(2)
    matrix["empty_net"] = 0.0
    goal_probability = 1 / (
        1 + np.exp(0.09 * matrix.shot_distance - 2 * matrix.rebound + 0.7)
    )
    non_feature_columns = {
        "game_id": 1 + np.arange(rows) // 50,
        "event_idx": (np.arange(rows) % 50).astype("int32"),
        "split": np.where(np.arange(rows) < 0.75 * rows, "train", "test_regular"),
        "label": (rng.random(rows) < goal_probability).astype("int32"),
    }
    return pd.concat([pd.DataFrame(non_feature_columns), matrix], axis=1)
