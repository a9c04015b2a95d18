"""Generate random input tables with far more data quality issues than real data.

All data is synthetic, including the deliberately corrupted responses and payloads.
"""

import json
import random

from tests.builders import (
    AWAY_TEAM,
    HOME_TEAM,
    REGISTRY,
    at,
    make_feed_body,
    feed,
    make_play,
    prediction,
    make_response,
    make_swap,
)

GAME_IDS = [
    league * 10**10 + year * 10**6 + game_number
    for league in (0, 3)
    for year in (2015, 2019, 2020)
    for game_number in (20001, 20002, 21271, 30111)
]
NAMES = [
    "Ash",
    "Bo",
    ' Zoë "Zed", Jr. ',
    "None",
    "",
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "#7",
    "\\",
]
UNKNOWN_TEAM = {"id": 9, "name": "Home Owls", "triCode": "XXX"}


def make_messy_tables(seed):
    rng = random.Random(seed)
    tables = {
        "game_feeds": _add_duplicates(rng, _random_feeds(rng)),
        "feed_polls": _add_duplicates(rng, _random_polls(rng)),
        "schedule_pages": [
            _random_schedule_page(rng, schedule_id) for schedule_id in range(1, 12)
        ],
        "prediction_log": _add_duplicates(rng, _random_predictions(rng)),
        "predict_requests": _add_duplicates(
            rng, [_random_request(rng, request_id) for request_id in range(1, 150)]
        ),
        "player_profiles": _add_duplicates(
            rng,
            [
                _random_profile(rng, player_id, day)
                for player_id in (2, 3, 4)
                for day in range(3)
            ],
        ),
        "play_types": [
            {"type_id": "SHOT", "type_name": "Shot"},
            {"type_id": "GOAL", "type_name": None},
        ],
        "model_registry": REGISTRY,
        "swap_requests": [_random_swap(rng, swap_id) for swap_id in range(1, 60)],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _add_duplicates(rng, rows):
    return rows + rng.sample(rows, len(rows) // 5)


def _add_missing_values(rng, value, probability):
    """Return a copy of `value` with keys randomly dropped and lists randomly emptied at every nesting level."""
    if isinstance(value, dict):
        return {
            key: _add_missing_values(rng, item, probability)
            for key, item in value.items()
            if rng.random() >= probability
        }
    if isinstance(value, list):
        return (
            []
            if rng.random() < probability
            else [_add_missing_values(rng, item, probability) for item in value]
        )
    return value


def _random_plays(rng):
    plays = []
    for period in range(1, rng.randint(2, 8)):
        for seconds in sorted(
            rng.choices(
                [*range(0, 300, 30), *range(900, 1201, 30)], k=rng.randint(0, 16)
            )
        ):
            seconds = rng.randrange(1200) if rng.random() < 0.05 else seconds
            plays.append(
                make_play(
                    rng.choice(
                        ["SHOT"] * 5 + ["PENALTY"] * 2 + ["GOAL", "HIT", "FIGHT"]
                    ),
                    rng.choice(["{:02}:{:02}", " {:02}:{:02} "]).format(
                        *divmod(seconds, 60)
                    ),
                    rng.choice([HOME_TEAM, AWAY_TEAM] * 6 + [UNKNOWN_TEAM]),
                    period,
                    x=float(
                        rng.choice(
                            [
                                89,
                                -89,
                                0,
                                88,
                                79,
                                -111,
                                rng.randint(-99, 99),
                                rng.randint(-99, 99),
                            ]
                        )
                    ),
                    y=float(
                        rng.choice(
                            [
                                0,
                                0,
                                45,
                                -45,
                                46,
                                rng.randint(-42, 42),
                                rng.randint(-42, 42),
                            ]
                        )
                    ),
                    names=rng.sample(NAMES, rng.randint(1, 3)),
                    shootout=rng.random() < 0.08,
                    secondaryType=rng.choice(
                        ["Wrist Shot", "Backhand", "Poke", "Lob", "", "None"]
                    ),
                    emptyNet=rng.random() < 0.2,
                    penaltyMinutes=rng.choice([2, 2, 2, 0, 5, 10]),
                    strength={"name": "Power Play"},
                )
            )
    return plays


def _random_feed_body(rng, game_id, plays):
    state = rng.choice(["Final", "Live", "Live", "Live", "Preview", "final"])
    start_time = f"2021-03-14T{rng.randrange(24):02}:{rng.choice([0, 5, 30]):02}:00Z"
    return _add_missing_values(
        rng, make_feed_body(plays, game_id, state, start_time), 0.03
    )


def _random_feeds(rng):
    game_ids = GAME_IDS + rng.choices(GAME_IDS, k=15) + [GAME_IDS[0]] * 15
    return [
        feed(
            feed_id,
            game=game_id,
            minute=360 * rng.randrange(6),
            content=_random_feed_body(rng, game_id, _random_plays(rng)),
        )
        for feed_id, game_id in enumerate(game_ids, 1)
    ]


def _random_polls(rng):
    polls = []
    for game_id in [*GAME_IDS[-5:], 2021020001, 2021020002, 2021030111, 2021020004]:
        plays = _random_plays(rng)
        for _ in range(rng.randint(1, 12)):
            stage = rng.randrange(8)
            text = json.dumps(
                _random_feed_body(rng, game_id, plays[: len(plays) * stage // 7])
            )
            invalid_bodies = [
                text[:-1],
                text[: len(text) // 2],
                text + "}",
                f"[{text}]",
                " \n",
                None,
                "{}",
                '{"gameData":[]}',
            ]
            text = (
                rng.choice([*invalid_bodies, '{"gameData":{}}'])
                if rng.random() < 0.3
                else text
            )
            polls.append(
                (text, game_id, 360 * stage, rng.choice([200] * 8 + [503, None]))
            )
    return [
        make_response(poll_id, *fields)
        for poll_id, fields in enumerate(rng.sample(polls, len(polls)), 1)
    ]


def _random_schedule_page(rng, schedule_id):
    def random_game():
        teams = {
            side: {"team": {"id": 1, "name": rng.choice(NAMES)}}
            for side in ("home", "away")
        }
        return {
            "gamePk": rng.choice([*GAME_IDS[-7:], 2021020001, 2022020001]),
            "gameDate": "",
            "teams": teams,
        }

    dates = [
        {
            "date": f"2021-10-0{rng.randint(1, 3)}",
            "games": [random_game() for _ in range(4)],
        }
        for _ in range(3)
    ]
    return {
        "schedule_id": schedule_id,
        "fetched_at": at(rng.randrange(3)),
        **_add_missing_values(rng, {"dates": dates}, 0.08),
    }


def _random_predictions(rng):
    score_generators = {
        "tied": lambda: rng.randrange(11) / 10,
        "smooth": rng.random,
        "flat": lambda: 0.5,
    }
    rows = [prediction(1, 0.7, 1, "single"), prediction(2, None, 1, "unscored")]
    for prediction_id in range(3, 700):
        model_name = rng.choice(list(score_generators))
        fields = {
            "logged_at": at(rng.randrange(3)),
            "game_pk": rng.choice([*GAME_IDS, 1]),
            "shot_no": rng.randrange(8),
            "team": rng.choice(["Owls", "Foxes", None]),
            "period": rng.choice([1, 2, None]),
        }
        score = score_generators[model_name]() if rng.random() < 0.95 else None
        rows.append(
            prediction(
                prediction_id,
                score,
                rng.choice([0, 0, 0, 1, None]),
                model_name,
                **fields,
            )
        )
    return rows


def _random_request(rng, request_id):
    row_ids = rng.sample(range(30), rng.randrange(4))
    values = [29, 30.0, 3, -0.5, 1e2, 12345678901234567890] * 8 + [
        None,
        "12",
        True,
        [1],
    ]
    columns = {
        feature: {
            str(row_id): rng.choice(values)
            for row_id in rng.sample(row_ids, len(row_ids))
        }
        for feature in rng.sample(
            ["shot_distance", "shot_angle", "shot_type", "speed", "other"], 5
        )
    }
    if rng.random() < 0.2:
        columns[rng.choice(list(columns))] = rng.choice(
            [None, [], "text", 7, '{"1": 2}']
        )
    text = json.dumps(_add_missing_values(rng, columns, 0.04))
    payload = (
        rng.choice([None, "", text[:-1], text + " x", f"[{text}]"])
        if rng.random() < 0.15
        else text
    )
    return {
        "request_id": request_id,
        "received_at": at(360 * rng.randint(-10, 130)),
        "payload": payload,
    }


def _random_profile(rng, player_id, day):
    fields = {
        "full_name": rng.choice(NAMES),
        "position_type": "Forward",
        "shoots_catches": "L",
        "birth_date": "1990",
    }
    return {
        "player_id": player_id,
        "fetched_at": at(day),
        **_add_missing_values(rng, fields, 0.3),
    }


def _random_swap(rng, swap_id):
    model_name = rng.choice(
        [model["model_name"] for model in REGISTRY] + ["Linear", "linear ", None]
    )
    minute = 360 * rng.choice([*range(12), *range(60, 70), 110])
    return make_swap(
        swap_id, minute, model_name, rng.choice(["1.0.0"] * 4 + ["2.0.0", None])
    )
