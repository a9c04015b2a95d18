"""Shot feature engineering and encoding into the numeric model matrix used by all models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rinkline.functions.clock import clock_seconds, game_seconds
from rinkline.functions.games import season_name
from rinkline.functions.geometry import GOAL_LINE_X, angle_to_goal, distance
from rinkline.functions.rounding import round_value, round_ratio
from rinkline.functions.sql import with_columns, literal_list, lookup
from rinkline.operators.plays import FEED_KEY, PLAY_KEY
from rinkline.operators.shots import (
    get_most_common_shot_type,
    extract_shots,
    impute_missing_values,
    impute_missing_values_per_feed,
    imputation_expressions,
)
from rinkline.runtime import checkpoint

FEATURE_COLUMNS = {
    "game_id": "bigint",
    "event_idx": "int",
    "date_time": "string",
    "season": "string",
    "game_type": "string",
    "game_seconds": "int",
    "period": "int",
    "period_time": "string",
    "period_seconds": "int",
    "event_type": "string",
    "coord_x": "double",
    "coord_y": "double",
    "prev_period_time": "string",
    "prev_event_type": "string",
    "prev_coord_x": "double",
    "prev_coord_y": "double",
    "team": "string",
    "team_code": "string",
    "goal_side": "string",
    "shooter": "string",
    "goalie": "string",
    "shot_distance": "double",
    "shot_angle": "double",
    "distance_from_prev_event": "double",
    "time_from_prev_event": "int",
    "rebound": "boolean",
    "change_in_angle": "double",
    "speed": "double",
    "shot_type": "string",
    "empty_net": "boolean",
    "strength": "string",
    "is_home": "int",
    "is_forward": "int",
    "is_shorthanded": "int",
}

# Model input features, in the order used by models and feature vectors.
BASE_FEATURES = (
    "game_seconds",
    "period",
    "coord_x",
    "coord_y",
    "shot_distance",
    "shot_angle",
    "shot_type",
    "prev_event_type",
    "prev_coord_x",
    "prev_coord_y",
    "time_from_prev_event",
    "distance_from_prev_event",
    "rebound",
    "change_in_angle",
    "speed",
    "empty_net",
)
ALL_FEATURES = (*BASE_FEATURES, "is_home", "is_forward", "is_shorthanded")

# Order defines the category codes that registered models expect: shot types are 1-based, play types 0-based.
SHOT_TYPES = (
    "Backhand",
    "Deflected",
    "Slap Shot",
    "Snap Shot",
    "Tip-In",
    "Wrap-around",
    "Wrist Shot",
    "Batted",
    "Poke",
)
PLAY_TYPES = (
    "SHOT",
    "GOAL",
    "BLOCKED_SHOT",
    "CHALLENGE",
    "FACEOFF",
    "GIVEAWAY",
    "HIT",
    "MISSED_SHOT",
    "PENALTY",
    "PERIOD_END",
    "PERIOD_READY",
    "PERIOD_START",
    "STOP",
    "TAKEAWAY",
    "PERIOD_OFFICIAL",
    "SHOOTOUT_COMPLETE",
    "GAME_OFFICIAL",
    "GAME_END",
)

TRAIN_YEARS = (2015, 2016, 2017, 2018, 2019)
TEST_YEARS = (2020,)
IS_TRAIN = "split = 'train'"
IS_TEST = "split in ('test_regular', 'test_playoff')"


def with_shot_geometry(shots: DataFrame) -> DataFrame:
    """Add the attacked `goal_side`, and `shot_distance`, `shot_angle` and `prev_angle` relative to that goal.

    Recorded rink sides are unreliable, so the side is inferred from the team's shot locations in each period.
    """
    feed_key_sql = ", ".join(column for column in FEED_KEY if column in shots.columns)
    attacks_right = (
        f"sum(coord_x) over (partition by {feed_key_sql}, period, team_code) > 0"
    )
    return with_columns(
        with_columns(
            shots, goal_x=f"if({attacks_right}, {GOAL_LINE_X}, -{GOAL_LINE_X})"
        ),
        goal_side="if(goal_x > 0, 'right', 'left')",
        shot_distance=round_value(distance("goal_x - coord_x", "coord_y"), 2),
        shot_angle=round_value(angle_to_goal("coord_x", "coord_y", "goal_x"), 2),
        prev_angle=round_value(
            angle_to_goal("prev_coord_x", "prev_coord_y", "goal_x"), 2
        ),
    ).drop("goal_x")


def with_features(shots: DataFrame) -> DataFrame:
    """Add shot geometry, game time and puck movement features relative to the previous play.

    `time_from_prev_event` uses only the period clocks, so it is negative across period boundaries.
    """
    geometry_df = with_columns(
        with_shot_geometry(shots), period_seconds=clock_seconds("period_time")
    )
    movement_df = with_columns(
        geometry_df,
        game_seconds=game_seconds("period", "period_seconds", "game_type"),
        distance_from_prev_event=round_value(
            distance("coord_x - prev_coord_x", "coord_y - prev_coord_y"), 2
        ),
        time_from_prev_event=f"period_seconds - {clock_seconds('prev_period_time')}",
        rebound="prev_event_type <=> 'SHOT'",
    )
    return with_columns(
        movement_df,
        change_in_angle="if(rebound, abs(shot_angle - prev_angle), 0)",
        speed=round_ratio("distance_from_prev_event", "time_from_prev_event", 2),
    )


def with_label_and_split(
    shots: DataFrame,
    train_years: Sequence[int] = TRAIN_YEARS,
    test_years: Sequence[int] = TEST_YEARS,
) -> DataFrame:
    """Add the goal `label` and the train/test `split`.

    Regular-season games in `train_years` form the training set. Games in `test_years` form the regular-season
    and playoff test sets.
    """
    if not (train_years and test_years and set(train_years).isdisjoint(test_years)):
        raise ValueError(
            "Name at least one season to train on and one to test on, and none for both."
        )
    is_train_season, is_test_season = (
        f"season in ({literal_list(map(season_name, years))})"
        for years in (train_years, test_years)
    )
    return with_columns(
        shots,
        label="if(event_type = 'GOAL', 1, 0)",
        split=f"""case
            when game_type = 'R' and {is_train_season} then 'train'
            when game_type = 'R' and {is_test_season} then 'test_regular'
            when game_type = 'P' and {is_test_season} then 'test_playoff'
            else 'unused' end""",
    )


def encodings(
    shot_type: str | None = None, features: Sequence[str] = ALL_FEATURES
) -> dict[str, str]:
    """Return SQL expressions that encode `features` as doubles.

    Missing shot types are imputed with `shot_type`. Other nulls and unknown categories are encoded as 0.
    """
    shot_codes = {name: code for code, name in enumerate(SHOT_TYPES, 1)}
    feature_exprs = {
        "shot_angle": "abs(shot_angle)",
        "shot_type": lookup(imputation_expressions(shot_type)["shot_type"], shot_codes),
        "prev_event_type": lookup(
            "prev_event_type", {name: code for code, name in enumerate(PLAY_TYPES)}
        ),
    }
    return {
        name: f"coalesce(cast({feature_exprs.get(name, name)} as double), 0D)"
        for name in features
    }


def encode(
    shots: DataFrame,
    features: Sequence[str] = ALL_FEATURES,
    shot_type: str | None = None,
) -> DataFrame:
    return with_columns(shots, **encodings(shot_type, features))


def build_feature_table(games: DataFrame, shot_type: str | None = None) -> DataFrame:
    """Build the cleaned feature table with one row per shot in `games`.

    Missing shot types are imputed with `shot_type`, which defaults to the most common type in `games`.
    """
    features = checkpoint(with_features(extract_shots(games)).select(*FEATURE_COLUMNS))
    return impute_missing_values(
        features,
        get_most_common_shot_type(features) if shot_type is None else shot_type,
    )


def build_model_matrix(
    games: DataFrame,
    keep: Sequence[str] = (),
    features: Sequence[str] = ALL_FEATURES,
    shot_type: str | None = None,
) -> DataFrame:
    """Build the model matrix: play key, `split`, `label`, encoded `features` and the unencoded columns in `keep`.

    Missing shot types are imputed with `shot_type`, which defaults to the most common type in `games`. The
    inputs are checkpointed, so later actions on the matrix do not re-read the feeds.
    """
    shots = checkpoint(_select_matrix_inputs(games, [*features, *keep]))
    if shot_type is None and "shot_type" in features:
        shot_type = get_most_common_shot_type(shots)
    return encode(shots, features, shot_type)


def build_live_model_matrix(games: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the model matrix with `feed_id`, imputing and encoding each feed independently."""
    return encode(
        impute_missing_values_per_feed(
            _select_matrix_inputs(games, [*ALL_FEATURES, "feed_id", *keep])
        )
    )


def _select_matrix_inputs(games: DataFrame, columns: Sequence[str]) -> DataFrame:
    return with_label_and_split(with_features(extract_shots(games))).selectExpr(
        *PLAY_KEY, "split", "label", *columns
    )
