"""Compare expected and actual goals per game and per season. Scored shots must have `preds_prob` and `label`."""

from pyspark.sql import DataFrame

from rinkline.functions.clock import PERIOD_SECONDS
from rinkline.functions.games import status_label
from rinkline.functions.sql import aggregate, with_columns
from rinkline.operators.ordering import last_per_group

# Columns that `build_scoreboard` needs besides the model matrix, whose own period column fills missing values with 0.
SCOREBOARD_INPUT_COLUMNS = (
    "state",
    "home_team",
    "away_team",
    "team",
    "period as recorded_period",
    "period_seconds",
)

SCOREBOARD_COLUMNS = {
    "status": "string",
    "home_team": "string",
    "away_team": "string",
    "period": "int",
    "seconds_left": "int",
    "home_xg": "double",
    "away_xg": "double",
    "home_goals": "bigint",
    "away_goals": "bigint",
    "home_diff": "double",
    "away_diff": "double",
}

_SIDES = ("home", "away")


def build_scoreboard(scored: DataFrame, games: DataFrame | None = None) -> DataFrame:
    """Aggregate home and away expected and actual goals per game, with the period and time left at the latest shot.

    If `games` is given, its extra columns are preserved and games without shots are included.
    """
    game_cols = ["game_id", "state", "home_team", "away_team"]
    seconds_left_sql = (
        f"if({status_label('state')} = 'live', {PERIOD_SECONDS} - period_seconds, 0)"
    )
    totals = aggregate(
        scored,
        game_cols,
        period="max_by(recorded_period, event_idx)",
        seconds_left=f"max_by({seconds_left_sql}, event_idx)",
        **{
            f"{side}_xg": f"bround(sum(if(team = {side}_team, preds_prob, 0)), 1)"
            for side in _SIDES
        },
        **{
            f"{side}_goals": f"sum(if(team = {side}_team, label, 0))" for side in _SIDES
        },
    )
    if games is not None:
        total_cols = [f"{side}_{name}" for side in _SIDES for name in ("xg", "goals")]
        totals = games.join(totals.drop(*game_cols[1:]), "game_id", "left").fillna(
            0, total_cols
        )
    diff_exprs = {f"{side}_diff": f"{side}_goals - {side}_xg" for side in _SIDES}
    scoreboard = with_columns(totals, status=status_label("state"), **diff_exprs)
    passthrough_cols = [
        name
        for name in scoreboard.columns
        if name not in (*SCOREBOARD_COLUMNS, "state")
    ]
    return scoreboard.select(*passthrough_cols, *SCOREBOARD_COLUMNS)


def compute_season_standings(scored: DataFrame) -> DataFrame:
    """Rank teams by expected goals within each season and game type."""
    team_key = ["season", "game_type", "team_code"]
    game_totals = aggregate(
        scored.dropna(subset=team_key),
        [*team_key, "game_id"],
        shots="count(*)",
        goals="sum(label)",
        xg="sum(preds_prob)",
    )
    return with_columns(
        aggregate(
            game_totals,
            team_key,
            games="count(*)",
            shots="sum(shots)",
            goals="sum(goals)",
            xg="sum(xg)",
        ),
        diff="goals - xg",
        xg_rank="row_number() over (partition by season, game_type order by xg desc, team_code)",
    )


def compute_logged_team_totals(prediction_log: DataFrame) -> DataFrame:
    """Sum logged predictions per model, game and team, deduplicating rescored shots to their latest prediction."""
    valid_predictions = prediction_log.dropna(
        subset=["preds_prob", "label"]
    ).withColumnRenamed("game_pk", "game_id")
    latest_predictions = last_per_group(
        valid_predictions,
        ["model_name", "game_id", "shot_no"],
        ["logged_at", "prediction_id"],
    )
    return aggregate(
        latest_predictions.filter("team is not null"),
        ["model_name", "game_id", "team"],
        shots="count(*)",
        goals="sum(label)",
        xg="sum(preds_prob)",
        last_period="max_by(period, shot_no)",
    )
