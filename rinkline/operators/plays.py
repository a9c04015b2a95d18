"""Flatten nested feeds into game and play rows.

A *game* row holds a feed's header fields and one `all_<field>` array per play field. Each field is a
separate column, so a job reads and shuffles only the fields it uses. A play is an index into those
arrays, so another play in the same game can be accessed by index without a window or a join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rinkline.functions.games import season_label, season_year
from rinkline.functions.sql import with_columns
from rinkline.operators.ordering import last_per_group

FEED_KEY = ("game_id", "feed_id")
FEED_ORDER = ("fetched_at", "feed_id")
PLAY_KEY = ("game_id", "event_idx")

ALL_PLAYS = "live_data.plays.allPlays"
PLAY_COUNT = f"coalesce(array_size({ALL_PLAYS}.about.ordinalNum), 0)"
HAS_COORDINATES = "(coord_x is not null and coord_y is not null)"

_GAME_FIELDS = {
    "game_id": "game_pk",
    "feed_id": "feed_id",
    "fetched_at": "fetched_at",
    "season": season_label("game_data.game.season"),
    "year": season_year("game_data.game.season"),
    "game_type": "game_data.game.type",
    "start_time": "game_data.datetime.dateTime",
    "state": "game_data.status.abstractGameState",
    "home_id": "game_data.teams.home.id",
    "away_id": "game_data.teams.away.id",
    "home_team": "game_data.teams.home.name",
    "away_team": "game_data.teams.away.name",
    "home_code": "game_data.teams.home.triCode",
    "away_code": "game_data.teams.away.triCode",
    "home_opening_side": "coalesce(get(live_data.linescore.periods.home.rinkSide, 0), 'left')",
    "away_opening_side": "coalesce(get(live_data.linescore.periods.away.rinkSide, 0), 'right')",
    "score_line": "live_data.linescore.teams",
    "plays": PLAY_COUNT,
    "forwards": "map_keys(map_filter(game_data.players, (id, player) -> player.primaryPosition.type = 'Forward'))",
}

_PLAY_FIELDS = {
    "event_type": f"{ALL_PLAYS}.result.eventTypeId",
    "event_name": f"{ALL_PLAYS}.result.event",
    "description": f"{ALL_PLAYS}.result.description",
    "shot_type": f"{ALL_PLAYS}.result.secondaryType",
    "empty_net": f"{ALL_PLAYS}.result.emptyNet",
    "minutes": f"{ALL_PLAYS}.result.penaltyMinutes",
    "strength": f"{ALL_PLAYS}.result.strength.name",
    "period": f"{ALL_PLAYS}.about.period",
    "period_type": f"{ALL_PLAYS}.about.periodType",
    "period_time": f"{ALL_PLAYS}.about.periodTime",
    "date_time": f"{ALL_PLAYS}.about.dateTime",
    "coord_x": f"{ALL_PLAYS}.coordinates.x",
    "coord_y": f"{ALL_PLAYS}.coordinates.y",
    "team_id": f"{ALL_PLAYS}.team.id",
    "team": f"{ALL_PLAYS}.team.name",
    "team_code": f"{ALL_PLAYS}.team.triCode",
    "has_team": f"transform({ALL_PLAYS}.team, team -> team is not null)",
    "has_players": f"transform({ALL_PLAYS}.players, players -> size(players) > 0)",
    "player_id": f"transform({ALL_PLAYS}.players, players -> get(players, 0).player.id)",
    "shooter": f"transform({ALL_PLAYS}.players, players -> get(players, 0).player.fullName)",
    "goalie": f"transform({ALL_PLAYS}.players, players -> get(players, 1).player.fullName)",
    "players": f"""transform({ALL_PLAYS}.players,
        players -> transform(players, one -> struct(one.player.id as id, one.playerType as type)))""",
}


def get_latest_feeds(feeds: DataFrame) -> DataFrame:
    """Return the latest feed for each game, with all of its columns."""
    return last_per_group(feeds, ["game_pk"], FEED_ORDER)


def to_game_rows(feeds: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert each row of `feeds` to a game row, passing through the columns in `keep`."""
    header_exprs = (f"{expr} as {name}" for name, expr in _GAME_FIELDS.items())
    return feeds.selectExpr(*header_exprs, *keep, *play_array_columns(*_PLAY_FIELDS))


def get_latest_games(feeds: DataFrame, key: Sequence[str] = ("game_id",)) -> DataFrame:
    """Return one game row per game from its latest feed, or one per distinct feed if `key` is `FEED_KEY`."""
    return last_per_group(to_game_rows(feeds), key, FEED_ORDER)


def play_array_columns(*fields: str) -> list[str]:
    """Build the select expressions that extract the `all_<field>` arrays from a feed."""
    return [f"{_PLAY_FIELDS[name]} as all_{name}" for name in fields]


def play_field_sql(field: str, position: str) -> str:
    """Build SQL for `field` of the play at `position` in a game row; it evaluates to null if no such play exists."""
    return f"get(all_{field}, {position})"


def matching_positions_sql(field: str, condition: str) -> str:
    """Build SQL for the positions of the plays in a game row whose `field` satisfies `condition`."""
    return f"array_remove(transform(all_{field}, ({field}, place) -> if({condition}, place, -1)), -1)"


def explode_plays(games: DataFrame) -> DataFrame:
    """Explode games into one row per play, with the game header and a zero-based `event_idx`.

    `shooter` and `goalie` are the first and second players listed, regardless of the play type.
    """
    return _select_play_fields(
        games.selectExpr("*", "posexplode(all_event_type) as (event_idx, event_type)"),
        {},
    )


def explode_plays_with_previous(games: DataFrame, **extra_exprs: str) -> DataFrame:
    """Explode like `explode_plays`, excluding shootouts and adding the previous play's type, coordinates and time.

    `extra_exprs` defines additional columns and may reference the game's arrays.
    """
    indexed_games = with_columns(
        games,
        all_kept=matching_positions_sql(
            "period_type", "period_type is distinct from 'SHOOTOUT'"
        ),
    )
    # Use an outer explode: for an inner one, the optimizer adds a non-empty filter that builds the array twice more.
    positions = indexed_games.selectExpr(
        "*", "posexplode_outer(all_kept) as (kept_no, event_idx)"
    ).filter("kept_no >= 0")
    prev_position = "get(all_kept, kept_no - 1)"
    prev_x = play_field_sql("coord_x", prev_position)
    prev_y = play_field_sql("coord_y", prev_position)
    prev_play_exprs = {
        "prev_event_idx": prev_position,
        "prev_event_type": play_field_sql("event_type", prev_position),
        "prev_coord_x": f"if({prev_y} is null, null, {prev_x})",
        "prev_coord_y": f"if({prev_x} is null, null, {prev_y})",
        "prev_period": play_field_sql("period", prev_position),
        "prev_period_time": play_field_sql("period_time", prev_position),
    }
    return _select_play_fields(positions, prev_play_exprs | extra_exprs)


def _select_play_fields(positions: DataFrame, extra_exprs: dict[str, str]) -> DataFrame:
    field_exprs = {
        name: play_field_sql(name, "event_idx") for name in _PLAY_FIELDS
    } | extra_exprs
    header_columns = [
        name
        for name in positions.columns
        if name not in field_exprs and not name.startswith("all_")
    ]
    return positions.selectExpr(
        *header_columns, *(f"{expr} as {name}" for name, expr in field_exprs.items())
    )
