"""Game-level views for display: game lists, score lines, play captions, schedules and current status."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from rinkline.functions.clock import local_time_label
from rinkline.functions.games import GAME_TYPE_CODES, status_label
from rinkline.functions.sql import (
    aggregate,
    with_columns,
    literal,
    literal_list,
    lookup,
)
from rinkline.operators.ordering import (
    first_per_group,
    last_per_group,
    with_group_position,
)
from rinkline.operators.plays import (
    ALL_PLAYS,
    FEED_ORDER,
    HAS_COORDINATES,
    PLAY_KEY,
    get_latest_feeds,
    explode_plays,
)
from rinkline.operators.skew import look_up
from rinkline.runtime import create_local_dataframe

REGULAR_SEASON_GAMES = 1271
# The digits of a playoff game number encode the round, the matchup and the game in the best-of-seven series.
PLAYOFF_GAME_NUMBERS = tuple(
    100 * playoff_round + 10 * matchup + game
    for playoff_round in range(1, 5)
    for matchup in range(1, 2 ** (4 - playoff_round) + 1)
    for game in range(1, 8)
)

GAME_TYPE_NAMES = {"R": "Regular", "P": "Playoff"}

# Marker style for each play type on the rink plot.
EVENT_MARKERS = {
    "SHOT": "p",
    "GOAL": "*",
    "GIVEAWAY": "X",
    "FIGHT": "X",
    "HIT": "D",
    "TAKEAWAY": "s",
    "PENALTY": "P",
}
DEFAULT_MARKER = "o"
CAPTION_TEAM_GAP = 31


def with_game_numbers(games: DataFrame) -> DataFrame:
    """Add a 1-based `game_no` per season, ordered by ID. Regular-season games are numbered separately from the rest."""
    ranked_df = with_group_position(
        with_columns(games, regular="game_type <=> 'R'"),
        ["season", "regular"],
        ["game_id"],
    )
    return ranked_df.selectExpr(*games.columns, "position + 1 as game_no")


def summarize_games(games: DataFrame) -> DataFrame:
    """Return one summary row per game with its game number and recorded score line."""
    summary_df = games.select(
        "game_id", "season", "game_type", "start_time", "score_line", "plays"
    )
    score_fields = {"code": "team.triCode", "goals": "goals", "shots": "shotsOnGoal"}
    return with_game_numbers(summary_df).selectExpr(
        "game_id",
        "season",
        f"{lookup('game_type', GAME_TYPE_NAMES)} as game_type",
        "game_no",
        "start_time",
        *(
            f"score_line.{side}.{field} as {side}_{name}"
            for name, field in score_fields.items()
            for side in ("home", "away")
        ),
        "plays",
    )


def build_play_captions(numbered_games: DataFrame) -> DataFrame:
    """Build each play's caption, marker and coordinates. Teams switch ends every period, with home starting left."""
    home = "score_line.home.team.triCode"
    away = "score_line.away.team.triCode"
    padding = f"space({CAPTION_TEAM_GAP})"
    teams_label = f"if(period % 2 = 1, concat({home}, {padding}, {away}), concat({away}, {padding}, {home}))"
    return explode_plays(numbered_games).selectExpr(
        "game_id",
        "event_idx + 1 as event_no",
        "season",
        f"{lookup('game_type', GAME_TYPE_NAMES)} as game_type",
        "game_no",
        rf"concat(event_type, ' - ', description, '\n', period_time, ' P-', period, '\n', {teams_label}) as title",
        f"{lookup('event_type', EVENT_MARKERS, DEFAULT_MARKER)} as marker",
        f"{HAS_COORDINATES} as on_rink",
        f"if({HAS_COORDINATES}, coord_x, null) as coord_x",
        f"if({HAS_COORDINATES}, coord_y, null) as coord_y",
    )


def format_plays_as_json(feeds: DataFrame) -> DataFrame:
    """Serialize each play in the latest feeds as pretty-printed JSON, with sorted keys and null fields omitted."""
    latest_feeds = get_latest_feeds(
        feeds.selectExpr("game_pk", *FEED_ORDER, f"{ALL_PLAYS} as plays")
    )
    plays = latest_feeds.selectExpr(
        "game_pk as game_id", "posexplode(plays) as (event_idx, play)"
    )
    json_expr = (
        "ltrim(to_json(play, map('pretty', 'true', 'ignoreNullFields', 'true')))"
    )
    return plays.to(_sort_struct_fields(plays.schema)).selectExpr(
        "game_id",
        "event_idx",
        "play.result.eventTypeId as event_type",
        f"coalesce({json_expr}, 'null') as play_json",
    )


def enrich_plays(
    plays: DataFrame, play_types: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Join each play to its type name and the latest profile of its first player."""
    type_names = play_types.selectExpr("type_id as event_type", "type_name")
    latest_profiles = last_per_group(profiles, ["player_id"], ["fetched_at"]).drop(
        "fetched_at"
    )
    return look_up(
        look_up(plays, type_names, "event_type", PLAY_KEY),
        latest_profiles,
        "player_id",
        PLAY_KEY,
    )


def find_missing_game_ids(
    stored_games: DataFrame,
    new_seasons: Sequence[int] = (),
    regular_games: int = REGULAR_SEASON_GAMES,
) -> DataFrame:
    """Return each season's possible game IDs that are missing from the `game_pk` column of `stored_games`.

    Covers the seasons in `stored_games` plus `new_seasons`, each encoded as circuit * 10000 + year.
    """
    id_parts_df = stored_games.selectExpr(
        "game_pk div 1000000 as season", "cast(game_pk % 1000000 as int) as game"
    )
    new_seasons_df = create_local_dataframe(
        stored_games.sparkSession,
        [(season, None) for season in new_seasons],
        "season bigint, game int",
    )
    # The last six digits identify a game within its season, which bounds the size of each collected set.
    seasons = aggregate(
        id_parts_df.unionByName(new_seasons_df), ["season"], present="collect_set(game)"
    )
    regular_offset = 10000 * GAME_TYPE_CODES["R"]
    playoff_offset = 10000 * GAME_TYPE_CODES["P"]
    playoff_games = literal_list(
        playoff_offset + number for number in PLAYOFF_GAME_NUMBERS
    )
    possible_games = f"concat(sequence({regular_offset + 1}, {regular_offset + regular_games}), array({playoff_games}))"
    return seasons.selectExpr(
        "season", f"explode(array_except({possible_games}, present)) as game"
    ).selectExpr(
        "season * 1000000 + game as game_id",
        "season div 10000 as circuit",
        "cast(season % 10000 as int) as year",
        f"if(game < {playoff_offset}, 'R', 'P') as game_type",
    )


def extract_scheduled_games(pages: DataFrame) -> DataFrame:
    """Flatten schedule pages and deduplicate by date and game, keeping the first listing from the latest page."""
    days = pages.selectExpr(
        "schedule_id", "fetched_at", "posexplode(dates) as (day_no, day)"
    )
    listings = days.selectExpr(
        "* except (day)",
        "day.date as game_date",
        "posexplode(day.games) as (listing_no, listing)",
    ).selectExpr(
        "* except (listing)",
        "listing.gamePk as game_id",
        "listing.teams.home.team.name as home_team",
        "listing.teams.away.team.name as away_team",
    )
    valid_df = listings.filter("game_date is not null and game_id is not null")
    order_by = ["fetched_at desc", "schedule_id desc", "day_no", "listing_no"]
    return first_per_group(valid_df, ["game_date", "game_id"], order_by).select(
        "game_date", "game_id", "home_team", "away_team"
    )


def get_latest_game_status(valid_polls: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return each game's `status` from its latest valid poll, falling back to its latest feed."""
    status_expr = f"{status_label('game_data.status.abstractGameState')} as status"
    poll_status_df = valid_polls.selectExpr(
        "game_pk",
        status_expr,
        "true as polled",
        "polled_at as seen_at",
        "poll_id as source_id",
    )
    feed_status_df = feeds.selectExpr(
        "game_pk",
        status_expr,
        "false as polled",
        "fetched_at as seen_at",
        "feed_id as source_id",
    )
    latest_df = last_per_group(
        poll_status_df.unionByName(feed_status_df),
        ["game_pk"],
        ["polled", "seen_at", "source_id"],
    )
    return latest_df.selectExpr("game_pk as game_id", "status")


def format_status_lines(valid_polls: DataFrame, time_zone: str) -> DataFrame:
    """Format each poll's game status: final, upcoming with the local start time, or live with the game clock."""
    start_label = local_time_label("game_data.datetime.dateTime", literal(time_zone))
    last_play = f"try_element_at({ALL_PLAYS}, -1).about"
    return with_columns(valid_polls, status=status_label("state")).selectExpr(
        "game_pk as game_id",
        "poll_id",
        "polled_at",
        "game_data.teams.home.name as home_team",
        "game_data.teams.away.name as away_team",
        "status",
        f"if(status = 'Preview', {start_label}, null) as start_label",
        f"if(status = 'live', {last_play}.ordinalNum, null) as period_label",
        f"if(status = 'live', {last_play}.periodTimeRemaining, null) as time_remaining",
    )


def _sort_struct_fields(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(name, _sort_struct_fields(data_type[name].dataType))
                for name in sorted(data_type.names)
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_sort_struct_fields(data_type.elementType))
    return data_type
