"""Jobs that list games and their plays for display."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rinkline.operators.games import (
    build_play_captions,
    enrich_plays,
    get_latest_game_status,
    format_plays_as_json,
    extract_scheduled_games,
    format_status_lines,
    summarize_games,
    with_game_numbers,
)
from rinkline.operators.ordering import last_per_group
from rinkline.operators.plays import PLAY_KEY, explode_plays
from rinkline.operators.skew import prefilter_by_keys
from rinkline.plans.inputs import load_archived_games
from rinkline.sources.polls import (
    POLL_ORDER,
    STATE_BODY_SCHEMA,
    STATUS_BODY_SCHEMA,
    parse_valid_polls,
)
from rinkline.sources.tables import read_table, filter_games


def game_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every archived game with its score line and its game number within the regular season or playoffs."""
    return summarize_games(load_archived_games(spark, data_dir))


def play_by_play_browser(
    spark: SparkSession,
    data_dir: str,
    season: str | None = None,
    regular: bool | None = None,
    game_no: int | None = None,
    event_no: int | None = None,
) -> DataFrame:
    """List every play by game and event number, with its caption, marker and rink position.

    To look up a single play, pass `season` (e.g. '2015-2016'), the `regular` season flag, `game_no` and `event_no`.
    """
    games = load_archived_games(spark, data_dir)
    game_numbers = with_game_numbers(games.select("game_id", "season", "game_type"))
    for expr, filter_value in {
        "season": season,
        "game_type <=> 'R'": regular,
        "game_no": game_no,
    }.items():
        if filter_value is not None:
            game_numbers = game_numbers.filter(F.expr(expr) == filter_value)
    plays = build_play_captions(
        games.join(game_numbers.select("game_id", "game_no"), "game_id")
    )
    return plays if event_no is None else plays.filter(col("event_no") == event_no)


def play_json_export(
    spark: SparkSession, data_dir: str, game_id: int | None = None
) -> DataFrame:
    """Format every play as a human-readable JSON document with sorted keys."""
    return format_plays_as_json(
        filter_games(read_table(spark, data_dir, "game_feeds"), game_id=game_id)
    )


def enriched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every play with its type name and the latest profile of its first listed player."""
    plays = explode_plays(load_archived_games(spark, data_dir)).select(
        *PLAY_KEY, "event_type", "player_id"
    )
    enriched = enrich_plays(
        plays,
        read_table(spark, data_dir, "play_types"),
        read_table(spark, data_dir, "player_profiles"),
    )
    return enriched.select(
        *PLAY_KEY,
        "event_type",
        "type_name",
        "player_id",
        "full_name",
        "position_type",
        "shoots_catches",
        "birth_date"
    )


def schedule_board(
    spark: SparkSession, data_dir: str, date: str | None = None
) -> DataFrame:
    """List scheduled games with their current status, optionally filtered to one `date` (e.g. '2015-10-22')."""
    games = extract_scheduled_games(read_table(spark, data_dir, "schedule_pages"))
    polls = read_table(spark, data_dir, "feed_polls")
    feeds = read_table(spark, data_dir, "game_feeds")
    if date is not None:
        games = games.filter(col("game_date") == date)
        polls = prefilter_by_keys(
            polls, games.selectExpr("game_id as game_pk"), games.count()
        )
    games_with_status = games.join(
        get_latest_game_status(parse_valid_polls(polls, STATE_BODY_SCHEMA), feeds),
        "game_id",
        "left",
    )
    return games_with_status.select(*games.columns, "status")


def game_status_board(
    spark: SparkSession, data_dir: str, time_zone: str = "-05:00"
) -> DataFrame:
    """Return each polled game's latest status: final, upcoming with its start time in `time_zone`, or live with its clock."""
    status_lines = format_status_lines(
        parse_valid_polls(
            read_table(spark, data_dir, "feed_polls"), STATUS_BODY_SCHEMA
        ),
        time_zone,
    )
    return last_per_group(status_lines, ["game_id"], POLL_ORDER).drop("polled_at")
