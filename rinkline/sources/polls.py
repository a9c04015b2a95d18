"""Validate raw poll responses from live games and convert the valid ones to feeds.

A poll is valid if its HTTP status is 200 and its body is a single well-formed JSON object with a gameData object.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rinkline.functions.json_text import parse_json_object
from rinkline.functions.sql import aggregate, with_columns, literal
from rinkline.operators.ordering import last_per_group
from rinkline.operators.skew import look_up
from rinkline.sources.schemas import FEED_BODY_SCHEMA

POLL_ORDER = ("polled_at", "poll_id")

WHOLE_FILE_OPTIONS = {
    "wholetext": True,
    "recursiveFileLookup": True,
    "pathGlobFilter": "[0-9]*.json",
}
_FILE_NAME_PATTERN = "^[0-9]+_([0-9]+)_([0-9]+T[0-9]+Z)"
_TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmssX"

# JSON fields omitted from a schema are syntax-checked but never materialized.
STATE_BODY_SCHEMA = "struct<gameData: struct<status: struct<abstractGameState: string>>, liveData: struct<>>"
STATUS_BODY_SCHEMA = """struct<
    gameData: struct<datetime: struct<dateTime: string>, status: struct<abstractGameState: string>,
                     teams: struct<home: struct<name: string>, away: struct<name: string>>>,
    liveData: struct<plays: struct<allPlays: array<struct<
        about: struct<ordinalNum: string, periodTimeRemaining: string>>>>>>"""
SCORE_BODY_SCHEMA = """struct<
    gameData: struct<status: struct<abstractGameState: string>>,
    liveData: struct<plays: struct<allPlays: array<struct<about: struct<ordinalNum: string>>>>,
                     linescore: struct<teams: struct<home: struct<goals: int>, away: struct<goals: int>>>>>"""
SHOT_COUNT_BODY_SCHEMA = """struct<
    gameData: struct<status: struct<abstractGameState: string>>,
    liveData: struct<plays: struct<allPlays: array<struct<
        result: struct<eventTypeId: string>, about: struct<periodType: string>,
        coordinates: struct<x: double, y: double>, team: struct<>, players: array<struct<>>>>>>>"""


def read_saved_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read feeds saved under `path` as `<game id>*.json` into the poll schema. See `convert_files_to_polls`."""
    return convert_files_to_polls(spark.read.text(path, **WHOLE_FILE_OPTIONS)).drop(
        "file_name"
    )


def convert_files_to_polls(files_df: DataFrame) -> DataFrame:
    """Convert whole text files to poll rows with an additional `file_name` column.

    A name like `2021020001_17_20211012T233000Z.json` encodes the game ID, poll ID and UTC timestamp, so a
    redelivered file maps to the same poll. Other files get a synthetic poll ID and use their modification time.
    """
    extract_template = (
        f"regexp_extract(_metadata.file_name, {literal(_FILE_NAME_PATTERN)}, {{}})"
    )
    synthetic_id_expr = "shiftrightunsigned(xxhash64(_metadata.file_path, _metadata.file_modification_time), 1)"
    timestamp_expr = (
        f"try_to_timestamp({extract_template.format(2)}, {literal(_TIMESTAMP_FORMAT)})"
    )
    return files_df.selectExpr(
        f"coalesce(try_cast({extract_template.format(1)} as bigint), {synthetic_id_expr}) as poll_id",
        "bigint(regexp_extract(_metadata.file_name, '^[0-9]+', 0)) as game_pk",
        f"coalesce({timestamp_expr}, _metadata.file_modification_time) as polled_at",
        "200 as http_status",
        "value as body",
        "_metadata.file_name",
    )


def parse_polls(polls: DataFrame, body_schema: str = FEED_BODY_SCHEMA) -> DataFrame:
    """Parse each body into `game_data`, `live_data` and `state`, and add a rejection `reason` (null if valid)."""
    return with_columns(
        polls.selectExpr(
            "*", parse_json_object("if(http_status = 200, body, null)", body_schema)
        ),
        game_data="document.gameData",
        live_data="document.liveData",
        state="document.gameData.status.abstractGameState",
        reason=r"""case
            when http_status is null then 'no_response'
            when http_status != 200 then 'http_error'
            when well_formed then if(document.gameData is null, 'no_game_data', null)
            when body rlike '[^ \t\r\n]' then 'malformed'
            else 'empty_body' end""",
    ).drop("document", "well_formed")


def parse_valid_polls(
    polls: DataFrame, body_schema: str = FEED_BODY_SCHEMA
) -> DataFrame:
    return parse_polls(polls, body_schema).filter("reason is null").drop("reason")


def distinct_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate polls, leaving them evenly distributed across tasks and partitioned for per-feed windows."""
    return last_per_group(polls, ["game_pk", "poll_id"], ["polled_at"])


def get_latest_valid_polls(
    polls: DataFrame, with_live_data: bool = False, order_by: Sequence[str] = POLL_ORDER
) -> DataFrame:
    """Return the latest valid poll per game in raw form, so only those polls need to be fully parsed."""
    valid_df = parse_valid_polls(polls, STATE_BODY_SCHEMA)
    if with_live_data:
        valid_df = valid_df.filter("live_data is not null")
    return last_per_group(valid_df.select(*polls.columns), ["game_pk"], order_by)


def convert_polls_to_feeds(
    polls: DataFrame, body_schema: str = FEED_BODY_SCHEMA, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert valid polls to the feed schema, using the poll ID as `feed_id` and retaining the `keep` columns."""
    return parse_valid_polls(polls, body_schema).selectExpr(
        "poll_id as feed_id",
        "game_pk",
        "polled_at as fetched_at",
        "game_data",
        "live_data",
        *keep,
    )


def validate_polls(polls: DataFrame) -> DataFrame:
    """Return every poll with its rejection `reason` (null if valid). Only rejected polls retain their body."""
    return parse_polls(polls, STATE_BODY_SCHEMA).selectExpr(
        "poll_id",
        "game_pk as game_id",
        "polled_at",
        "http_status",
        "reason",
        "if(reason is null, null, body) as body",
    )


def get_rejected_polls(validated_df: DataFrame) -> DataFrame:
    """Return deduplicated rejected polls, flagged as `recovered` if the same game has a later valid poll."""
    rejected_df = last_per_group(
        validated_df.filter("reason is not null"), ["poll_id"], ["polled_at"]
    )
    last_valid_df = aggregate(
        validated_df.filter("reason is null"),
        ["game_id"],
        last_good_at="max(polled_at)",
    )
    joined_df = look_up(rejected_df, last_valid_df, "game_id", ["poll_id"])
    return with_columns(joined_df, recovered="(last_good_at > polled_at) is true").drop(
        "last_good_at"
    )
