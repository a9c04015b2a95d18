"""Explicit schemas for game feeds and all input tables. Schema inference is never used."""

TEAM_SCHEMA = "struct<id: int, name: string, triCode: string>"

PLAY_SCHEMA = f"""struct<
    result: struct<event: string, eventTypeId: string, description: string, secondaryType: string,
                   emptyNet: boolean, penaltyMinutes: int, strength: struct<name: string>>,
    about: struct<period: int, periodType: string, periodTime: string, periodTimeRemaining: string,
                  ordinalNum: string, dateTime: string>,
    coordinates: struct<x: double, y: double>,
    team: {TEAM_SCHEMA},
    players: array<struct<player: struct<id: bigint, fullName: string>, playerType: string>>>"""

GAME_DATA_SCHEMA = f"""struct<
    game: struct<pk: bigint, season: string, type: string>,
    datetime: struct<dateTime: string>,
    status: struct<statusCode: string, abstractGameState: string>,
    teams: struct<home: {TEAM_SCHEMA}, away: {TEAM_SCHEMA}>,
    players: map<string, struct<id: bigint, fullName: string, primaryPosition: struct<type: string>>>>"""

_LINESCORE_TEAM_SCHEMA = (
    "struct<team: struct<triCode: string>, goals: int, shotsOnGoal: int>"
)

LIVE_DATA_SCHEMA = f"""struct<
    plays: struct<allPlays: array<{PLAY_SCHEMA}>>,
    linescore: struct<
        periods: array<struct<home: struct<rinkSide: string>, away: struct<rinkSide: string>>>,
        teams: struct<home: {_LINESCORE_TEAM_SCHEMA}, away: {_LINESCORE_TEAM_SCHEMA}>>>"""

FEED_BODY_SCHEMA = f"struct<gameData: {GAME_DATA_SCHEMA}, liveData: {LIVE_DATA_SCHEMA}>"

_SCHEDULE_TEAM_SCHEMA = "struct<team: struct<id: int, name: string>>"

TABLE_SCHEMAS = {
    "game_feeds": f"""feed_id bigint, game_pk bigint, fetched_at timestamp,
        game_data {GAME_DATA_SCHEMA}, live_data {LIVE_DATA_SCHEMA}""",
    "feed_polls": "poll_id bigint, game_pk bigint, polled_at timestamp, http_status int, body string",
    "schedule_pages": f"""schedule_id bigint, fetched_at timestamp,
        dates array<struct<date: string, games: array<struct<gamePk: bigint, gameDate: string,
            teams: struct<home: {_SCHEDULE_TEAM_SCHEMA}, away: {_SCHEDULE_TEAM_SCHEMA}>>>>>""",
    "stat_pages": "page_id bigint, league string, season_year int, player_type string, html string",
    "prediction_log": """prediction_id bigint, logged_at timestamp, model_name string, game_pk bigint,
        shot_no int, team string, period int, preds_prob double, label int""",
    "predict_requests": "request_id bigint, received_at timestamp, payload string",
    "player_profiles": """player_id bigint, fetched_at timestamp, full_name string, position_type string,
        shoots_catches string, birth_date string""",
    "play_types": "type_id string, type_name string",
    "model_registry": """entry_id bigint, model_name string, model_version string, features array<string>,
        intercept double, weights array<struct<feature: string, weight: double>>,
        nodes array<struct<tree: int, node: int, feature: string, threshold: double, leaf: double,
                           cover: bigint>>""",
    "swap_requests": "swap_id bigint, requested_at timestamp, model_name string, model_version string",
}


def to_ddl(columns: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def to_struct_array_ddl(columns: dict[str, str]) -> str:
    """Build the DDL type for an array of structs with `columns` as fields."""
    return f"array<struct<{to_ddl(columns)}>>"
