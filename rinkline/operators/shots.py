"""The shot table: one row per shot or goal, with details of the previous play."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from rinkline.functions.sql import aggregate, with_columns, literal, literal_list
from rinkline.operators.penalties import power_play_flag_sql, with_shorthanded_intervals
from rinkline.operators.plays import (
    FEED_KEY,
    explode_plays_with_previous,
    play_array_columns,
    play_field_sql,
)

SHOT_EVENT_TYPES = ("SHOT", "GOAL")

SHOT_COLUMNS = {
    "game_id": "bigint",
    "event_idx": "int",
    "season": "string",
    "game_type": "string",
    "date_time": "string",
    "period": "int",
    "period_time": "string",
    "event_type": "string",
    "team": "string",
    "team_code": "string",
    "rink_side": "string",
    "coord_x": "double",
    "coord_y": "double",
    "shooter": "string",
    "goalie": "string",
    "shot_type": "string",
    "empty_net": "boolean",
    "strength": "string",
    "prev_event_type": "string",
    "prev_coord_x": "double",
    "prev_coord_y": "double",
    "prev_period": "int",
    "prev_period_time": "string",
    "is_home": "int",
    "is_forward": "int",
    "is_shorthanded": "int",
}


def is_shot_sql(position: str, event_types: Sequence[str] = SHOT_EVENT_TYPES) -> str:
    """Build a SQL predicate matching a non-shootout play in `event_types` that has coordinates, a team and players."""
    return f"""{play_field_sql("event_type", position)} in ({literal_list(event_types)})
        and {play_field_sql("period_type", position)} is distinct from 'SHOOTOUT'
        and {play_field_sql("coord_x", position)} is not null and {play_field_sql("coord_y", position)} is not null
        and {play_field_sql("has_team", position)} and {play_field_sql("has_players", position)}"""


def with_shot_count(feeds: DataFrame) -> DataFrame:
    """Add `shot_count` to each feed. Only the play fields read by `is_shot_sql` are required."""
    array_exprs = play_array_columns(
        "event_type", "period_type", "coord_x", "coord_y", "has_team", "has_players"
    )
    count_expr = f"coalesce(array_size(filter(all_event_type, (type, i) -> {is_shot_sql('i')})), 0)"
    return feeds.selectExpr("*", *array_exprs).selectExpr(
        *feeds.columns, f"{count_expr} as shot_count"
    )


def extract_shots(
    games: DataFrame, event_types: Sequence[str] = SHOT_EVENT_TYPES
) -> DataFrame:
    """Extract one row per shot from `games`, with at least `SHOT_COLUMNS`.

    An incomplete play is dropped, but still counts as the previous play for the next one and can end a penalty.
    """
    plays = explode_plays_with_previous(
        with_shorthanded_intervals(games),
        is_shot=is_shot_sql("event_idx", event_types),
        is_shorthanded=power_play_flag_sql(),
    )
    return with_columns(
        plays.filter("is_shot"),
        strength="if(event_type = 'GOAL', strength, null)",
        is_home="if(team = home_team, 1, 0)",
        is_forward="if(array_contains(forwards, concat('ID', player_id)), 1, 0)",
        rink_side="""case (period + case team_code when home_code then 0 when away_code then 1 end) % 2
            when 1 then home_opening_side when 0 then away_opening_side end""",
    )


def nest_shots(
    feeds: DataFrame, shots: DataFrame, join_keys: Sequence[str], columns: Iterable[str]
) -> DataFrame:
    """Add a nested `shots` array to each feed (null if it has no shots), so that a feed is stored in one row."""
    return feeds.join(
        aggregate(
            shots, join_keys, shots=f"collect_list(struct({', '.join(columns)}))"
        ),
        list(join_keys),
        "left",
    )


def get_most_common_shot_type(shots: DataFrame) -> str | None:
    """Return the most common non-null shot type, if any, breaking ties by ascending code point order."""
    counts = shots.filter("shot_type is not null").groupBy("shot_type").count()
    top_row = counts.orderBy(desc("count"), "shot_type").first()
    return top_row.shot_type if top_row else None


def imputation_expressions(default_shot_type: str | None) -> dict[str, str]:
    """Build per-column SQL that fills nulls with the default shot type, a non-empty net and even strength."""
    defaults = {
        "shot_type": literal(default_shot_type),
        "empty_net": "false",
        "strength": "'Even'",
    }
    return {name: f"coalesce({name}, {default})" for name, default in defaults.items()}


def impute_missing_values(shots: DataFrame, default_shot_type: str | None) -> DataFrame:
    """Apply `imputation_expressions` to the columns present in `shots`."""
    return with_columns(
        shots,
        **{
            name: expr
            for name, expr in imputation_expressions(default_shot_type).items()
            if name in shots.columns
        },
    )


def impute_missing_values_per_feed(shots: DataFrame) -> DataFrame:
    """Impute like `impute_missing_values`, using each feed's most common shot type as the default."""
    partition_keys = ", ".join(FEED_KEY)
    shots_with_counts = with_columns(
        shots,
        type_count=f"count(shot_type) over (partition by {partition_keys}, shot_type)",
    )
    mode_expr = f"first(shot_type) over (partition by {partition_keys} order by type_count desc, shot_type)"
    return impute_missing_values(
        with_columns(
            shots_with_counts, shot_type=f"coalesce(shot_type, {mode_expr})"
        ).drop("type_count"),
        None,
    )
