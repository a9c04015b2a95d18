"""The tidy table of shots and goals with coordinates, used as input to the season analytics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rinkline.functions.sql import literal_list
from rinkline.operators.plays import HAS_COORDINATES, explode_plays

TIDY_EVENTS = ("Shot", "Goal")

TIDY_COLUMNS = {
    "game_id": "bigint",
    "event_idx": "int",
    "year": "int",
    "game_time": "string",
    "team": "string",
    "event_type": "string",
    "coord_x": "double",
    "coord_y": "double",
    "shooter": "string",
    "goalie": "string",
    "shot_type": "string",
    "empty_net": "boolean",
    "strength": "string",
}

_SOURCE_EXPRS = {
    "game_time": "start_time",
    "event_type": "event_name",
    "strength": "if(event_name = 'Goal', strength, null)",
}


def tidy_shots(games: DataFrame, event_names: Sequence[str] = TIDY_EVENTS) -> DataFrame:
    """Return the plays that have a display name in `event_names` and both coordinates, including shootouts.

    Empty strings and 'None' are converted to null, matching their meaning in the exported files.
    """
    select_exprs = []
    for name, data_type in TIDY_COLUMNS.items():
        expr = _SOURCE_EXPRS.get(name, name)
        if data_type == "string":
            expr = f"if({expr} in ('', 'None'), null, {expr})"
        select_exprs.append(f"{expr} as {name}")
    return (
        explode_plays(games)
        .filter(f"event_name in ({literal_list(event_names)}) and {HAS_COORDINATES}")
        .selectExpr(*select_exprs)
    )
