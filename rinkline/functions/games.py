"""Expressions for game ids, seasons and game states.

A game id is encoded as prefix * 10^10 + year * 10^6 + type * 10^4 + number, where the prefix identifies the circuit.
"""

from rinkline.functions.sql import lookup

# The type digits of regular-season and playoff game ids.
GAME_TYPE_CODES = {"R": 2, "P": 3}

# Scoreboard label for each feed state; any other state is a game in progress.
STATUS_LABELS = {"Final": "FINAL", "Preview": "Preview"}

# Number of id prefixes covered by predicate pushdown. Each adds one range to the scan filter.
PUSHDOWN_ID_PREFIXES = 64


def game_id_year(game_id: str) -> str:
    return f"cast({game_id} div 1000000 % 10000 as int)"


def game_id_range_predicate(game_id: str, first_year: int, last_year: int) -> str:
    """Build a range predicate that matches every id in these years and lets Parquet scans skip row groups.

    Ids with a prefix of `PUSHDOWN_ID_PREFIXES` or more always match, so callers must still filter on `game_id_year`.
    """
    ranges = [
        f"{game_id} between {base + first_year * 10**6} and {base + (last_year + 1) * 10**6 - 1}"
        for base in range(0, PUSHDOWN_ID_PREFIXES * 10**10, 10**10)
    ]
    return " or ".join([*ranges, f"{game_id} >= {PUSHDOWN_ID_PREFIXES * 10**10}"])


def game_id_type_code(game_id: str) -> str:
    return f"cast({game_id} div 10000 % 100 as int)"


def season_year(season: str) -> str:
    """Extract a season's start year, e.g. 2015 from '20152016'."""
    return f"try_cast(substr({season}, 1, 4) as int)"


def season_label(season: str) -> str:
    """Format a season for display, e.g. '20152016' as '2015-2016'."""
    return f"concat(substr({season}, 1, 4), '-', substr({season}, 5))"


def season_name(year: int) -> str:
    """Return the name of the season starting in `year`, e.g. '2015-2016' for 2015."""
    return f"{year}-{year + 1}"


def status_label(state: str) -> str:
    return lookup(state, STATUS_LABELS, "live")
