"""Game clock parsing and local time formatting."""

PERIOD_MINUTES = 20
PERIOD_SECONDS = 60 * PERIOD_MINUTES
REGULAR_OVERTIME_SECONDS = 300


def clock_minutes(clock: str) -> str:
    """Extract the minutes from an 'MM:SS' clock, ignoring surrounding spaces; null if malformed."""
    return f"if(contains({clock}, ':'), try_cast(substring_index({clock}, ':', 1) as int), null)"


def clock_seconds(clock: str) -> str:
    """Convert an 'MM:SS' clock to total seconds."""
    return f"(60 * {clock_minutes(clock)} + try_cast(substring_index({clock}, ':', -1) as int))"


def game_seconds(period: str, seconds: str, game_type: str) -> str:
    """Return the seconds elapsed since the opening face-off. Overtime is shorter in the regular season only."""
    overtime_seconds = (
        f"if({game_type} = 'R', {REGULAR_OVERTIME_SECONDS}, {PERIOD_SECONDS})"
    )
    return f"""{seconds} + if({period} <= 4,
        {PERIOD_SECONDS} * ({period} - 1),
        {PERIOD_SECONDS} * 3 + {overtime_seconds} * ({period} - 4))"""


def local_time_label(utc_text: str, timezone: str) -> str:
    """A UTC instant like '2015-11-22T00:30:00Z' as '7:30 PM' in `zone`, whatever the session's zone."""
    local_ts = (
        f"convert_timezone('UTC', {timezone}, try_cast({utc_text} as timestamp_ntz))"
    )
    hour = f"hour({local_ts})"
    minute = f"cast(minute({local_ts}) as string)"
    return f"concat(({hour} + 11) % 12 + 1, ':', lpad({minute}, 2, '0'), if({hour} < 12, ' AM', ' PM'))"
