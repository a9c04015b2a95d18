"""Sessionize game polls into watches: sessions that end on an inactivity timeout or when the game becomes final."""

from pyspark.sql import DataFrame

from rinkline.functions.sql import aggregate, with_columns, literal
from rinkline.operators.skew import look_up

POLL_TIMEOUT_MINUTES = 60
MICROS_PER_MINUTE = 60 * 10**6

# Timestamps are in microseconds since the Unix epoch.
POLL_SUMMARY_COLUMNS = {
    "game_id": "bigint",
    "poll_id": "bigint",
    "at": "bigint",
    "is_final": "boolean",
    "plays": "int",
    "home_goals": "int",
    "away_goals": "int",
}
WATCH_COLUMNS = {
    "game_id": "bigint",
    "first_poll_id": "bigint",
    "last_poll_id": "bigint",
    "polls": "bigint",
    "outcome": "string",
    "plays": "int",
    "home_goals": "int",
    "away_goals": "int",
    "last_at": "bigint",
}


def watches(
    polls: DataFrame, now: int | None, timeout_minutes: int = POLL_TIMEOUT_MINUTES
) -> DataFrame:
    """Deduplicate valid `polls` and return one row per watch, with its first and last poll, latest score and `outcome`.

    Polls are pre-aggregated into timeout-sized buckets, since no gap within a bucket can exceed the timeout. The
    window then processes one row per game and bucket (an hour by default), regardless of polling frequency.
    """
    sort_key = "struct(at, poll_id)"
    timeout_micros = timeout_minutes * MICROS_PER_MINUTE
    first_final_polls = aggregate(
        polls.filter("is_final"), ["game_id"], whistle=f"min({sort_key})"
    )
    polls_until_final = look_up(
        polls, first_final_polls, "game_id", ["poll_id"]
    ).filter(f"whistle is null or {sort_key} <= whistle")
    buckets = aggregate(
        with_columns(
            polls_until_final.drop("whistle").distinct(),
            stretch=f"(at - pmod(at, {timeout_micros})) div {timeout_micros}",
        ),
        ["game_id", "stretch"],
        opening=f"min({sort_key})",
        closing="max(struct(at, poll_id, is_final, plays, home_goals, away_goals))",
        polls="count(*)",
    )
    game_window = "(partition by game_id order by stretch)"
    flagged_buckets = with_columns(
        buckets,
        is_new=f"opening.at - lag(closing.at) over {game_window} > {timeout_micros}",
    )
    sessionized_buckets = with_columns(
        flagged_buckets, watch=f"count_if(is_new) over {game_window}"
    )
    sessions = aggregate(
        sessionized_buckets,
        ["game_id", "watch"],
        opening="min(opening)",
        closing="max(closing)",
        polls="sum(polls)",
    )
    session_summaries = sessions.selectExpr(
        *(
            "game_id",
            "opening.poll_id as first_poll_id",
            "closing.poll_id as last_poll_id",
            "polls",
        ),
        "if(closing.is_final, 'final', 'open') as outcome",
        *(
            "closing.plays",
            "closing.home_goals",
            "closing.away_goals",
            "closing.at as last_at",
        ),
    )
    return mark_timed_out_watches(session_summaries, now, timeout_minutes)


def mark_timed_out_watches(
    sessions: DataFrame, now: int | None, timeout_minutes: int = POLL_TIMEOUT_MINUTES
) -> DataFrame:
    """Set `outcome` to 'silent' for open watches whose last poll is more than `timeout_minutes` before `now`."""
    is_timed_out = f"outcome = 'open' and {literal(now)} - last_at > {timeout_minutes * MICROS_PER_MINUTE}"
    return with_columns(sessions, outcome=f"if({is_timed_out}, 'silent', outcome)")
