"""Penalty expiry times and the plays during which each penalty was active.

A team's new penalty replaces its previous one. A penalty is therefore active from its own play until
the first play that ends it, or at most until the team's next penalty. This requires only one pass over
a game's plays per side.
"""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame

from rinkline.functions.clock import (
    PERIOD_MINUTES,
    PERIOD_SECONDS,
    clock_minutes,
    clock_seconds,
)
from rinkline.functions.sql import with_columns
from rinkline.operators.plays import play_field_sql, matching_positions_sql

MINOR_PENALTY_MINUTES = 2

_OPPONENT = {"home": "away", "away": "home"}


class PenaltyRules(StrEnum):
    """Rules that determine when a penalty ends.

    LOOSE: a penalty expires only within its end period, and any goal ends both teams' minors. The
    registered models were trained with these rules.
    STRICT: expiry is checked across periods, and a goal ends only the conceding team's minor.
    """

    LOOSE = "loose"
    STRICT = "strict"


def extract_timed_penalties(games: DataFrame) -> DataFrame:
    """Return one row per timed penalty for either team, with the period and second of its scheduled expiry."""
    return games.selectExpr("game_id", f"inline({_timed_penalties_sql()})")


def with_shorthanded_intervals(
    games: DataFrame, rule_sets: Sequence[PenaltyRules] = (PenaltyRules.LOOSE,)
) -> DataFrame:
    """Add an array column per side and rule set with the indices of the plays during which that side was shorthanded."""
    penalty_exprs = {
        f"all_{side}_terms": f"filter(all_terms, term -> term.team_id = {side}_id)"
        for side in _OPPONENT
    }
    shorthanded_exprs = {
        _shorthanded_column_name(side, rules): _shorthanded_positions_sql(side, rules)
        for side in _OPPONENT
        for rules in rule_sets
    }
    return with_columns(
        with_columns(
            with_columns(games, all_terms=_timed_penalties_sql()), **penalty_exprs
        ),
        **shorthanded_exprs,
    )


def power_play_flag_sql(rules: PenaltyRules = PenaltyRules.LOOSE) -> str:
    """Return SQL for a per-play flag that is 1 if only the opposing team is serving a penalty.

    Requires the columns added by `with_shorthanded_intervals`.
    """
    is_shorthanded = {
        side: f"array_contains({_shorthanded_column_name(side, rules)}, event_idx)"
        for side in _OPPONENT
    }
    is_power_play = " or ".join(
        f"({play_field_sql('team_id', 'event_idx')} = {side}_id and {is_shorthanded[opponent]} and not {is_shorthanded[side]})"
        for side, opponent in _OPPONENT.items()
    )
    return f"if({is_power_play}, 1, 0)"


def _shorthanded_column_name(side: str, rules: PenaltyRules) -> str:
    return f"all_{side}_short_{rules}"


def _timed_penalties_sql() -> str:
    """Return SQL for the array of a game's timed penalties.

    An expiry rolls over to the next period only if its minute exceeds 20, so 20:30 stays in the same period.
    """
    team, period, clock, minutes = (
        play_field_sql(name, "i")
        for name in ("team_id", "period", "period_time", "minutes")
    )
    rollover = f"cast({clock_minutes(clock)} + {minutes} > {PERIOD_MINUTES} as int)"
    penalties = f"""transform({matching_positions_sql("event_type", "event_type = 'PENALTY'")}, i -> named_struct(
        'event_idx', i, 'team_id', {team}, 'period', {period}, 'start_seconds', {clock_seconds(clock)},
        'minutes', {minutes}, 'end_period', {period} + {rollover},
        'end_seconds', {clock_seconds(clock)} + 60 * {minutes} - {PERIOD_SECONDS} * {rollover}))"""
    is_timed = "term.team_id in (home_id, away_id) and term.end_period is not null and term.end_seconds is not null"
    return f"filter({penalties}, term -> {is_timed})"


def _shorthanded_positions_sql(side: str, rules: PenaltyRules) -> str:
    event_type = play_field_sql("event_type", "i")
    period = play_field_sql("period", "i")
    seconds = clock_seconds(play_field_sql("period_time", "i"))
    ended_by_goal = f"""{event_type} = 'GOAL' and term.minutes = {MINOR_PENALTY_MINUTES}
        and {play_field_sql("period_type", "i")} is distinct from 'SHOOTOUT'"""
    if rules is PenaltyRules.STRICT:
        is_expired = f"{PERIOD_SECONDS}L * ({period} - term.end_period) + {seconds} > term.end_seconds"
        ended_by_goal += f" and {play_field_sql('team_id', 'i')} = {_OPPONENT[side]}_id"
    else:
        is_expired = f"{period} = term.end_period and {seconds} > term.end_seconds"
    next_penalty_idx = (
        f"coalesce(get(all_{side}_terms, number + 1).event_idx, size(all_event_type))"
    )
    # The interval excludes the first play after expiry, but includes a goal that ends the penalty.
    end_idx = f"case when {event_type} is distinct from 'PENALTY' and {is_expired} then i - 1 when {ended_by_goal} then i end"
    first_end_idx = f"aggregate(sequence(term.event_idx, {next_penalty_idx} - 1), int(null), (found, i) -> coalesce(found, {end_idx}))"
    return f"""flatten(transform(all_{side}_terms, (term, number) ->
        sequence(term.event_idx, coalesce({first_end_idx}, {next_penalty_idx} - 1))))"""
