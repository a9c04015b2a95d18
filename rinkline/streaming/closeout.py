"""Close a game's watch (polling session) once the game is final or its polls time out.

<path>/polls     a summary of every valid poll
<path>/watches   a row each time a watch is updated, and one more when it ends
"""

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rinkline.functions.games import game_id_year
from rinkline.functions.sql import aggregate, with_columns, literal
from rinkline.operators.ordering import last_per_group
from rinkline.operators.plays import PLAY_COUNT
from rinkline.operators.skew import prefilter_by_keys
from rinkline.operators.watches import (
    MICROS_PER_MINUTE,
    POLL_SUMMARY_COLUMNS,
    POLL_TIMEOUT_MINUTES,
    WATCH_COLUMNS,
    mark_timed_out_watches,
    watches,
)
from rinkline.runtime import cached, checkpoint
from rinkline.sources.batch_log import BatchLog, EventTimeTracker
from rinkline.sources.polls import SCORE_BODY_SCHEMA, parse_valid_polls
from rinkline.sources.schemas import to_ddl
from rinkline.streaming.job import StreamJob

_WATCH_KEY = ["game_id", "first_poll_id"]


class GameCloseout(StreamJob):
    """Tracks watches with one state entry per active game, removed when the game is final or times out.

    Each batch recomputes only the games that were polled or timed out, and writes the watches that changed.
    Watches are derived from the stored polls, so arbitrarily late polls still count. If a late poll merges two
    watches or ends a game earlier, the obsolete watch is written as 'withdrawn'.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        silence_minutes: int = POLL_TIMEOUT_MINUTES,
    ) -> None:
        super().__init__(path, silence_minutes=silence_minutes)
        self.silence_minutes = silence_minutes
        self.clock = EventTimeTracker(spark, f"{path}/clock")
        self.polls = BatchLog(
            spark, f"{path}/polls", f"{to_ddl(POLL_SUMMARY_COLUMNS)}, year int", "year"
        )
        self.watches = BatchLog(
            spark, f"{path}/watches", f"{to_ddl(WATCH_COLUMNS)}, year int", "year"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Return the valid polls, an ID-only row per timed-out game and a timestamp-only row per poll."""
        polls = parse_valid_polls(stream, SCORE_BODY_SCHEMA).selectExpr(
            *(
                "game_pk as game_id",
                "poll_id",
                "unix_micros(polled_at) as at",
                "state <=> 'Final' as is_final",
            ),
            f"{PLAY_COUNT} as plays",
            *(
                f"live_data.linescore.teams.{side}.goals as {side}_goals"
                for side in ("home", "away")
            ),
        )
        # Every poll advances the watermark. Valid polls carry no event-time column, so none is dropped as late.
        watermark = (
            stream.select("polled_at")
            .withWatermark("polled_at", "0 seconds")
            .where("polled_at is null")
        )
        polls_by_game = watermark.unionByName(polls, allowMissingColumns=True).groupBy(
            "game_id"
        )
        update_state = partial(
            _update_timeout_state, self.silence_minutes * MICROS_PER_MINUTE
        )
        events = polls_by_game.applyInPandasWithState(
            update_state,
            to_ddl(POLL_SUMMARY_COLUMNS),
            "last_at bigint",
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
        return events.unionByName(
            stream.selectExpr("unix_micros(polled_at) as at"), allowMissingColumns=True
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(with_columns(batch, year=game_id_year("game_id"))) as events:
            max_event_time, years, game_count = aggregate(
                events,
                [],
                now=f"greatest(max(at), {literal(self.clock.after(batch_id - 1))})",
                years="collect_set(string(year))",
                size="count(distinct game_id)",
            ).first()
            if game_count:
                self.polls.add(batch_id, events.where("poll_id is not null").distinct())
                game_ids = events.select("game_id").dropna().distinct()
                polls, watch_history = (
                    prefilter_by_keys(
                        log.read(lambda year: year in years), game_ids, game_count
                    )
                    for log in (self.polls, self.watches)
                )
                recomputed_watches = checkpoint(
                    watches(
                        polls.select(*POLL_SUMMARY_COLUMNS),
                        max_event_time,
                        self.silence_minutes,
                    )
                )
                changes = _diff_watches(
                    _get_current_watches(watch_history.where(f"batch < {batch_id}")),
                    recomputed_watches,
                )
                self.watches.add(
                    batch_id, with_columns(changes, year=game_id_year("game_id"))
                )
        self.clock.record(batch_id, max_event_time)

    def read(self) -> DataFrame:
        """Return one row per watch. State timeouts have only millisecond precision, so recheck the exact event time."""
        last_batch_id = self.clock.last_batch()
        current_watches = _get_current_watches(
            self.watches.read().where(f"batch <= {last_batch_id}")
        )
        return mark_timed_out_watches(
            current_watches, self.clock.after(last_batch_id), self.silence_minutes
        ).drop("last_at")


def _update_timeout_state(
    silence: int, key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit a game's polls and reset its timeout, or emit an ID-only row if the game has timed out."""
    if state.hasTimedOut:
        state.remove()
        yield pd.DataFrame([dict.fromkeys(POLL_SUMMARY_COLUMNS) | {"game_id": key[0]}])
        return
    (last_polled_at,), is_final = state.getOption or (0,), False
    for polls in batches:
        last_polled_at = max(last_polled_at, int(polls["at"].max()))
        is_final = is_final or polls["is_final"].any()
        yield polls[list(POLL_SUMMARY_COLUMNS)]
    timeout_at_ms = (last_polled_at + silence) // 1000
    if is_final or timeout_at_ms < state.getCurrentWatermarkMs():
        state.remove()
    else:
        state.update((last_polled_at,))
        state.setTimeoutTimestamp(timeout_at_ms)


def _get_current_watches(watch_history: DataFrame) -> DataFrame:
    return (
        last_per_group(watch_history, _WATCH_KEY, ["batch"])
        .where("outcome != 'withdrawn'")
        .select(*WATCH_COLUMNS)
    )


def _diff_watches(before: DataFrame, after: DataFrame) -> DataFrame:
    withdrawn = with_columns(
        before.join(after, _WATCH_KEY, "left_anti"), outcome="'withdrawn'"
    )
    return after.select(*WATCH_COLUMNS).subtract(before).unionByName(withdrawn)
