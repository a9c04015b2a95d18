"""Ingest live games from snapshot files, writing an audit record for each snapshot.

<path>/shots        the scored shots, as stored by `IncrementalShotScorer`
<path>/receipts     whether each snapshot was valid, and whether it showed the game as final
<path>/quarantine   invalid snapshots, with their file name and raw text
"""

from pyspark.sql import DataFrame, SparkSession

from rinkline.functions.games import game_id_year
from rinkline.functions.sql import aggregate, with_columns
from rinkline.operators.ordering import first_per_group
from rinkline.operators.shots import with_shot_count
from rinkline.operators.skew import look_up
from rinkline.runtime import cached
from rinkline.sources.batch_log import BatchLog
from rinkline.sources.polls import SHOT_COUNT_BODY_SCHEMA, parse_polls
from rinkline.streaming.job import StreamJob
from rinkline.streaming.new_shots import IncrementalShotScorer, Scorer

_AUDIT_SCHEMA = "poll_id bigint, game_id bigint, polled_at timestamp, reason string, is_final boolean, year int"
_REJECTED_SCHEMA = (
    "poll_id bigint, game_id bigint, file_name string, text string, reason string"
)
_NEW_SHOT_AGGREGATES = {
    "new_shots": "count(*)",
    "new_goals": "sum(label)",
    "new_xg": "sum(preds_prob)",
}


class SnapshotFileJob(StreamJob):
    """Validates and scores the snapshots streamed by `stream_saved_documents`."""

    def __init__(self, spark: SparkSession, path: str, scorer: Scorer) -> None:
        super().__init__(path)
        self.shots = IncrementalShotScorer(spark, f"{path}/shots", scorer)
        self.receipts = BatchLog(spark, f"{path}/receipts", _AUDIT_SCHEMA, "year")
        self.quarantine = BatchLog(
            spark, f"{path}/quarantine", _REJECTED_SCHEMA, "reason"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Validate snapshots and count their shots in one partial parse. Keep the raw text only for corrupt ones."""
        validated = with_shot_count(
            parse_polls(batch, SHOT_COUNT_BODY_SCHEMA)
        ).selectExpr(
            *(
                "poll_id",
                "game_pk as game_id",
                f"{game_id_year('game_pk')} as year",
                "polled_at",
                "reason",
                "shot_count",
            ),
            "reason is null and state <=> 'Final' as is_final",
            "file_name",
            "if(reason is null, null, coalesce(body, unreadable_line)) as text",
        )
        with cached(validated) as snapshots:
            self.quarantine.add(
                batch_id, snapshots.filter("reason is not null").distinct()
            )
            valid_snapshots = snapshots.filter("reason is null")
            self.shots.advance(
                batch,
                with_columns(
                    valid_snapshots, feed_id="poll_id", fetched_at="polled_at"
                ),
            )
            self.receipts.add(batch_id, snapshots)

    def read(self) -> DataFrame:
        """Return one row per snapshot, with its `outcome` and the shots, goals and expected goals first seen in it.

        A valid copy of a snapshot takes precedence over a corrupt one.
        """
        audit_records = first_per_group(self.receipts.read(), ["poll_id"], ["reason"])
        sort_key = "struct(polled_at, poll_id)"
        first_final_polls = aggregate(
            audit_records.filter("is_final"), ["game_id"], whistle=f"min({sort_key})"
        )
        outcome_expr = f"if(reason is not null, 'rejected', if({sort_key} > whistle, 'after_final', 'followed')) as outcome"
        outcomes = look_up(
            audit_records, first_final_polls, "game_id", ["poll_id"]
        ).selectExpr("poll_id", "game_id", outcome_expr)
        shot_totals = aggregate(self.shots.read(), ["poll_id"], **_NEW_SHOT_AGGREGATES)
        return outcomes.join(shot_totals, "poll_id", "left").fillna(
            0, list(_NEW_SHOT_AGGREGATES)
        )
