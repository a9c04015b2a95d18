"""Running totals over the polls and the prediction log.

Duplicates are dropped however late they arrive, so there is no watermark and the state retains every ID seen.
Use the RocksDB state store, as `build_session` does, or the jobs in `bounded_totals` for an unbounded stream.
"""

from pyspark.sql import DataFrame, SparkSession

from rinkline.functions.games import status_label
from rinkline.functions.sql import aggregate, with_columns
from rinkline.operators.evaluation import threshold_metric_aggregates
from rinkline.operators.plays import PLAY_COUNT
from rinkline.operators.skew import deduplicate_rows
from rinkline.sources.polls import STATUS_BODY_SCHEMA, parse_polls
from rinkline.sources.prediction_log import get_labelled_predictions
from rinkline.sources.versioned_table import VersionedTable
from rinkline.streaming.job import RunningTotals


def extract_poll_statuses(polls: DataFrame) -> DataFrame:
    """Return each poll's `status` and number of `plays`. Invalid polls have a null status and zero plays."""
    return with_columns(
        parse_polls(polls, STATUS_BODY_SCHEMA), good="reason is null"
    ).selectExpr(
        "game_pk as game_id",
        "poll_id",
        "polled_at",
        f"if(good, {status_label('state')}, null) as status",
        f"if(good, {PLAY_COUNT}, 0) as plays",
    )


class GameTracker(RunningTotals):
    """Tracks each polled game's status. A game is `active` (needs polling) until a poll first reports it as final."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = """game_id bigint, polls bigint, good_polls bigint, status string, first_final_poll_id bigint,
            active boolean, max_plays int"""
        super().__init__(VersionedTable(spark, path, schema, version=("polls",)))

    def prepare(self, stream: DataFrame) -> DataFrame:
        first_final_expr = "min(if(status = 'FINAL', struct(polled_at, poll_id), null))"
        return aggregate(
            deduplicate_rows(extract_poll_statuses(stream), "poll_id"),
            ["game_id"],
            polls="count(*)",
            good_polls="count(status)",
            status="max(if(status is null, null, struct(polled_at, poll_id, status))).status",
            first_final_poll_id=f"{first_final_expr}.poll_id",
            active=f"{first_final_expr} is null",
            max_plays="max(plays)",
        )


class ModelMonitor(RunningTotals):
    """Running expected goals, accuracy and F1 per model."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "model_name string, shots bigint, goals bigint, xg double, accuracy double, f1 double"
        super().__init__(
            VersionedTable(
                spark,
                path,
                schema,
                version=("shots",),
                key="model_name",
                keyed_by_game=False,
            )
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return aggregate(
            get_labelled_predictions(stream),
            ["model_name"],
            **threshold_metric_aggregates("label", "(1 - label)"),
        )
