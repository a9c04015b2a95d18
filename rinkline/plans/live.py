"""Streaming jobs for live games.

Each job processes all available input into the table at `path` and returns that table. Rerunning with the same
`path` resumes where the previous run stopped. With `follow`, the job keeps running on a one-minute trigger.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rinkline.models.registry import RegisteredModel, load_model
from rinkline.operators.watches import POLL_TIMEOUT_MINUTES
from rinkline.runtime import resolve_output_dir
from rinkline.sources.saved_feeds import TEXT_BYTES_PER_CORE, stream_saved_documents
from rinkline.sources.tables import read_table, stream_table
from rinkline.streaming.bounded_totals import BoundedGameTracker, BoundedModelMonitor
from rinkline.streaming.closeout import GameCloseout
from rinkline.streaming.daily_books import GRACE_DAYS, DailyTotals
from rinkline.streaming.first_deliveries import LATENESS_MINUTES
from rinkline.streaming.job import VersionedTableJob
from rinkline.streaming.new_shots import (
    IncrementalShotScorer,
    make_fixed_model_scorer,
    make_active_model_scorer,
)
from rinkline.streaming.saved_snapshots import SnapshotFileJob
from rinkline.streaming.season_counts import SeasonCounts
from rinkline.streaming.snapshots import CorrectedShots, Scoreboard
from rinkline.streaming.totals import GameTracker, ModelMonitor


def live_shot_scoring(
    spark: SparkSession, data_dir: str, path: str | None = None, follow: bool = False
) -> DataFrame:
    """Score each new shot once with the default model, until its game is final."""
    model = _load_default_model(spark, data_dir)
    job = IncrementalShotScorer(
        spark,
        resolve_output_dir(spark, "live-shots", path),
        make_fixed_model_scorer(model),
    )
    shots = _run_with_model(model, job, spark, data_dir, follow)
    return shots.select(
        "game_id",
        "shot_no",
        "poll_id",
        "event_idx",
        "team",
        "preds_prob",
        "prediction",
        "label",
    )


def live_scoring_with_swaps(
    spark: SparkSession, data_dir: str, path: str | None = None, follow: bool = False
) -> DataFrame:
    """Score each new shot once with the model active at the time, hot-swapping models without a restart."""
    scorer = make_active_model_scorer(
        partial(read_table, spark, data_dir, "swap_requests"),
        partial(read_table, spark, data_dir, "model_registry"),
    )
    job = IncrementalShotScorer(
        spark, resolve_output_dir(spark, "live-swapped-shots", path), scorer
    )
    shots = job.run(stream_table(spark, data_dir, "feed_polls"), follow)
    return shots.select(
        "game_id",
        "shot_no",
        "poll_id",
        "model_name",
        "model_version",
        "preds_prob",
        "label",
    )


def live_shot_corrections(
    spark: SparkSession, data_dir: str, path: str | None = None, follow: bool = False
) -> DataFrame:
    """Sync each game's scored shots with its latest poll, applying the official scorers' corrections."""
    model = _load_default_model(spark, data_dir)
    job = CorrectedShots(
        spark, resolve_output_dir(spark, "corrected-shots", path), model
    )
    return _run_with_model(model, job, spark, data_dir, follow)


def live_xg_board(
    spark: SparkSession, data_dir: str, path: str | None = None, follow: bool = False
) -> DataFrame:
    """Maintain a scoreboard of expected and actual goals, period and time remaining for each tracked game."""
    model = _load_default_model(spark, data_dir)
    job = Scoreboard(spark, resolve_output_dir(spark, "live-board", path), model)
    return _run_with_model(model, job, spark, data_dir, follow)


def live_game_tracker(
    spark: SparkSession, data_dir: str, path: str | None = None, follow: bool = False
) -> DataFrame:
    """Track each polled game's status (preview, live or final) and flag games that still need polling."""
    job = GameTracker(spark, resolve_output_dir(spark, "game-tracker", path))
    return job.run(stream_table(spark, data_dir, "feed_polls"), follow)


def live_model_monitor(
    spark: SparkSession, data_dir: str, path: str | None = None, follow: bool = False
) -> DataFrame:
    """Update cumulative expected goals, accuracy and F1 per model as predictions are logged."""
    job = ModelMonitor(spark, resolve_output_dir(spark, "model-monitor", path))
    return job.run(stream_table(spark, data_dir, "prediction_log"), follow)


def bounded_game_tracker(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    follow: bool = False,
    lateness_minutes: int = LATENESS_MINUTES,
) -> DataFrame:
    """Track games like `live_game_tracker`, retaining state only for recent polls so the job can run indefinitely.

    A poll that first arrives more than `lateness_minutes` behind the latest poll is still counted once,
    and is also included in `late_polls`.
    """
    job = BoundedGameTracker(
        spark, resolve_output_dir(spark, "bounded-game-tracker", path), lateness_minutes
    )
    return job.run(stream_table(spark, data_dir, "feed_polls"), follow)


def bounded_model_monitor(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    follow: bool = False,
    lateness_minutes: int = LATENESS_MINUTES,
) -> DataFrame:
    """Monitor models like `live_model_monitor`, retaining state only for recent rows so the job can run indefinitely.

    A row that first arrives more than `lateness_minutes` behind the latest row is still counted once,
    and is also included in `late_shots`.
    """
    job = BoundedModelMonitor(
        spark,
        resolve_output_dir(spark, "bounded-model-monitor", path),
        lateness_minutes,
    )
    return job.run(stream_table(spark, data_dir, "prediction_log"), follow)


def live_daily_xg(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    follow: bool = False,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Aggregate logged predictions into expected and actual goals per model and UTC day.

    A day's state is evicted `grace_days` after the day ends. Rows that arrive later are still counted once,
    and are also included in `late_shots`.
    """
    job = DailyTotals(spark, resolve_output_dir(spark, "daily-xg", path), grace_days)
    return job.run(stream_table(spark, data_dir, "prediction_log"), follow)


def live_game_closeout(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    follow: bool = False,
    silence_minutes: int = POLL_TIMEOUT_MINUTES,
) -> DataFrame:
    """Stop tracking games that are final or have timed out, and emit each polling session once with its last score."""
    job = GameCloseout(
        spark, resolve_output_dir(spark, "game-closeout", path), silence_minutes
    )
    return job.run(stream_table(spark, data_dir, "feed_polls"), follow)


def follow_saved_snapshots(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    follow: bool = False,
    snapshots_path: str | None = None,
) -> DataFrame:
    """Stream JSON snapshots from a directory, scoring each new shot once and recording each snapshot's status.

    `snapshots_path` defaults to `snapshots` under `data_dir`. Snapshots are marked 'followed' up to the game's first
    final snapshot and 'after_final' afterwards; corrupt ones are 'rejected' and quarantined. If no usable model
    exists, statuses are written to a subdirectory so that a later run can still score the shots.
    """
    model = _load_default_model(spark, data_dir)
    path = resolve_output_dir(spark, "followed-snapshots", path)
    job = SnapshotFileJob(
        spark, path if model else f"{path}/unscored", make_fixed_model_scorer(model)
    )
    max_batch_bytes = TEXT_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return job.run(
        stream_saved_documents(
            spark, snapshots_path or f"{data_dir}/snapshots", max_batch_bytes
        ),
        follow,
    )


def live_season_counts(
    spark: SparkSession, data_dir: str, path: str | None = None, follow: bool = False
) -> DataFrame:
    """Incrementally update approximate yearly counts of distinct games and shooters, per team and league-wide."""
    job = SeasonCounts(spark, resolve_output_dir(spark, "season-counts", path))
    return job.run(stream_table(spark, data_dir, "game_feeds"), follow)


def _load_default_model(spark: SparkSession, data_dir: str) -> RegisteredModel | None:
    return load_model(read_table(spark, data_dir, "model_registry"))


def _run_with_model(
    model: RegisteredModel | None,
    job: VersionedTableJob,
    spark: SparkSession,
    data_dir: str,
    follow: bool,
) -> DataFrame:
    """Run `job` on the poll stream, or return its existing output if there is no usable model.

    Without a model, polls are left unconsumed so that a later run can still score them.
    """
    return (
        job.run(stream_table(spark, data_dir, "feed_polls"), follow)
        if model
        else job.read()
    )
