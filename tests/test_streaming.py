import pytest
from pyspark.errors import StreamingQueryException

from rinkline.models.registry import load_model
from rinkline.plans import live
from rinkline.sources.tables import read_table, stream_table
from rinkline.streaming import new_shots
from rinkline.streaming.new_shots import IncrementalShotScorer, make_fixed_model_scorer
from rinkline.streaming.snapshots import CorrectedShots
from rinkline.streaming.totals import GameTracker
from tests.builders import REGISTRY, append_rows, make_play, make_poll, make_swap
from tests.comparing import assert_matches_reference_query, values
from tests.messy import make_messy_tables

SHOT, GOAL = make_play("SHOT"), make_play("GOAL")

SOURCE_TABLE_BY_JOB = {
    live.live_shot_scoring: "feed_polls",
    live.live_scoring_with_swaps: "feed_polls",
    live.live_shot_corrections: "feed_polls",
    live.live_xg_board: "feed_polls",
    live.live_game_tracker: "feed_polls",
    live.live_game_closeout: "feed_polls",
    live.live_model_monitor: "prediction_log",
}


@pytest.fixture(scope="module")
def resumed_runs(spark, tables, side_by_side):
    messy_tables = make_messy_tables(seed=2)

    def run_incrementally(job):
        rows = messy_tables[SOURCE_TABLE_BY_JOB[job]]
        data_dir = tables(
            model_registry=REGISTRY, swap_requests=messy_tables["swap_requests"]
        )
        for batch in (rows[::3], rows[1::3], rows[2::3] + rows[::6]):
            append_rows(data_dir, SOURCE_TABLE_BY_JOB[job], batch)
            result_df = job(spark, data_dir, f"{data_dir}/result")
        return result_df, data_dir

    return side_by_side(run_incrementally, SOURCE_TABLE_BY_JOB)


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_JOB)
def test_handles_out_of_order_and_duplicate_records_across_restarts(resumed_runs, job):
    result_df, data_dir = resumed_runs[job].result()
    assert not result_df.isEmpty()
    assert_matches_reference_query(result_df, job.__name__, data_dir)


def test_late_polls_retract_shots_and_finalize_game_earlier(spark, tables, tmp_path):
    data_dir = tables(model_registry=REGISTRY)
    default_model = REGISTRY[0]["model_name"]

    def process_polls(*polls):
        append_rows(data_dir, "feed_polls", polls)
        return values(
            live.live_scoring_with_swaps(spark, data_dir, str(tmp_path)),
            "shot_no",
            "poll_id",
            "model_name",
        )

    assert process_polls(make_poll(3, [SHOT, SHOT])) == [
        (1, 3, default_model),
        (2, 3, default_model),
    ]
    append_rows(data_dir, "swap_requests", [make_swap(1, 4, "linear")])
    assert process_polls(make_poll(5, [GOAL] * 3), make_poll(1, [SHOT])) == [
        (1, 1, default_model),
        (2, 3, default_model),
        (3, 5, "linear"),
    ]
    assert process_polls(make_poll(2, [], state="Final")) == [(1, 1, default_model)]


def test_only_polls_that_advance_game_are_shuffled_and_fully_read(
    spark, tables, tmp_path, monkeypatch
):
    polls = [
        make_poll(1, [SHOT]),
        make_poll(2, [SHOT]),
        make_poll(3, [SHOT, GOAL], state="Final"),
        make_poll(4, [SHOT] * 3),
    ]
    shuffled_rows = []
    distinct_polls = new_shots.distinct_polls
    monkeypatch.setattr(
        new_shots,
        "distinct_polls",
        lambda df: shuffled_rows.extend(df.collect()) or distinct_polls(df),
    )
    IncrementalShotScorer(spark, str(tmp_path), make_fixed_model_scorer(None)).update(
        read_table(spark, tables(feed_polls=polls), "feed_polls")
    )
    assert sorted(row.poll_id for row in shuffled_rows) == [1, 3]


@pytest.mark.parametrize(
    ("make_job", "stored_rows"),
    [
        (
            lambda spark, path, model: IncrementalShotScorer(
                spark, path, make_fixed_model_scorer(model)
            ),
            2,
        ),
        (CorrectedShots, 1),
        (lambda spark, path, model: GameTracker(spark, path), 1),
    ],
)
def test_batch_replay_after_crash_is_idempotent(
    spark, tables, tmp_path, monkeypatch, make_job, stored_rows
):
    data_dir = tables(
        feed_polls=[
            make_poll(1, [SHOT]),
            make_poll(2, [SHOT]),
            make_poll(3, [SHOT, GOAL]),
        ],
        model_registry=REGISTRY,
    )
    job = make_job(
        spark, str(tmp_path), load_model(read_table(spark, data_dir, "model_registry"))
    )
    original_update = job.update

    def update_and_crash(batch_df):
        original_update(batch_df)
        raise OSError("stopped before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(job, "update", update_and_crash)
        job.run(stream_table(spark, data_dir, "feed_polls"))
    job.run(stream_table(spark, data_dir, "feed_polls"))
    assert job.table.history().count() == stored_rows


def test_follow_mode_keeps_query_active(spark, tables, tmp_path):
    job = GameTracker(spark, str(tmp_path))
    query = job.start(
        stream_table(spark, tables(feed_polls=[make_poll(1)]), "feed_polls"),
        follow=True,
    )
    try:
        for _ in range(240):
            if query.awaitTermination(0.25) or query.lastProgress:
                break
        assert query.isActive and values(job.read(), "status", "active") == [
            ("live", True)
        ]
    finally:
        query.stop()
