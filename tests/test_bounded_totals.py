"""Tests for streaming aggregations that evict old IDs from state while counting each row exactly once."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from rinkline.plans import live
from rinkline.sources.tables import stream_table
from rinkline.sources.versioned_table import VersionedTable
from rinkline.streaming import bounded_totals
from rinkline.streaming.bounded_totals import BoundedGameTracker, BoundedModelMonitor
from tests.builders import (
    GAME_ID,
    append_rows,
    at,
    make_play,
    make_poll,
    prediction,
    make_response,
)
from tests.comparing import assert_matches_reference_query, values

MINUTES_PER_HOUR = 60


def make_logged_prediction(prediction_id, minute, microseconds=0, model="model"):
    return prediction(
        prediction_id,
        0.75,
        1,
        model,
        logged_at=at(minute) + timedelta(microseconds=microseconds),
    )


def run_with_new_rows(job, data_dir, table_name, rows):
    """Append `rows`, restart `job`, and return the total row count across its state operators."""
    append_rows(data_dir, table_name, rows)
    query = job.start(stream_table(job.table.spark, data_dir, table_name))
    query.awaitTermination()
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def find_late_rows(batches, allowed_lateness):
    seen_ids, max_event_time = set(), None
    for batch in batches:
        new_rows_by_id = {
            row["prediction_id"]: row
            for row in batch
            if row["prediction_id"] not in seen_ids
        }
        yield from (
            row
            for row in new_rows_by_id.values()
            if max_event_time and max_event_time - row["logged_at"] > allowed_lateness
        )
        seen_ids.update(new_rows_by_id)
        max_event_time = max(
            filter(None, [max_event_time, *(row["logged_at"] for row in batch)])
        )


def test_state_and_table_versions_stay_bounded_across_batches_and_restarts(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(bounded_totals, "COMPACT_EVERY", 4)
    data_dir = tables()
    job = BoundedModelMonitor(spark, str(tmp_path), MINUTES_PER_HOUR)
    rows = [
        make_logged_prediction(prediction_id, 5 * prediction_id)
        for prediction_id in range(144)
    ]
    assert [
        run_with_new_rows(job, data_dir, "prediction_log", rows[:end])
        for end in (36, 72, 108, 144)
    ] == [24] * 4
    assert job.table.history().count() == 1
    assert_matches_reference_query(job.read(), "bounded_model_monitor", data_dir)


def test_rows_around_lateness_threshold_are_counted_exactly_once(
    spark, tables, tmp_path
):
    data_dir = tables()
    job = BoundedModelMonitor(spark, str(tmp_path), MINUTES_PER_HOUR)
    pre_epoch_row = make_logged_prediction(9, -60 * 365 * 24 * MINUTES_PER_HOUR)
    run_with_new_rows(
        job,
        data_dir,
        "prediction_log",
        [make_logged_prediction(1, MINUTES_PER_HOUR), pre_epoch_row],
    )
    for _ in range(2):
        run_with_new_rows(
            job,
            data_dir,
            "prediction_log",
            [
                make_logged_prediction(2, 0, -1),
                make_logged_prediction(3, 0),
                make_logged_prediction(4, 0, 1),
                pre_epoch_row,
            ]
            * 2,
        )
    assert values(job.read()) == [("model", 5, 5, 3.75, 1.0, 1.0, 1)]
    assert values(job.deliveries.ledger.read().filter("is_late"), "id", "month") == [
        (2, "2021-09")
    ]


def test_out_of_order_rows_match_reference_totals_and_late_counts(
    spark, tables, tmp_path
):
    rng = random.Random(0)
    data_dir = tables()
    lateness_minutes = 20 * 24 * MINUTES_PER_HOUR
    scores = [0.125, 0.5, 0.75, None]
    labels = [0, 0, 1, None]
    rows = [
        prediction(
            prediction_id,
            rng.choice(scores),
            rng.choice(labels),
            rng.choice("abc"),
            logged_at=at(500 * prediction_id),
        )
        for prediction_id in range(400)
    ]
    batches = [rng.choices(rows[:end], k=250) for end in (200, 300, 400)]
    for batch in batches:
        append_rows(data_dir, "prediction_log", batch)
        actual_df = live.bounded_model_monitor(
            spark, data_dir, str(tmp_path), lateness_minutes=lateness_minutes
        )
    assert_matches_reference_query(
        actual_df.drop("late_shots"), "live_model_monitor", data_dir
    )
    late_rows = find_late_rows(batches, timedelta(minutes=lateness_minutes))
    expected = Counter(
        row["model_name"]
        for row in late_rows
        if None not in (row["preds_prob"], row["label"])
    )
    assert (
        len(expected) == 3
        and dict(values(actual_df, "model_name", "late_shots")) == expected
    )


def test_late_polls_update_game_after_state_eviction(spark, tables, tmp_path):
    data_dir = tables()
    job = BoundedGameTracker(spark, str(tmp_path), MINUTES_PER_HOUR)
    next_season_game_id = GAME_ID + 10**6
    polls = [
        make_poll(1, state="Preview"),
        make_poll(5, state="Final"),
        make_response(900, None, next_season_game_id, status=503),
    ]
    assert run_with_new_rows(job, data_dir, "feed_polls", polls) == 1
    late_polls = [
        make_poll(3, [make_play("SHOT")] * 2, state="Final"),
        make_poll(7),
        make_response(8, ""),
    ]
    assert run_with_new_rows(job, data_dir, "feed_polls", polls + late_polls) == 1
    assert values(job.read()) == [
        (GAME_ID, 5, 4, "live", 3, False, 2, 3),
        (next_season_game_id, 1, 0, None, None, True, 0, 0),
    ]
    assert_matches_reference_query(
        job.read().drop("late_polls"), "live_game_tracker", data_dir
    )


def test_partially_written_batch_recovers_without_double_counting(
    spark, tables, tmp_path, monkeypatch
):
    data_dir = tables(
        prediction_log=[
            make_logged_prediction(1, 0, model="a"),
            make_logged_prediction(2, 999, model="b"),
        ]
    )
    original_append = VersionedTable.append

    def append_partially_and_fail(table, df):
        original_append(table, df.filter("model_name = 'a'"))
        raise OSError("stopped before the batch was committed")

    live.bounded_model_monitor(spark, data_dir, str(tmp_path))
    append_rows(
        data_dir,
        "prediction_log",
        [
            make_logged_prediction(3, 998, model="a"),
            make_logged_prediction(4, 1, model="b"),
            make_logged_prediction(5, 997, model="b"),
        ],
    )
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patched.setattr(VersionedTable, "append", append_partially_and_fail)
        live.bounded_model_monitor(spark, data_dir, str(tmp_path))
    actual_df = live.bounded_model_monitor(spark, data_dir, str(tmp_path))
    assert values(actual_df, "model_name", "shots", "late_shots") == [
        ("a", 2, 0),
        ("b", 3, 1),
    ]


@pytest.mark.parametrize(
    ("job", "setting"),
    [
        (live.bounded_model_monitor, "lateness_minutes"),
        (live.live_daily_xg, "grace_days"),
        (live.live_game_closeout, "silence_minutes"),
    ],
)
def test_restart_rejects_changed_time_threshold(
    spark, empty_dir, tmp_path, job, setting
):
    job(spark, empty_dir, str(tmp_path), **{setting: 11})
    with pytest.raises(ValueError, match=f"{setting} 11"):
        job(spark, empty_dir, str(tmp_path), **{setting: 1})
