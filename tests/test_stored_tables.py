"""Tests for ingesting saved files and polls into tables, and building charts and models from those tables."""

import json
import re
from pathlib import Path

import pytest
from rinkline.plans import analytics, reports, training
from rinkline.sources.versioned_table import VersionedTable
from tests.builders import (
    GAME_ID,
    append_rows,
    at,
    make_feed_body,
    feed,
    make_play,
    make_poll,
)
from tests.comparing import assert_matches_reference_query, values

SHOT = make_play("SHOT", secondaryType="Slap Shot")
GOAL = make_play("GOAL", x=80.0, secondaryType="Slap Shot")
NEXT_SEASON_GAME_ID = GAME_ID + 10**6


def make_bundle_line(source, source_id, minute, body, game_id=GAME_ID):
    saved_at = at(minute).isoformat()
    return json.dumps(
        {
            "source": source,
            "source_id": source_id,
            "game_id": game_id,
            "saved_at": saved_at,
            "body": body,
        }
    )


@pytest.fixture(scope="module")
def saved_dir(tmp_path_factory):
    # The truncated body and the malformed line are synthetic test data.
    input_dir = tmp_path_factory.mktemp("saved")
    lines = [
        make_bundle_line(
            "feed", 1, 5, json.dumps(make_feed_body([SHOT, GOAL, make_play("HIT")]))
        ),
        make_bundle_line("poll", 1, 4, json.dumps(make_feed_body([SHOT]))),
        make_bundle_line("poll", 2, 5, json.dumps(make_feed_body([]))),
        make_bundle_line("poll", 3, 6, '{"gameData": {'),
    ]
    (input_dir / "season.jsonl").write_text(
        "\n".join([*lines, lines[0], '{"source": "fe'])
    )
    (input_dir / f"{NEXT_SEASON_GAME_ID}.json").write_text(
        json.dumps(make_feed_body([GOAL], NEXT_SEASON_GAME_ID), indent=1)
    )
    return str(input_dir)


def test_raises_on_missing_archive_or_overlapping_seasons(spark, empty_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        analytics.shot_type_success(spark, empty_dir, archive_path=str(tmp_path))
    with pytest.raises(ValueError, match="none for both"):
        training.train_base_models(spark, empty_dir, train_years=[2019, 2020])


def test_report_rebuilds_only_season_partitions_changed_by_polls(
    spark, tables, empty_dir, tmp_path
):
    data_dir = tables(
        game_feeds=[feed(1, [SHOT]), feed(2, [SHOT], NEXT_SEASON_GAME_ID)]
    )
    path = str(tmp_path)

    def list_partition_years():
        return sorted(
            partition_dir.name[-4:]
            for partition_dir in tmp_path.glob("*/editions/*/season_year=*")
        )

    reports.publish_season_report(spark, data_dir, path=path)
    append_rows(
        data_dir, "feed_polls", [make_poll(7, [SHOT, GOAL], NEXT_SEASON_GAME_ID)]
    )
    for _ in range(2):
        assert_matches_reference_query(
            reports.publish_season_report(spark, data_dir, path=path),
            "publish_season_report",
            data_dir,
        )
        assert list_partition_years() == ["2018"] * 2 + ["2019"] * 4
    season_df = reports.publish_season_report(
        spark, empty_dir, years=[2019], tidy_path=f"{path}/tidy"
    )
    assert values(season_df.filter("chart = 'shot_type_success'").drop("chart")) == [
        (2019, "Slap Shot", 0, 0, 2, 0.5)
    ]
    append_rows(data_dir, "feed_polls", [make_poll(8, [])])
    assert {
        row.year
        for row in reports.publish_season_report(spark, data_dir, path=path).collect()
    } == {2019}


def test_merges_and_reads_do_not_shuffle_bucketed_table(spark, tmp_path, capsys):
    def make_updates(start_id, version):
        return spark.range(start_id, start_id + 60).selectExpr(
            f"{GAME_ID} + id as game_id", f"{version} as version"
        )

    table = VersionedTable(
        spark, str(tmp_path), "game_id bigint, version int", ("version",)
    )
    for start_id, version in [(0, 2), (30, 3), (50, 1)]:
        table.upsert(make_updates(start_id, version))
    assert values(table.current().groupBy("version").count()) == [
        (1, 20),
        (2, 30),
        (3, 60),
    ]
    updates_df = make_updates(0, 4)
    for df, expected_shuffles in [
        (table.current(), 0),
        (table.newer(updates_df), 1),
        (table.with_stored(updates_df), 1),
    ]:
        df.explain("formatted")
        plan = capsys.readouterr().out
        assert "Bucketed: true" in plan and "ENSURE_REQUIREMENTS" not in plan
        assert (
            len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
            == expected_shuffles
        )


def test_bucket_count_is_preserved_across_sessions_with_different_shuffle_partitions(
    spark, tmp_path
):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "7")
    for version, session in enumerate([spark, new_session]):
        table = VersionedTable(
            session,
            str(tmp_path),
            "name string, version int",
            ("version",),
            "name",
            False,
        )
        table.upsert(
            session.range(40).selectExpr("string(id) as name", f"{version} as version")
        )
    table.compact()
    assert (
        values(table.history().groupBy("version").count()) == [(1, 40)]
        and len(table.history().inputFiles()) == 3
    )
