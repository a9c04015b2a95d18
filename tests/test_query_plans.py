"""Tests for the physical plan properties that keep jobs efficient on large inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, explode, lit

from rinkline.functions.games import PUSHDOWN_ID_PREFIXES
from rinkline.operators.features import with_features
from rinkline.operators.shots import SHOT_COLUMNS, extract_shots
from rinkline.plans import analytics, evaluation, games
from rinkline.plans.inputs import load_archived_games
from rinkline.sources.tables import filter_games


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def list_plan_operators(plan):
    """Return the operator names in a formatted plan, children before parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_features_use_one_shuffle_and_no_python_udfs(spark, sample_dir, plan_of):
    operators = list_plan_operators(
        plan_of(with_features(extract_shots(load_archived_games(spark, sample_dir))))
    )
    assert operators.count("Exchange") == 1 and operators.count("Scan") == 1
    assert not any("Python" in op or "Join" in op for op in operators)


def test_skewed_games_are_deduplicated_before_shuffle_and_plays_exploded_after(
    spark, sample_dir, plan_of
):
    operators = list_plan_operators(
        plan_of(extract_shots(load_archived_games(spark, sample_dir)))
    )
    assert (
        operators.index("WindowGroupLimit")
        < operators.index("Exchange")
        < operators.index("Generate")
    )


def test_play_explode_filter_and_project_share_one_codegen_stage(
    spark, sample_dir, plan_of
):
    shots_df = extract_shots(load_archived_games(spark, sample_dir)).select(
        *SHOT_COLUMNS
    )
    shots_df.collect()
    codegen_pattern = r"\*(\(\d+\)) Project .*\n.*\*\1 Filter .*\n.*\*\1 Generate"
    assert re.search(codegen_pattern, plan_of(shots_df, "simple"))


def test_unused_nested_fields_are_pruned(spark, sample_dir, plan_of):
    (schema,) = re.findall(
        r"ReadSchema: (.*)",
        plan_of(analytics.goal_share_by_distance(spark, sample_dir)),
    )
    assert "coordinates" in schema
    assert not any(
        field in schema for field in ("players", "description", "about", "linescore")
    )


def test_game_id_filter_is_pushed_down(spark, sample_dir, plan_of):
    assert "EqualTo(game_pk,7)" in plan_of(
        extract_shots(load_archived_games(spark, sample_dir, game_id=7))
    )


def test_season_filter_is_pushed_down_and_matches_all_id_prefixes(
    spark, tmp_path, plan_of
):
    prefixes = [0, 1, PUSHDOWN_ID_PREFIXES - 1, PUSHDOWN_ID_PREFIXES, 5000]
    boundary_ids = [
        2017_999999,
        2018_000000,
        2018_999999,
        2019_000000,
        2020_020001,
        2021_000000,
    ]
    ids = [
        prefix * 10**10 + boundary_id
        for prefix in prefixes
        for boundary_id in boundary_ids
    ]
    spark.range(1).select(explode(lit(ids)).alias("game_pk")).write.parquet(
        str(tmp_path / "ids")
    )
    df = spark.read.parquet(str(tmp_path / "ids"))
    for years in ([2018], [2020, 2018], []):
        matched_ids = [row.game_pk for row in filter_games(df, years).collect()]
        assert sorted(matched_ids) == [
            game_id for game_id in ids if game_id // 10**6 % 10**4 in years
        ]
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)", plan_of(filter_games(df, [2018]))
    )
    assert (
        "And(GreaterThanOrEqual(game_pk,2018000000),LessThanOrEqual(game_pk,2018999999))"
        in pushed_filters
    )


@pytest.mark.parametrize(
    "job",
    [
        analytics.team_excess_shot_rates,
        analytics.goal_share_by_distance_and_type,
        analytics.shot_count_histograms,
        games.game_status_board,
        evaluation.calibration_curves,
    ],
)
def test_dense_results_use_one_scan_and_no_joins(spark, sample_dir, plan_of, job):
    operators = list_plan_operators(plan_of(job(spark, sample_dir)))
    assert operators.count("Scan") == 1
    assert not any("Join" in op or "Cartesian" in op for op in operators)


@pytest.mark.parametrize(
    "job", [evaluation.roc_curves, evaluation.rank_bin_gains, games.game_summaries]
)
def test_ranking_avoids_single_partition_shuffle(spark, sample_dir, plan_of, job):
    assert "SinglePartition" not in plan_of(job(spark, sample_dir))


def test_extra_cell_aggregations_do_not_add_scans(spark, sample_dir, plan_of):
    cells_df = analytics.grid_cell_statistics(
        spark, sample_dir, furthest=F.max("x"), mean_offset=avg("y")
    )
    assert list_plan_operators(plan_of(cells_df)).count("Scan") == 1
