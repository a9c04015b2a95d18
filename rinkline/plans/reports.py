"""Season-level reporting jobs: chart tables and data completeness profiles."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rinkline.functions.games import game_id_year
from rinkline.functions.sql import aggregate, literal, filter_by_values
from rinkline.operators.features import FEATURE_COLUMNS, with_features
from rinkline.operators.histograms import (
    compute_goal_share_by_net_distance,
    compute_success_by_shot_type,
)
from rinkline.operators.shot_maps import count_shots_by_cell, build_shot_maps
from rinkline.operators.shots import SHOT_COLUMNS, extract_shots, imputation_expressions
from rinkline.operators.tidy import TIDY_COLUMNS, tidy_shots
from rinkline.plans.analytics import CHARTED_SHOT_TYPES, MIN_ATTEMPTS
from rinkline.plans.inputs import (
    Years,
    load_archived_games,
    open_existing_archive,
    refresh_archive,
    usual_shot_type,
)
from rinkline.runtime import collect_parameters, resolve_output_dir
from rinkline.sources.kept_tables import VERSION_COLUMNS, read_stored_games
from rinkline.sources.versioned_table import VersionedTable
from rinkline.sources.yearly_table import MAX_YEARS, YearlyTable

CHART_COLUMNS = {
    "year": "int",
    "chart": "string",
    "series": "string",
    "x": "int",
    "y": "int",
    "attempts": "bigint",
    "value": "double",
}


def publish_season_report(
    spark: SparkSession,
    data_dir: str,
    years: Years = None,
    path: str | None = None,
    archive_path: str | None = None,
    tidy_path: str | None = None,
) -> DataFrame:
    """Upsert newly polled games into the archive, then refresh the tidy shot and chart tables.

    The tables are stored in `archive`, `tidy` and `charts` under `path`, and reruns rebuild only the years that
    changed. If `archive_path` or `tidy_path` is given, that table is used as input without being refreshed.
    """
    path = resolve_output_dir(spark, "season-report", path)
    tidy_table = YearlyTable(spark, tidy_path or f"{path}/tidy", TIDY_COLUMNS)
    if archive_path and not tidy_path:
        _refresh_tidy_table(
            tidy_table, open_existing_archive(spark, archive_path), years
        )
    elif not tidy_path:
        _refresh_tidy_table(
            tidy_table,
            refresh_archive(spark, data_dir, f"{path}/archive", years),
            years,
        )
    chart_table = YearlyTable(spark, f"{path}/charts", CHART_COLUMNS)
    chart_table.refresh(
        tidy_table.stamps(years),
        lambda stale_years: build_season_charts(tidy_table.read(stale_years)),
    )
    return chart_table.read(years)


def build_season_charts(shots: DataFrame) -> DataFrame:
    """Build one long-format table of success rates by shot type, goal shares by distance and type, and team shot maps."""
    shares_by_type = compute_goal_share_by_net_distance(
        shots, ["year"], CHARTED_SHOT_TYPES, MIN_ATTEMPTS
    )
    shot_maps = build_shot_maps(shots).join(
        count_shots_by_cell(shots, ["year", "team"]),
        ["year", "team", "ix", "iy"],
        "left",
    )
    share_exprs = ("bin_lo", "0", "attempts", "goal_share")
    charts = {
        "shot_type_success": (
            compute_success_by_shot_type(shots, ["year"]),
            "shot_type",
            "0",
            "0",
            "total",
            "success_rate",
        ),
        "goal_share_by_distance": (
            compute_goal_share_by_net_distance(shots, ["year"]),
            "''",
            *share_exprs,
        ),
        "goal_share_by_distance_and_type": (shares_by_type, "shot_type", *share_exprs),
        "team_shot_maps": (
            shot_maps,
            "team",
            "ix",
            "iy",
            "coalesce(shots, 0)",
            "normalized",
        ),
    }
    chart_dfs = (
        df.selectExpr("year", literal(name), *exprs)
        for name, (df, *exprs) in charts.items()
    )
    return reduce(DataFrame.union, chart_dfs).toDF(*CHART_COLUMNS)


def shot_data_profile(
    spark: SparkSession,
    data_dir: str,
    years: Years = None,
    archive_path: str | None = None,
) -> DataFrame:
    """Report non-null counts and null rates per season and shot column at the raw, clean and feature stages."""
    imputation_exprs = imputation_expressions(
        usual_shot_type(spark, data_dir, archive_path)
    )
    stages = {
        "raw": {name: name for name in SHOT_COLUMNS},
        "clean": {name: imputation_exprs.get(name, name) for name in SHOT_COLUMNS},
        "features": {
            name: imputation_exprs.get(name, name) for name in FEATURE_COLUMNS
        },
    }
    counts_sql = ", ".join(
        f"struct('{stage}' as stage, '{name}' as column_name, count({expr}) as filled)"
        for stage, columns in stages.items()
        for name, expr in columns.items()
    )
    shots = with_features(
        extract_shots(
            load_archived_games(spark, data_dir, years, archive_path=archive_path)
        )
    )
    season_counts = aggregate(
        shots, ["season"], shots="count(*)", counts=f"array({counts_sql})"
    )
    return season_counts.selectExpr(
        "coalesce(season, 'unknown') as season", "shots", "inline(counts)"
    ).selectExpr(
        "season",
        "stage",
        "column_name",
        "shots",
        "filled",
        "(shots - filled) / shots as missing_share",
    )


def _refresh_tidy_table(
    tidy_table: YearlyTable, archive: VersionedTable, years: Years
) -> None:
    """Rebuild the years of the tidy table whose archived feeds have changed.

    Each year's `stamp` is a fingerprint of its current feed versions, so change detection reads no play data.
    """
    games = filter_by_values(
        read_stored_games(archive, years).filter("year is not null"), year=years
    )
    summary = aggregate(
        games,
        ["year"],
        stamp=f"concat_ws('/', count(*), bit_xor(xxhash64(game_id, {', '.join(VERSION_COLUMNS)})))",
        folders=f"collect_set({game_id_year('game_id')})",
    )
    summary_by_year = {
        row.year: row for row in collect_parameters(summary, MAX_YEARS, "years")
    }

    def build_tidy_shots(stale_years: list[int]) -> DataFrame:
        return tidy_shots(
            read_stored_games(
                archive,
                sorted(
                    {
                        partition
                        for year in stale_years
                        for partition in summary_by_year[year].folders
                    }
                ),
            )
        )

    tidy_table.refresh(
        {year: row.stamp for year, row in summary_by_year.items()}, build_tidy_shots
    )
