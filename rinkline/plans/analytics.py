"""Jobs that build the tables for the season charts and shot maps, for all seasons or the selected `years`.

If `archive_path` is set, a job reads that archive instead of `game_feeds`, pruning partitions to the selected years.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr

from rinkline.functions.geometry import distance
from rinkline.functions.sql import aggregate, with_columns
from rinkline.operators.features import (
    SHOT_TYPES,
    TEST_YEARS,
    TRAIN_YEARS,
    with_shot_geometry,
    with_label_and_split,
)
from rinkline.operators.histograms import (
    compute_class_balance,
    compute_distance_and_angle_histograms,
    goal_rates,
    compute_goal_share_by_net_distance,
    compute_joint_histogram,
    compute_success_by_shot_type,
)
from rinkline.operators.shot_maps import (
    HalfRinkGrid,
    aggregate_by_cell,
    compute_excess_rates,
    project_onto_half_rink,
    compute_league_rates,
    build_shot_maps,
)
from rinkline.operators.shots import extract_shots
from rinkline.operators.sketches import estimate_season_counts, build_season_sketches
from rinkline.operators.tidy import tidy_shots
from rinkline.plans.inputs import Years, load_archived_games
from rinkline.runtime import resolve_output_dir
from rinkline.sources.folders import write_table

# The last two encoded shot types are too rare to chart.
CHARTED_SHOT_TYPES = SHOT_TYPES[:-2]
MIN_ATTEMPTS = 30


def team_shot_maps(
    spark: SparkSession,
    data_dir: str,
    years: Years = None,
    cell_length: int = 4,
    cell_width: int = 5,
    sigma: float = 1.0,
    path: str | None = None,
    archive_path: str | None = None,
) -> DataFrame:
    """Write each team's smoothed, normalised excess shot rate over the league average, partitioned by year."""
    shots = _load_season_shots(spark, data_dir, years, archive_path)
    shot_maps = build_shot_maps(shots, HalfRinkGrid(cell_length, cell_width), sigma)
    return write_table(
        shot_maps, resolve_output_dir(spark, "shot-maps", path), ["year"]
    )


def league_shot_rate_grid(
    spark: SparkSession,
    data_dir: str,
    years: Years = None,
    archive_path: str | None = None,
) -> DataFrame:
    """Compute the league's average shots per team per game for each half-rink cell and year."""
    return compute_league_rates(
        project_onto_half_rink(_load_season_shots(spark, data_dir, years, archive_path))
    )


def team_excess_shot_rates(
    spark: SparkSession,
    data_dir: str,
    years: Years = None,
    archive_path: str | None = None,
) -> DataFrame:
    """Compute each team's shots per game minus the league average for each half-rink cell and year."""
    return compute_excess_rates(
        project_onto_half_rink(_load_season_shots(spark, data_dir, years, archive_path))
    )


def grid_cell_statistics(
    spark: SparkSession,
    data_dir: str,
    years: Years = None,
    archive_path: str | None = None,
    over_spots: Mapping[str, Column] | None = None,
    **further_statistics: Column,
) -> DataFrame:
    """Compute goal share, distinct shooters, median distance and any extra built-in aggregates per half-rink cell.

    Pass pandas aggregates in `over_spots`. They load a whole cell in one task, so their input is pre-aggregated to
    `shots` and `goals` per location (`x`, `y`). Coordinates are in whole feet, so each cell has only a few locations.
    """
    projected_shots = project_onto_half_rink(
        _load_season_shots(spark, data_dir, years, archive_path)
    )
    cells = aggregate_by_cell(
        projected_shots,
        ["year"],
        shots=count("*"),
        goal_share=expr("avg(int(event_type = 'Goal'))"),
        shooters=count_distinct("shooter"),
        # The exact median keeps a count per distinct value; whole-foot coordinates limit these to a few per cell.
        median_distance=expr(f"median({distance('x', 'y')})"),
        **further_statistics,
    )
    if not over_spots:
        return cells
    location_counts = aggregate(
        projected_shots,
        ["year", "ix", "iy", "x", "y"],
        shots="count(*)",
        goals="count_if(event_type = 'Goal')",
    )
    return cells.join(
        aggregate_by_cell(location_counts, ["year"], **over_spots), ["year", "ix", "iy"]
    )


def team_game_counts(
    spark: SparkSession,
    data_dir: str,
    years: Years = None,
    archive_path: str | None = None,
) -> DataFrame:
    """Compute exact team and league game counts per year, the denominators of the shot map rates."""
    shots = _load_season_shots(spark, data_dir, years, archive_path)
    team_games = aggregate(shots, ["game_id", "year", "team"], shots="count(*)")
    flagged_games = with_columns(
        team_games,
        opens_game="row_number() over (partition by game_id order by team) = 1",
    )
    team_totals = aggregate(
        flagged_games,
        ["year", "team"],
        shots="sum(shots)",
        team_games="count(*)",
        games="count_if(opens_game)",
    )
    return (
        with_columns(team_totals, league_games="sum(games) over (partition by year)")
        .where("team is not null")
        .drop("games")
    )


def team_game_counts_approx(
    spark: SparkSession,
    data_dir: str,
    years: Years = None,
    archive_path: str | None = None,
) -> DataFrame:
    """Estimate team and league game counts per year from HyperLogLog sketches, with about 1% error."""
    estimates = estimate_season_counts(
        build_season_sketches(_load_season_shots(spark, data_dir, years, archive_path))
    )
    return estimates.select("year", "team", "shots", "team_games", "league_games")


def shot_type_success(
    spark: SparkSession,
    data_dir: str,
    years: Years = None,
    archive_path: str | None = None,
) -> DataFrame:
    """Compute attempts, goals and success rate per shot type and year."""
    return compute_success_by_shot_type(
        _load_season_shots(spark, data_dir, years, archive_path), ["year"]
    )


def goal_share_by_distance(
    spark: SparkSession,
    data_dir: str,
    years: Years = None,
    archive_path: str | None = None,
) -> DataFrame:
    """Compute goal share by distance to the nearest net, per year."""
    return compute_goal_share_by_net_distance(
        _load_season_shots(spark, data_dir, years, archive_path), ["year"]
    )


def goal_share_by_distance_and_type(
    spark: SparkSession,
    data_dir: str,
    years: Years = None,
    min_attempts: int = MIN_ATTEMPTS,
    archive_path: str | None = None,
) -> DataFrame:
    """Compute goal share by distance and shot type, per year, suppressing it for bins with too few attempts."""
    shots = _load_season_shots(spark, data_dir, years, archive_path)
    return compute_goal_share_by_net_distance(
        shots, ["year"], CHARTED_SHOT_TYPES, min_attempts
    )


def shot_count_histograms(
    spark: SparkSession,
    data_dir: str,
    years: Years = None,
    archive_path: str | None = None,
) -> DataFrame:
    """Count goals and non-goals by shot distance and by shot angle."""
    shots = _load_shot_geometry(spark, data_dir, years, archive_path)
    return compute_distance_and_angle_histograms(
        shots, no_goals="event_type = 'SHOT'", goals="event_type = 'GOAL'"
    )


def distance_angle_histogram(
    spark: SparkSession,
    data_dir: str,
    years: Years = None,
    archive_path: str | None = None,
) -> DataFrame:
    """Compute the joint distance-angle histogram of goals and non-goals, with both marginals."""
    return compute_joint_histogram(
        _load_shot_geometry(spark, data_dir, years, archive_path)
    )


def goal_rate_curves(
    spark: SparkSession,
    data_dir: str,
    years: Years = None,
    archive_path: str | None = None,
) -> DataFrame:
    """Compute the goal rate by shot distance and by shot angle."""
    return goal_rates(_load_shot_geometry(spark, data_dir, years, archive_path))


def empty_net_goal_histograms(
    spark: SparkSession,
    data_dir: str,
    years: Years = None,
    archive_path: str | None = None,
) -> DataFrame:
    """Count empty-net and non-empty-net goals by distance and by angle, to reveal implausible long-range goals."""
    goals = _load_shot_geometry(spark, data_dir, years, archive_path).where(
        "event_type = 'GOAL'"
    )
    return compute_distance_and_angle_histograms(
        goals, empty_net_goals="empty_net", guarded_goals="empty_net is not true"
    )


def season_split_balance(
    spark: SparkSession,
    data_dir: str,
    train_years: Sequence[int] = TRAIN_YEARS,
    test_years: Sequence[int] = TEST_YEARS,
    archive_path: str | None = None,
) -> DataFrame:
    """Compute the size and class balance of the training set and both test sets."""
    shots = extract_shots(
        load_archived_games(spark, data_dir, archive_path=archive_path)
    )
    return compute_class_balance(
        with_label_and_split(shots, train_years, test_years), ["split"]
    )


def _load_season_shots(
    spark: SparkSession, data_dir: str, years: Years, archive_path: str | None
) -> DataFrame:
    return tidy_shots(
        load_archived_games(spark, data_dir, years, archive_path=archive_path).where(
            "year is not null"
        )
    )


def _load_shot_geometry(
    spark: SparkSession, data_dir: str, years: Years, archive_path: str | None
) -> DataFrame:
    shots = with_shot_geometry(
        extract_shots(
            load_archived_games(spark, data_dir, years, archive_path=archive_path)
        )
    )
    return shots.select("event_type", "empty_net", "shot_distance", "shot_angle")
