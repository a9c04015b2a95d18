"""Shot maps: where on the half rink a team shoots more or less often than the league."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from rinkline.functions.bins import Bins
from rinkline.functions.geometry import GOAL_LINE_X
from rinkline.functions.sql import aggregate, with_columns, literal
from rinkline.operators.histograms import fill_missing_cells

HALF_RINK_LENGTH = 100
MAP_WIDTH = 90
KERNEL_RADIUS_SIGMAS = 4


@dataclass(frozen=True)
class HalfRinkGrid:
    """A grid with cells of `cell_length` by `cell_width` feet. The first row is centred on the goal line."""

    cell_length: int = 4
    cell_width: int = 5

    @property
    def x(self) -> Bins:
        half_cell = self.cell_length // 2
        return Bins(
            -half_cell,
            self.cell_length,
            math.ceil((HALF_RINK_LENGTH + half_cell) / self.cell_length),
        )

    @property
    def y(self) -> Bins:
        return Bins(
            -MAP_WIDTH // 2, self.cell_width, math.ceil(MAP_WIDTH / self.cell_width)
        )


DEFAULT_GRID = HalfRinkGrid()


def project_onto_half_rink(
    shots: DataFrame, grid: HalfRinkGrid = DEFAULT_GRID
) -> DataFrame:
    """Project tidy shots from both ends onto one half rink, dropping shots from behind a goal line.

    `x` is the distance from the goal line and `y` is the lateral offset. Cell indices (`ix`, `iy`) are null off the grid.
    """
    in_bounds_shots = shots.filter(f"abs(coord_x) <= {GOAL_LINE_X}")
    projected_shots = with_columns(
        in_bounds_shots,
        x=f"{GOAL_LINE_X} - abs(coord_x)",
        y="if(coord_x < 0, -coord_y, coord_y)",
    )
    return with_columns(
        projected_shots, ix=grid.x.left_closed("x"), iy=grid.y.left_closed("y")
    )


def aggregate_by_cell(
    projected_shots: DataFrame, by: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Compute built-in or user-defined aggregations for each non-empty cell in each group."""
    on_grid_shots = projected_shots.dropna(subset=["ix", "iy"])
    return on_grid_shots.groupBy(*by, "ix", "iy").agg(
        *(column.alias(name) for name, column in aggregations.items())
    )


def count_shots_by_cell(
    shots: DataFrame, by: Sequence[str], grid: HalfRinkGrid = DEFAULT_GRID
) -> DataFrame:
    """Count the shots in each non-empty cell in each group."""
    return aggregate(
        project_onto_half_rink(shots, grid).dropna(subset=["ix", "iy"]),
        [*by, "ix", "iy"],
        shots="count(*)",
    )


def compute_league_rates(
    projected_shots: DataFrame, grid: HalfRinkGrid = DEFAULT_GRID
) -> DataFrame:
    """Compute the league's average shots per team per game for every cell and year."""
    flagged_shots = with_columns(
        projected_shots,
        opens_game="row_number() over (partition by game_id order by game_id) = 1",
    )
    cells = _compute_dense_cell_counts(
        flagged_shots, ["year"], grid, games="count_if(opens_game)"
    )
    return with_columns(cells, rate="shots / 2 / games")


def compute_excess_rates(
    projected_shots: DataFrame, grid: HalfRinkGrid = DEFAULT_GRID
) -> DataFrame:
    """Compute each team's shots per game minus the league average for every cell and year."""
    # Rows are already partitioned by game, so flagging one row per game counts games without a shuffle.
    game_window = "(partition by game_id order by team)"
    flagged_shots = with_columns(
        projected_shots,
        opens_game=f"row_number() over {game_window} = 1",
        opens_team=f"row_number() over {game_window} = rank() over {game_window}",
    )
    game_count_exprs = {
        "games": "count_if(opens_game)",
        "team_games": "count_if(opens_team)",
    }
    cells = _compute_dense_cell_counts(
        flagged_shots, ["year", "team"], grid, **game_count_exprs
    )
    league_window = "(partition by year, ix, iy)"
    rates = with_columns(
        cells,
        team_rate="shots / team_games",
        league_rate=f"sum(shots) over {league_window} / 2 / sum(games) over {league_window}",
    )
    return with_columns(
        rates.filter("team is not null"), excess="team_rate - league_rate"
    ).drop("games")


def apply_gaussian_smoothing(
    cells: DataFrame,
    by: Sequence[str],
    value_column: str,
    sigma: float,
    grid: HalfRinkGrid = DEFAULT_GRID,
) -> DataFrame:
    """Apply a Gaussian filter with symmetric padding to each group's dense grid, returning it as `smoothed`.

    `sigma` is measured in cells. The kernel is separable, so a 1D convolution is applied along each axis in turn.
    """
    weights = build_gaussian_kernel(sigma)
    smoothed_cells = cells.selectExpr(
        *by, "ix", "iy", f"{value_column} as smoothed"
    ).repartition(*by)
    for axis, other_axis, size in (
        ("ix", "iy", grid.x.count),
        ("iy", "ix", grid.y.count),
    ):
        lines = aggregate(
            smoothed_cells,
            [*by, other_axis],
            line=f"sort_array(collect_list(struct({axis}, smoothed))).smoothed",
        )
        # A line plus its reverse is one period of the symmetric padding, so a single modulo handles both edges.
        exploded_lines = with_columns(
            lines, loop="concat(line, reverse(line))"
        ).selectExpr(
            *by, other_axis, "loop", f"explode(sequence(0, {size - 1})) as {axis}"
        )
        taps = (
            f"{literal(weight)} * loop[pmod({axis} + {offset}, {2 * size})]"
            for offset, weight in weights.items()
        )
        smoothed_cells = exploded_lines.selectExpr(
            *by, "ix", "iy", f"{' + '.join(taps)} as smoothed"
        )
    return smoothed_cells


def build_gaussian_kernel(sigma: float) -> dict[int, float]:
    """Build a 1D Gaussian kernel that maps each offset to its weight, normalised to sum to 1."""
    radius = int(KERNEL_RADIUS_SIGMAS * sigma + 0.5)
    weights = {
        offset: math.exp(-((offset / sigma) ** 2) / 2) if offset else 1.0
        for offset in range(-radius, radius + 1)
    }
    return {
        offset: weight / sum(weights.values()) for offset, weight in weights.items()
    }


def build_shot_maps(
    shots: DataFrame, grid: HalfRinkGrid = DEFAULT_GRID, sigma: float = 1.0
) -> DataFrame:
    """Compute smoothed excess rates per year and team, also normalised to [-1, 1], with each cell's plot coordinates."""
    smoothed_cells = apply_gaussian_smoothing(
        compute_excess_rates(project_onto_half_rink(shots, grid), grid),
        ["year", "team"],
        "excess",
        sigma,
        grid,
    )
    return smoothed_cells.selectExpr(
        "year",
        "team",
        "ix",
        "iy",
        f"if(ix = {grid.x.count - 1}, {GOAL_LINE_X}, {grid.x.midpoint('ix')}) as x_center",
        f"{grid.y.midpoint('iy')} as y_center",
        "smoothed",
        "try_divide(smoothed, max(abs(smoothed)) over (partition by year, team)) as normalized",
    )


def _compute_dense_cell_counts(
    projected_shots: DataFrame,
    by: Sequence[str],
    grid: HalfRinkGrid,
    **total_exprs: str,
) -> DataFrame:
    """Count shots per group and cell, including empty cells, and total each of `total_exprs` over the whole group."""
    num_columns = grid.y.count
    counts = aggregate(
        with_columns(projected_shots, cell=f"ix * {num_columns} + iy"),
        [*by, "cell"],
        shots="count(*)",
        **total_exprs,
    )
    cells = fill_missing_cells(
        counts, by, f"sequence(0, {grid.x.count * num_columns - 1})"
    ).selectExpr(
        *by,
        f"int(cell div {num_columns}) as ix",
        f"cell % {num_columns} as iy",
        "shots",
        *(
            f"sum({name}) over (partition by {', '.join(by)}) as {name}"
            for name in total_exprs
        ),
    )
    return cells.filter("ix is not null")
