"""Approximate distinct counts of games and shooters per season and team, using HyperLogLog sketches.

A sketch takes at most a few kilobytes. Sketches are mergeable and their union is idempotent, so stored
sketches can be updated incrementally without rescanning old shots or deduplicating the input.
"""

from pyspark.sql import DataFrame

from rinkline.functions.sql import aggregate

# 2^14 registers have a standard error of 0.8%, and counts up to about a thousand are nearly always exact.
REGISTER_BITS = 14
SKETCH_SCHEMA = "year int, team string, shots bigint, games binary, shooters binary"

_SKETCH_SOURCE_COLUMNS = {"games": "game_id", "shooters": "shooter"}


def build_season_sketches(shots: DataFrame) -> DataFrame:
    """Count tidy shots and build `games` and `shooters` sketches per year and team, including null teams."""
    sketch_exprs = {
        name: f"hll_sketch_agg({column}, {REGISTER_BITS})"
        for name, column in _SKETCH_SOURCE_COLUMNS.items()
    }
    return aggregate(
        shots.filter("year is not null"),
        ["year", "team"],
        shots="count(*)",
        **sketch_exprs,
    )


def estimate_season_counts(sketches: DataFrame) -> DataFrame:
    """Merge `build_season_sketches` outputs into yearly estimates for each non-null team, alongside the league's."""
    union_exprs = {name: f"hll_union_agg({name})" for name in _SKETCH_SOURCE_COLUMNS}
    team_sketches = aggregate(
        sketches, ["year", "team"], shots="sum(shots)", **union_exprs
    )
    league_estimates = aggregate(team_sketches, ["year"], **union_exprs).selectExpr(
        "year", *_estimate_exprs("league")
    )
    return (
        team_sketches.filter("team is not null")
        .selectExpr("year", "team", "shots", *_estimate_exprs("team"))
        .join(league_estimates, "year")
    )


def _estimate_exprs(prefix: str) -> list[str]:
    """Build the estimate expressions. The self-union makes each sketch's estimate independent of update order."""
    return [
        f"hll_sketch_estimate(hll_union({name}, {name})) as {prefix}_{name}"
        for name in _SKETCH_SOURCE_COLUMNS
    ]
