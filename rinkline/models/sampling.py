"""Random splits, folds and resampling of the model matrix. All are deterministic and independent of row order."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rinkline.functions.randomness import seeded_hash, uniform
from rinkline.functions.sql import aggregate, with_columns, literal
from rinkline.operators.features import ALL_FEATURES
from rinkline.operators.neighbours import NUM_PROBES, find_nearest_neighbours
from rinkline.operators.ordering import with_group_position
from rinkline.operators.plays import PLAY_KEY
from rinkline.operators.skew import look_up
from rinkline.runtime import checkpoint, collect_parameters

VALIDATION_FRACTION = 0.1
NUM_NEIGHBOURS = 4
NUM_SAMPLING_BUCKETS = 256
# Target ratios of non-goals to goals after oversampling and after the subsequent undersampling.
OVERSAMPLED_ODDS = 5
UNDERSAMPLED_ODDS = 2.5


class ClassCounts(NamedTuple):
    goals: int
    non_goals: int


def count_classes(rows: DataFrame) -> ClassCounts:
    return ClassCounts(
        *aggregate(
            rows, [], goals="count_if(label = 1)", non_goals="count_if(label = 0)"
        ).first()
    )


def in_minutes(feature: str) -> str:
    """Return SQL for a feature with game time converted to minutes; in seconds it would dominate the distance metric."""
    return f"{feature} / 60" if feature == "game_seconds" else feature


def holdout_predicate(
    fraction: float = VALIDATION_FRACTION, salt: str = "validation", seed: int = 0
) -> str:
    """Return a SQL predicate that selects each shot with probability `fraction`."""
    return f"({uniform(PLAY_KEY, salt, seed)} < {fraction}D)"


def nonempty_holdout_predicate(
    rows: DataFrame, salt: str, fraction: float = VALIDATION_FRACTION
) -> str:
    """Like `holdout_predicate`, but given two or more `rows`, always include the lowest draw and exclude the highest."""
    draw_expr = uniform(PLAY_KEY, salt)
    min_draw, max_draw = aggregate(
        rows, [], lowest=f"min({draw_expr})", highest=f"max({draw_expr})"
    ).first()
    return f"({draw_expr} <= {literal(max(fraction, min_draw))} and {draw_expr} < {literal(max_draw)})"


def downsample(rows: DataFrame, max_rows: int | None) -> DataFrame:
    """Return a random sample of about `max_rows` rows, or all `rows` if the limit is unset or not exceeded."""
    if not max_rows:
        return rows
    return rows.filter(f"{uniform(PLAY_KEY, 'thinning')} * {rows.count()} < {max_rows}")


def assign_stratified_folds(
    rows: DataFrame, num_folds: int, seed: int = 0
) -> DataFrame:
    """Shuffle each class and assign `fold` round-robin, so every class is spread evenly across the folds."""
    shuffled_df = with_group_position(
        with_columns(rows, draw=seeded_hash(PLAY_KEY, "folds", seed)),
        ["label"],
        ["draw", *PLAY_KEY],
    )
    return shuffled_df.selectExpr(*rows.columns, f"int(position % {num_folds}) as fold")


def sample(rows: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample `size` rows uniformly without replacement."""
    return rows.orderBy(expr(seeded_hash(PLAY_KEY, "sample", seed)), *PLAY_KEY).limit(
        size
    )


def undersample(
    rows: DataFrame, odds: float = UNDERSAMPLED_ODDS, seed: int = 0
) -> DataFrame:
    """Keep all goals and exactly `odds` random non-goals per goal, or all non-goals if there are too few.

    Non-goals are bucketed at random. Whole buckets are kept up to the quota, so only the boundary bucket is sorted.
    """
    bucketed_df = with_columns(
        with_columns(rows, draw=uniform(PLAY_KEY, "undersampling", seed)),
        lot=f"int(draw * {NUM_SAMPLING_BUCKETS})",
    )
    bucket_counts_df = aggregate(
        bucketed_df,
        ["lot"],
        goals="count_if(label = 1)",
        non_goals="count_if(label = 0)",
    )
    buckets = sorted(collect_parameters(bucket_counts_df, NUM_SAMPLING_BUCKETS, "lots"))
    remaining_quota = int(odds * sum(bucket.goals for bucket in buckets))
    for bucket_id, _, non_goals in buckets:
        if non_goals > remaining_quota:
            boundary_df = with_group_position(
                bucketed_df.filter(f"label = 0 and lot = {bucket_id}"),
                ["label"],
                ["draw", *PLAY_KEY],
            )
            retained_df = bucketed_df.filter(f"label = 1 or lot < {bucket_id}").select(
                *rows.columns
            )
            return retained_df.unionByName(
                boundary_df.filter(f"position < {remaining_quota}").select(
                    *rows.columns
                )
            )
        remaining_quota -= non_goals
    return rows


def find_goal_neighbours(
    rows: DataFrame, neighbours: int = NUM_NEIGHBOURS, probes: int | None = NUM_PROBES
) -> DataFrame:
    """Find each goal's nearest goals over all features; see `find_nearest_neighbours` for the columns and `probes`."""
    coordinates = [in_minutes(name) for name in ALL_FEATURES]
    probes = probes and max(probes, 2 * neighbours)
    return find_nearest_neighbours(
        rows.filter("label = 1"), PLAY_KEY, coordinates, neighbours, probes=probes
    )


def synthetic_goals(
    rows: DataFrame,
    neighbours: int = NUM_NEIGHBOURS,
    odds: int = OVERSAMPLED_ODDS,
    seed: int = 0,
    probes: int | None = NUM_PROBES,
) -> DataFrame:
    """Generate the synthetic goals needed to reach one goal per `odds` non-goals, using SMOTE (Chawla et al. 2002).

    Each is interpolated by a random fraction `step` from a random goal `id` towards a random nearest `neighbour`.
    """
    class_counts = count_classes(rows)
    num_synthetic = (
        max(class_counts.non_goals // odds - class_counts.goals, 0)
        if class_counts.goals >= 2
        else 0
    )
    draws_df = rows.sparkSession.range(1, num_synthetic + 1).selectExpr(
        "id as sample_no",
        f"floor({uniform(['id'], 'source goal', seed)} * {class_counts.goals}) as position",
        f"1 + int({uniform(['id'], 'neighbour', seed)} * {min(neighbours, class_counts.goals - 1)}) as neighbour_no",
        f"{uniform(['id'], 'step', seed)} as step",
    )
    goals_df = rows.filter("label = 1").selectExpr(
        "label",
        f"struct({', '.join(PLAY_KEY)}) as id",
        f"struct({', '.join(ALL_FEATURES)}) as source",
    )
    sources_df = draws_df.join(
        with_group_position(goals_df, ["label"], ["id"]), "position"
    )
    samples_df = checkpoint(
        sources_df.join(
            find_goal_neighbours(rows, neighbours, probes), ["id", "neighbour_no"]
        )
    )
    # Duplicates of a goal all share the same few neighbours, which can become hot keys in the join.
    pairs_df = look_up(
        samples_df,
        goals_df.selectExpr("id as neighbour", "source as target"),
        "neighbour",
        ["sample_no"],
    )
    interpolation_exprs = (
        f"source.{name} + step * (target.{name} - source.{name}) as {name}"
        for name in ALL_FEATURES
    )
    return pairs_df.selectExpr(
        "sample_no", "id", "neighbour", "step", *interpolation_exprs
    )


def rebalance(
    rows: DataFrame,
    neighbours: int = NUM_NEIGHBOURS,
    probes: int | None = NUM_PROBES,
    seed: int = 0,
) -> DataFrame:
    """Oversample the goals, then undersample the non-goals. Synthetic goals get negative game ids."""
    synthetic_df = synthetic_goals(
        rows, neighbours, seed=seed, probes=probes
    ).selectExpr("-sample_no as game_id", "0 as event_idx", "1 as label", *ALL_FEATURES)
    return undersample(
        rows.select(*synthetic_df.columns).unionByName(checkpoint(synthetic_df)),
        seed=seed,
    )
