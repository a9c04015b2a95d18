"""Shot counts and goal rates by shot type, distance and angle, used by the season charts."""

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkline.functions.bins import Bins
from rinkline.functions.geometry import nearest_goal_distance
from rinkline.functions.rounding import format_percent, round_ratio
from rinkline.functions.sql import LiteralValue, aggregate, with_columns, literal

DISTANCE_BINS = Bins(low=0, width=10, count=20)
ANGLE_BINS = Bins(low=-90, width=10, count=18)
NET_DISTANCE_BINS = Bins(low=1, width=10, count=10)

_HISTOGRAM_SPECS = {
    "distance": ("shot_distance", DISTANCE_BINS),
    "angle": ("shot_angle", ANGLE_BINS),
}


def fill_missing_cells(
    counts: DataFrame, by: Sequence[str], cells_sql: str
) -> DataFrame:
    """Zero-fill `counts` so that every group has a row for each `cell` in the SQL array `cells_sql`.

    `counts` has one row per group and cell, so the number of cells bounds the size of each collected list.
    """
    count_columns = [name for name in counts.columns if name not in (*by, "cell")]
    grouped_df = aggregate(
        counts, by, counted=f"collect_list(struct(cell, {', '.join(count_columns)}))"
    )
    zero_counts_sql = f"transform({cells_sql}, cell -> named_struct('cell', cell, {', '.join(f'{name!r}, 0L' for name in count_columns)}))"
    padded_df = grouped_df.selectExpr(
        *by, f"inline(concat(counted, {zero_counts_sql}))"
    )
    return aggregate(
        padded_df, [*by, "cell"], **{name: f"sum({name})" for name in count_columns}
    )


def compute_dense_counts(
    rows: DataFrame,
    by: Sequence[str],
    keys: Sequence[str],
    cells: Iterable[Sequence[LiteralValue]],
    **conditions: str,
) -> DataFrame:
    """Count rows matching each condition per group and per `keys` combination in `cells`, including zero counts."""
    struct_fields = (
        ", ".join(
            f"{literal(value)} as {key}" for key, value in zip(keys, cell, strict=True)
        )
        for cell in cells
    )
    cells_sql = f"array({', '.join(f'struct({fields})' for fields in struct_fields)})"
    counts = aggregate(
        rows,
        [*by, *keys],
        **{name: f"count_if({condition})" for name, condition in conditions.items()},
    )
    cell = f"struct({', '.join(keys)})"
    # Map values outside `cells` to a null cell, so they are dropped but their group still appears in the output.
    keyed_df = with_columns(
        counts, cell=f"if(array_contains({cells_sql}, {cell}), {cell}, null)"
    )
    cell_counts = aggregate(
        keyed_df, [*by, "cell"], **{name: f"sum({name})" for name in conditions}
    )
    return (
        fill_missing_cells(cell_counts, by, cells_sql)
        .filter("cell is not null")
        .select(*by, "cell.*", *conditions)
    )


def compute_success_by_shot_type(tidy_shots: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute saved shots, goals and the success rate per shot type from the tidy table."""
    counts = aggregate(
        tidy_shots.filter("shot_type is not null"),
        [*by, "shot_type"],
        shots="count_if(event_type = 'Shot')",
        goals="count_if(event_type = 'Goal')",
        total="count_if(event_type in ('Shot', 'Goal'))",
    )
    return with_columns(
        counts,
        success_rate="try_divide(goals, total)",
        success_label=format_percent("goals", "total"),
    )


def compute_goal_share_by_net_distance(
    tidy_shots: DataFrame,
    by: Sequence[str],
    shot_types: Sequence[str] | None = None,
    min_attempts: int = 1,
) -> DataFrame:
    """Compute the goal share per bin of distance to the nearest net, and per shot type if `shot_types` is given.

    Empty bins are included. The share is null below `min_attempts`, where it would be mostly noise.
    """
    bin_index = NET_DISTANCE_BINS.right_closed(
        nearest_goal_distance("coord_x", "coord_y")
    )
    axes = {"bin_lo": NET_DISTANCE_BINS.lower_edges} | (
        {"shot_type": shot_types} if shot_types else {}
    )
    binned_df = with_columns(tidy_shots, bin_lo=NET_DISTANCE_BINS.lower_edge(bin_index))
    counts = compute_dense_counts(
        binned_df,
        by,
        list(axes),
        product(*axes.values()),
        attempts="true",
        goals="event_type = 'Goal'",
    )
    return with_columns(
        counts,
        goal_share=f"if(attempts >= {min_attempts}, try_divide(goals, attempts), null)",
    )


def compute_distance_and_angle_histograms(
    shots: DataFrame, **conditions: str
) -> DataFrame:
    """Compute `shot_distance` and `shot_angle` histograms in one pass, with one count column per condition."""
    stack_args = ", ".join(
        f"'{measure}', {bins.lower_edge(bins.left_closed(column))}"
        for measure, (column, bins) in _HISTOGRAM_SPECS.items()
    )
    binned_df = shots.selectExpr(
        "*", f"stack({len(_HISTOGRAM_SPECS)}, {stack_args}) as (measure, bin_lo)"
    )
    cells = [
        (measure, edge)
        for measure, (_, bins) in _HISTOGRAM_SPECS.items()
        for edge in bins.lower_edges
    ]
    return compute_dense_counts(
        binned_df, [], ["measure", "bin_lo"], cells, **conditions
    )


def compute_joint_histogram(shots: DataFrame) -> DataFrame:
    """Compute a 2D distance/angle histogram per event type. Marginal totals are bins spanning the whole other axis."""
    binned_df = shots.selectExpr(
        "event_type",
        *(
            f"{bins.left_closed(column)} as {measure}"
            for measure, (column, bins) in _HISTOGRAM_SPECS.items()
        ),
    ).dropna(subset=list(_HISTOGRAM_SPECS))
    grouping_sets = [
        ["event_type", "distance", "angle"],
        ["event_type", "distance"],
        ["event_type", "angle"],
    ]
    cell_counts = aggregate(binned_df, grouping_sets[0], shots="count(*)")
    edge_exprs = []
    for measure, (_, bins) in _HISTOGRAM_SPECS.items():
        edge_exprs.append(
            f"coalesce({bins.lower_edge(measure)}, {bins.low}) as {measure}_lo"
        )
        edge_exprs.append(
            f"coalesce({bins.lower_edge(measure)} + {bins.width}, {bins.high}) as {measure}_hi"
        )
    totals = cell_counts.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("shots").alias("shots")
    )
    return totals.selectExpr("event_type", *edge_exprs, "shots")


def goal_rates(shots: DataFrame) -> DataFrame:
    """Compute the goal rate for each non-empty distance bin and angle bin, keyed by bin midpoint."""
    stack_args = ", ".join(
        f"'{measure}', cast({bins.midpoint(bins.right_closed(column))} as int)"
        for measure, (column, bins) in _HISTOGRAM_SPECS.items()
    )
    binned_df = shots.selectExpr(
        "event_type",
        f"stack({len(_HISTOGRAM_SPECS)}, {stack_args}) as (measure, bin_mid)",
    )
    counts = aggregate(
        binned_df,
        ["measure", "bin_mid"],
        attempts="count(*)",
        goals="count_if(event_type = 'GOAL')",
    )
    return with_columns(
        counts.filter("bin_mid is not null"),
        goal_rate=round_ratio("goals", "attempts", 3),
    )


def compute_class_balance(labelled_shots: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute game, shot and goal counts and the goal share per group."""
    per_game = aggregate(
        labelled_shots, [*by, "game_id"], shots="count(*)", goals="sum(label)"
    )
    totals = aggregate(
        per_game, by, games="count(*)", shots="sum(shots)", goals="sum(goals)"
    )
    return with_columns(totals, goal_share="goals / shots")
