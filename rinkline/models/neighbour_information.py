"""k-nearest-neighbour estimate of the mutual information between a feature and the label, without binning (Ross 2014).

Duplicate values are aggregated first. All ranking and cumulative sums are then range-partitioned, so no feature has
to fit in a single task, regardless of its cardinality.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rinkline.functions.sql import aggregate, with_columns, lookup, filter_by_values
from rinkline.models.sampling import count_classes
from rinkline.operators.ordering import with_group_position, with_running_totals
from rinkline.runtime import checkpoint

NUM_NEIGHBOURS = 3
STEPS_PER_UNIT = 100
EPSILON = 1e-9
DIGAMMA_SHIFT = 16

_POINT_KEY = ("feature", "label", "value")


def compute_knn_mutual_information(
    train_df: DataFrame,
    features: Sequence[str],
    top_k: int,
    num_neighbours: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Estimate each feature's mutual `information` with the label in nats, and flag the `top_k` as `selected`.

    A row's radius covers its `num_neighbours` nearest neighbours with the same label. The fewer rows of the other
    label within it, the more informative the feature. Values are rounded to two decimals, all ties at the radius are
    counted, and labels that occur only once are excluded. Ranking ties are broken by feature name.
    """
    class_counts = {
        label: count
        for label, count in zip((1, 0), count_classes(train_df), strict=True)
        if count > 1
    }
    unpivoted_df = filter_by_values(train_df, label=class_counts).unpivot(
        "label", list(features), "feature", "value"
    )
    points_df = aggregate(
        with_columns(unpivoted_df, value=f"bigint(round(value * {STEPS_PER_UNIT}))"),
        _POINT_KEY,
        shots="count(*)",
    )
    neighbour_counts_df = _with_count_in_radius(
        checkpoint(_with_knn_radii(checkpoint(points_df), num_neighbours))
    )
    class_term_sql = f"{digamma_sql(f'{sum(class_counts.values())}L')} - {digamma_sql(lookup('label', class_counts, 1))}"
    terms_df = with_columns(
        neighbour_counts_df,
        term=f"{class_term_sql} + {digamma_sql('alike')} - {digamma_sql('in_reach')}",
    )
    mean_sql = "sum(shots * term) / sum(shots)"
    scores_df = aggregate(
        terms_df, ["feature"], information=f"if({mean_sql} < {EPSILON}, 0D, {mean_sql})"
    )
    # The unpartitioned window is safe because there is only one row per feature.
    return with_columns(
        scores_df,
        selected=f"row_number() over (order by round(information, 9) desc, feature) <= {top_k}",
    )


def digamma_sql(count: str) -> str:
    """Return SQL for the digamma of a positive number, using a shifted asymptotic series and the recurrence relation."""
    x = f"double({count} + {DIGAMMA_SHIFT})"
    series = f"ln({x}) - 1 / (2 * {x}) - 1 / (12 * pow({x}, 2)) + 1 / (120 * pow({x}, 4)) - 1 / (252 * pow({x}, 6))"
    return f"aggregate(sequence(0, {DIGAMMA_SHIFT - 1}), {series}, (total, step) -> total - 1 / ({count} + step))"


def _with_knn_radii(points_df: DataFrame, num_neighbours: int) -> DataFrame:
    """Add each point's k-NN `radius` and `alike`, the count of same-label rows within it, including its own rows.

    Those rows are at most `num_neighbours` distinct values away on either side, so each value is exploded only that far.
    """
    positions_sql = f"sequence(greatest(position - {num_neighbours}, 0), least(position + {num_neighbours}, group_size - 1))"
    exploded_df = with_columns(
        with_group_position(points_df, ["feature", "label"], ["value"]),
        place=f"explode({positions_sql})",
    )
    neighbours_df = aggregate(
        exploded_df,
        ["feature", "label", "place"],
        own="max(if(position = place, value, null))",
        own_shots="max(if(position = place, shots, null))",
        near="collect_list(struct(value, shots))",
    )

    def count_within_sql(radius: str) -> str:
        return f"aggregate(near, 0L, (total, other) -> total + if(abs(other.value - own) <= {radius}, other.shots, 0))"

    radius_sql = f"coalesce(array_min(filter(gaps, gap -> {count_within_sql('gap')} > {num_neighbours})), array_max(gaps))"
    radii_df = with_columns(
        with_columns(
            neighbours_df, gaps="transform(near, other -> abs(other.value - own))"
        ),
        radius=radius_sql,
    )
    counts_df = with_columns(
        radii_df, value="own", shots="own_shots", alike=count_within_sql("radius")
    )
    return counts_df.select(*_POINT_KEY, "shots", "radius", "alike")


def _with_count_in_radius(points_df: DataFrame) -> DataFrame:
    """Add `in_reach`, the count of rows of any label within the radius, from the running totals at its two bounds.

    A row is included in its own `in_reach` and `alike` counts only if its radius is 0.
    """
    sweep_events_sql = "stack(3, value - radius, -1, 0L, value, 0, shots, value + radius, 1, 0L) as (at, side, passed)"
    running_totals_df = with_running_totals(
        points_df.selectExpr("*", sweep_events_sql),
        ["feature"],
        ["at", "side"],
        ["passed"],
    )
    counts_df = aggregate(
        running_totals_df, points_df.columns, in_reach="sum(side * passed_before)"
    )
    return with_columns(
        counts_df,
        **{name: f"{name} - int(radius > 0)" for name in ("alike", "in_reach")},
    )
