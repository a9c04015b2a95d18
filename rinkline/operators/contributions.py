"""Summarise Shapley values as per-shot waterfalls, feature importances and binned feature effects.

The input has one row per `model_name`, shot and `feature`, with the feature's `value`, its `contribution` and the model's
`base_value`. Contributions are in the units of their model's output, so they are never aggregated across models.
"""

from pyspark.sql import DataFrame

from rinkline.functions.sql import aggregate, with_columns
from rinkline.operators.plays import PLAY_KEY
from rinkline.runtime import broadcast_if_small, checkpoint

WATERFALL_BARS = 10
EFFECT_BINS = 20
# Contributions equal to this many decimal places are treated as ties, so floating-point error cannot affect ordering.
DECIMAL_PLACES = 9

_FEATURE_KEY = ["model_name", "feature"]


def build_waterfalls(contributions: DataFrame, bars: int = WATERFALL_BARS) -> DataFrame:
    """Build each shot's waterfall from base value to model output, as at most `bars` bars with a `start` and `finish`.

    Bar 1 is the largest absolute contribution and finishes at the output; ties are broken by feature name. If there are
    more features than bars, the last bar sums the remaining `features` and has a null `feature` and `value`.
    """
    if bars < 1:
        raise ValueError("A waterfall needs at least one bar.")
    group_key = ["model_name", *PLAY_KEY]
    sort_struct_sql = f"struct(-round(abs(contribution), {DECIMAL_PLACES}), feature, value, contribution)"
    shots = aggregate(
        contributions,
        group_key,
        base_value="min(base_value)",
        parts=f"sort_array(collect_list({sort_struct_sql}))",
    )
    exploded = with_columns(
        shots.selectExpr("*", f"posexplode(slice(parts, 1, {bars})) as (place, part)"),
        features=f"if(place + 1 = {bars}, size(parts) - place, 1)",
    )

    def slice_sum_sql(offset: str, length: str) -> str:
        return f"aggregate(slice(parts.contribution, {offset} + 1, {length}), 0D, (so_far, amount) -> so_far + amount)"

    waterfalls = with_columns(
        exploded,
        contribution=slice_sum_sql("place", "features"),
        start=f"base_value + {slice_sum_sql('place + features', 'size(parts)')}",
    )
    return waterfalls.selectExpr(
        *(*group_key, "place + 1 as bar"),
        *(
            f"if(features = 1, part.{name}, null) as {name}"
            for name in ("feature", "value")
        ),
        *("features", "contribution", "start", "start + contribution as finish"),
    )


def rank_features(contributions: DataFrame, keep: int) -> DataFrame:
    """Rank each model's features by `importance` (mean absolute contribution) and flag the top `keep` as `selected`.

    `share` is the feature's fraction of its model's total importance. `direction` is the correlation between its values
    and its contributions, or null if either is constant. Features with zero importance are never selected.
    """
    stddev_product_sql = "stddev_pop(value) * stddev_pop(contribution)"
    feature_stats = aggregate(
        contributions,
        _FEATURE_KEY,
        shots="count(*)",
        importance="avg(abs(contribution))",
        direction=f"if(round({stddev_product_sql}, {DECIMAL_PLACES}) = 0, null, covar_pop(value, contribution) / ({stddev_product_sql}))",
    )
    rounded_importance_sql = f"round(importance, {DECIMAL_PLACES})"
    ranked = with_columns(
        feature_stats,
        share="try_divide(importance, sum(importance) over (partition by model_name))",
        rank=f"row_number() over (partition by model_name order by {rounded_importance_sql} desc, feature)",
    )
    return with_columns(
        ranked, selected=f"rank <= {keep} and {rounded_importance_sql} > 0"
    )


def compute_feature_effects(
    contributions: DataFrame, bins: int = EFFECT_BINS
) -> DataFrame:
    """Compute each feature's mean contribution (`effect`) in `bins` equal-width bins of its range, numbered from 0.

    `spread`, the standard deviation of a bin's contributions, indicates interaction with other features. Bins are
    left-closed, and the last is closed on both sides. A constant feature has only bin 0, and empty bins are omitted.
    """
    checkpointed = checkpoint(
        contributions.select(*_FEATURE_KEY, "value", "contribution")
    )
    ranges = checkpoint(
        aggregate(
            checkpointed,
            _FEATURE_KEY,
            low="min(value)",
            width="max(value) - min(value)",
        )
    )
    binned = with_columns(
        checkpointed.join(broadcast_if_small(ranges), _FEATURE_KEY),
        bin=f"int(least(floor(coalesce(try_divide(value - low, width), 0D) * {bins}), {bins - 1}))",
    )
    return aggregate(
        binned,
        [*_FEATURE_KEY, "bin"],
        shots="count(*)",
        lowest_value="min(value)",
        highest_value="max(value)",
        effect="avg(contribution)",
        spread="stddev_pop(contribution)",
    )
