"""Exact evaluation metrics and curves for any number of models at once.

Input rows have a `score` and a 0/1 `label`; the `by` columns identify the model. Most results are derived
from cumulative score counts (the `ladder` argument): one row per distinct score, so ties add no cost, with
running totals computed in slices, so no model has to fit in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rinkline.functions.bins import quantile_bin
from rinkline.functions.rounding import round_ratio
from rinkline.functions.sql import aggregate, with_columns, literal_list
from rinkline.operators.histograms import fill_missing_cells
from rinkline.operators.ordering import with_group_position, with_running_totals
from rinkline.operators.skew import look_up
from rinkline.runtime import checkpoint

GOAL_THRESHOLD = 0.5
PERCENTILE_BINS = 20
CALIBRATION_BINS = (5, 10)

_LABEL_COUNT_AGGREGATES = {
    "goals": "count_if(label = 1)",
    "no_goals": "count_if(label = 0)",
}
_TOTAL_ROWS_SQL = "(goals_total + no_goals_total)"
_ROWS_BELOW_SQL = (
    f"({_TOTAL_ROWS_SQL} - goals_before - no_goals_before - goals - no_goals)"
)
# AUC is the fraction of (goal, non-goal) pairs in which the goal has the higher score, counting ties as half.
_AUC_SQL = "try_divide(sum(no_goals * (goals_before + goals / 2)), double(sum(goals)) * sum(no_goals))"


def compute_cumulative_score_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count `goals` and `no_goals` per distinct score, with group totals and running totals over higher scores."""
    return _with_running_counts(_count_labels_by_score(scored, by), by)


def threshold_metric_aggregates(goals: str, no_goals: str) -> dict[str, str]:
    """Return SQL aggregates for the metrics that need no ranking, over rows of goal and non-goal counts."""
    predicted_goal = f"score > {GOAL_THRESHOLD}D"
    shots = f"sum({goals} + {no_goals})"
    true_positives = f"sum(if({predicted_goal}, {goals}, 0))"
    errors = f"sum(if({predicted_goal}, {no_goals}, {goals}))"
    return {
        "shots": shots,
        "goals": f"sum({goals})",
        "xg": f"sum(score * ({goals} + {no_goals}))",
        **accuracy_and_f1_sql(shots, true_positives, errors),
    }


def accuracy_and_f1_sql(shots: str, true_positives: str, errors: str) -> dict[str, str]:
    """Return SQL for accuracy and F1, given the counts of shots, true positives and misclassifications."""
    return {
        "accuracy": f"({shots} - {errors}) / {shots}",
        "f1": f"coalesce(try_divide(2 * {true_positives}, 2 * {true_positives} + {errors}), 0D)",
    }


def compute_summary_metrics(ladder: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `shots`, `goals`, expected goals (`xg`), `accuracy`, `f1` and `auc` per group."""
    return aggregate(
        ladder, by, **threshold_metric_aggregates("goals", "no_goals"), auc=_AUC_SQL
    )


def roc_curve(ladder: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute true and false positive counts and rates, using each distinct score as a threshold."""
    return ladder.selectExpr(
        *by,
        "score as threshold",
        "goals_before + goals as true_positives",
        "no_goals_before + no_goals as false_positives",
        "try_divide(goals_before + goals, goals_total) as tpr",
        "try_divide(no_goals_before + no_goals, no_goals_total) as fpr",
    )


def compute_percentiles(
    ladder: DataFrame, by: Sequence[str], step: int = 5
) -> DataFrame:
    """Compute exact score percentiles every `step` percent, interpolating linearly between adjacent rows."""
    rank_ranges = ladder.selectExpr(
        *by,
        "score",
        f"{_ROWS_BELOW_SQL} as first_row",
        f"{_ROWS_BELOW_SQL} + goals + no_goals - 1 as last_row",
        f"{_TOTAL_ROWS_SQL} - 1 as top_row",
        f"explode(sequence(0, 100, {step})) as pct",
    )
    adjacent_scores = rank_ranges.filter(
        "top_row * pct div 100 between first_row - 1 and last_row"
    )
    bounds = aggregate(
        adjacent_scores,
        [*by, "pct"],
        low="min(score)",
        high="max(score)",
        part="max(top_row * pct % 100)",
    )
    return bounds.selectExpr(
        *by, "pct", "least(high, low + (high - low) * (part / 100)) as score"
    )


def percentile_rates(
    ladder: DataFrame, by: Sequence[str], bins: int = PERCENTILE_BINS
) -> DataFrame:
    """Compute the goal rate per score percentile bin, and the percentage of goals in or above that bin.

    Bins exclude their lower edge, so the lowest score falls in no bin and duplicate edges produce an empty bin.
    """
    binned = with_columns(
        ladder, cell=quantile_bin(_ROWS_BELOW_SQL, _TOTAL_ROWS_SQL, bins)
    )
    counts = aggregate(
        binned, [*by, "cell"], goals="sum(goals)", no_goals="sum(no_goals)"
    )
    partition_by = _partition_by_clause(by)
    return (
        fill_missing_cells(counts, by, f"sequence(0, {bins - 1})")
        .filter("cell is not null")
        .selectExpr(
            *by,
            "cell as bin",
            f"(cell + 0.5D) * 100 / {bins} as bin_center",
            "goals",
            "no_goals",
            f"{round_ratio('goals', 'goals + no_goals', 3)} as goal_rate",
            f"""try_divide(100 * sum(goals) over ({partition_by} order by cell desc), sum(goals) over ({partition_by}))
                as cum_goal_pct""",
        )
    )


def compute_cumulative_gains(
    scored: DataFrame,
    by: Sequence[str],
    row_key: Sequence[str],
    bins: int = PERCENTILE_BINS,
) -> DataFrame:
    """Compute goal rate and cumulative goal share in equal-frequency bins by descending score; `row_key` breaks ties.

    Bin edge i is at row i * (n / bins), computed in floating point and rounded down.
    """
    ranked = with_group_position(
        scored.select(*by, "score", "label", *row_key), by, ["score desc", *row_key]
    )
    when_clauses = " ".join(
        f"when position < floor({i + 1} * (group_size / {bins})) then {i}"
        for i in range(bins)
    )
    counts = aggregate(
        with_columns(ranked, cell=f"case {when_clauses} end"),
        [*by, "cell"],
        shots="count(*)",
        goals="sum(label)",
    )
    partition_by = _partition_by_clause(by)
    return fill_missing_cells(counts, by, f"sequence(0, {bins - 1})").selectExpr(
        *by,
        "cell as bin",
        f"100 - (cell + 0.5D) * 100 / {bins} as bin_center",
        "shots",
        "goals",
        "try_divide(goals, shots) as goal_rate",
        f"try_divide(sum(goals) over ({partition_by} order by cell), sum(goals) over ({partition_by})) as cum_goal_share",
    )


def calibration(
    counts: DataFrame, by: Sequence[str], bin_counts: Sequence[int] = CALIBRATION_BINS
) -> DataFrame:
    """Compute calibration curves: mean score versus observed goal rate in equal-width, right-closed bins.

    Each row of `counts` holds `goals` and `no_goals` for one `score`, as from `compute_cumulative_score_counts`.
    """

    def bin_index_sql(bins: int) -> str:
        return " + ".join(
            ["0", *(f"int(score > {edge / bins}D)" for edge in range(1, bins))]
        )

    stack_args = ", ".join(f"{bins}, {bin_index_sql(bins)}" for bins in bin_counts)
    binned = counts.selectExpr(
        *by,
        "score",
        "goals",
        "goals + no_goals as size",
        f"stack({len(bin_counts)}, {stack_args}) as (n_bins, bin)",
    )
    return aggregate(
        binned,
        [*by, "n_bins", "bin"],
        shots="sum(size)",
        mean_score="sum(score * size) / sum(size)",
        goal_share="sum(goals) / sum(size)",
    )


def approximate_percentiles(
    scored: DataFrame, by: Sequence[str], step: int = 5, accuracy: int = 10_000
) -> DataFrame:
    """Estimate score percentiles in one pass using quantile sketches, with a rank error of about 1 / `accuracy`."""
    quantiles_sql = literal_list(pct / 100 for pct in range(0, 101, step))
    percentile_arrays = aggregate(
        scored,
        by,
        shots="count(*)",
        cuts=f"percentile_approx(score, array({quantiles_sql}), {accuracy})",
    )
    exploded = percentile_arrays.selectExpr(
        *by, "shots", "posexplode(cuts) as (number, score)"
    )
    return exploded.selectExpr(*by, f"number * {step} as pct", "shots", "score")


def approximate_auc(
    scored: DataFrame, model_col: str, tolerance: float = 0.002, resolution: int = 256
) -> DataFrame:
    """Estimate each model's AUC within `tolerance`, from a histogram with `resolution` buckets per unit of log-odds.

    Only pairs that share a bucket containing different scores can be misordered, which bounds the error.
    Falls back to the exact AUC for models whose scores are so concentrated that the bound exceeds `tolerance`.
    """
    log_odds_sql = "case when score <= 0 then -1000 when score >= 1 then 1000 else ln(score / (1 - score)) end"
    bucketed = with_columns(scored, bucket=f"floor({resolution} * {log_odds_sql})")
    histogram = aggregate(
        bucketed,
        [model_col, "bucket"],
        **_LABEL_COUNT_AGGREGATES,
        mixed="min(score) < max(score)",
    )
    cumulative_counts = with_columns(
        histogram,
        goals_before=f"sum(goals) over (partition by {model_col} order by bucket desc) - goals",
    )
    estimates = aggregate(
        cumulative_counts,
        [model_col],
        shots="sum(goals + no_goals)",
        goals="sum(goals)",
        auc=_AUC_SQL,
        doubtful=f"sum(if(mixed, goals / 2 * no_goals, 0)) > {tolerance}D * sum(goals) * sum(no_goals)",
    )
    estimates = checkpoint(estimates)
    within_tolerance = estimates.filter("not doubtful").drop("doubtful")
    fallback_models = estimates.filter("doubtful").select(model_col, "doubtful")
    if fallback_models.isEmpty():
        return within_tolerance
    counts = look_up(
        _count_labels_by_score(scored, [model_col]),
        fallback_models,
        model_col,
        ["score"],
    ).filter("doubtful")
    exact_metrics = compute_summary_metrics(
        _with_running_counts(counts, [model_col]), [model_col]
    )
    return within_tolerance.unionByName(exact_metrics.select(*within_tolerance.columns))


def _count_labels_by_score(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    return aggregate(scored, [*by, "score"], **_LABEL_COUNT_AGGREGATES)


def _with_running_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return with_running_totals(
        counts, by, ["score desc"], list(_LABEL_COUNT_AGGREGATES)
    )


def _partition_by_clause(by: Sequence[str]) -> str:
    return f"partition by {', '.join(by)}" if by else ""
