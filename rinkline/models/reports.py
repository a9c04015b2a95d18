"""Model evaluation reports: curve tables for each run and an append-only metrics table.

<path>/metrics                 one row per run, model and split
<path>/runs/<run>/roc          ROC curves
<path>/runs/<run>/goal_rates   goal rate and cumulative goals by score percentile
<path>/runs/<run>/calibration  calibration curves
"""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rinkline.functions.sql import with_columns, literal
from rinkline.operators.evaluation import (
    calibration,
    compute_summary_metrics,
    percentile_rates,
    roc_curve,
    compute_cumulative_score_counts,
)
from rinkline.runtime import checkpoint, concurrently
from rinkline.sources.folders import read_or_empty
from rinkline.sources.schemas import to_ddl

METRIC_COLUMNS = {
    "run": "string",
    "logged_at": "timestamp",
    "model_name": "string",
    "model_version": "string",
    "split": "string",
    "shots": "bigint",
    "goals": "bigint",
    "xg": "double",
    "auc": "double",
    "accuracy": "double",
    "f1": "double",
}

CURVE_FUNCTIONS = {
    "roc": roc_curve,
    "goal_rates": percentile_rates,
    "calibration": calibration,
}


def new_run() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def write_report(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    path: str,
    run_id: str | None = None,
) -> DataFrame:
    """Write the evaluation curves for `scored_df`, append its metrics to the metrics table, and return the metrics.

    `group_cols` contains `model_name` and optionally `model_version` and `split`. The input is scanned only once.
    """
    run_id = run_id or new_run()
    cumulative_counts_df = checkpoint(
        compute_cumulative_score_counts(scored_df, group_cols)
    )
    metrics_df = compute_summary_metrics(cumulative_counts_df, group_cols)
    run_metrics_df = with_columns(
        metrics_df, run=literal(run_id), logged_at="current_timestamp()"
    )
    missing_cols = {
        name: f"cast(null as {dtype})"
        for name, dtype in METRIC_COLUMNS.items()
        if name not in run_metrics_df.columns
    }
    output_df = with_columns(run_metrics_df, **missing_cols).select(*METRIC_COLUMNS)
    writes = [
        partial(
            curve_fn(cumulative_counts_df, group_cols).write.parquet,
            f"{path}/runs/{run_id}/{name}",
        )
        for name, curve_fn in CURVE_FUNCTIONS.items()
    ]
    concurrently(
        scored_df.sparkSession,
        [*writes, partial(output_df.write.parquet, f"{path}/metrics", mode="append")],
    )
    return metrics_df


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, f"{path}/metrics", to_ddl(METRIC_COLUMNS))
