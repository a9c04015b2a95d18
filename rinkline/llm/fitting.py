"""Shared text classifier utilities: a holdout split, bounded training samples and model fitting on executors."""

import pickle
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    expr,
    make_valid_utf8,
    octet_length,
    row_number,
    xxhash64,
)

from rinkline.functions.randomness import uniform
from rinkline.functions.sql import lookup
from rinkline.llm.batches import MEGABYTE, quoted_col
from rinkline.operators.ordering import first_per_group
from rinkline.runtime import collect_parameters

MAX_CLASSES = 500


@dataclass(frozen=True)
class SampleLimit:
    """Per-class training sample limit: at most `rows` texts, stopping after the one that reaches `text_bytes`."""

    rows: int = 3_000
    text_bytes: int = 12 * MEGABYTE


def is_held_out(doc_id: str = "doc_id", fifth: int = 0) -> Column:
    """Return a predicate for fold `fifth` (0 to 4) of the documents, held out from training to measure accuracy."""
    return crc32(quoted_col(doc_id).cast("string").cast("binary")) % 5 == fifth


def count_by_label(df: DataFrame) -> dict[Any, int]:
    """Return the row count for each non-null `label`."""
    counts_df = df.filter("label is not null").groupBy("label").count()
    return dict(sorted(collect_parameters(counts_df, MAX_CLASSES, "classes")))


def sample_texts(
    df: DataFrame, label_counts: dict[Any, int], limit: SampleLimit
) -> DataFrame:
    """Deterministically sample distinct (`label`, `text`) rows up to `limit`. `label_counts` must exclude duplicates."""
    return _limit_by_bytes(
        _stratified_sample(
            df.filter("text is not null"), "text", label_counts, limit.rows
        ),
        limit.text_bytes,
    )


def sample_labelled(
    docs: DataFrame, labels: DataFrame, label_counts: dict[Any, int], limit: SampleLimit
) -> DataFrame:
    """Sample like `sample_texts`, with `labels` (`doc_id`, `label`) stored separately from `docs`.

    The sampled labels, at most `limit.rows` per class, are broadcast, so only the sampled texts are shuffled. If
    several rows of `docs` share an id, the first text in sort order is used. Other columns of `docs` are passed
    through and never affect which texts are sampled.
    """
    sampled_labels_df = _stratified_sample(
        labels.filter("doc_id is not null"), "doc_id", label_counts, limit.rows
    )
    labelled_df = docs.filter("text is not null").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    deduplicated_df = first_per_group(
        labelled_df, ["label", "doc_id"], ["text", *docs.columns]
    )
    return _limit_by_bytes(
        first_per_group(deduplicated_df, ["label", "text"], docs.columns).drop(
            "doc_id"
        ),
        limit.text_bytes,
    )


def fit_each(
    sample_df: DataFrame, group_col: str, fit: Callable[[Any, pa.Table], Any]
) -> dict[Any, Any]:
    """Run `fit(key, rows)` for each group of a bounded sample, in parallel on the executors.

    Row order depends only on row content, and invalid UTF-8 is replaced in the same way as for scoring.
    Results must be plain Python or numpy values.
    """

    def fit_group(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        sorted_rows = rows.sort_by(
            [(name, "ascending") for name in ("draw", *rows.column_names)]
        )
        return pa.table(
            {
                "fitted": [
                    pickle.dumps((key[0].as_py(), fit(key[0].as_py(), sorted_rows)))
                ]
            }
        )

    sanitised_df = sample_df.withColumns(
        {"text": make_valid_utf8("text"), "draw": xxhash64("text")}
    )
    fitted_df = sanitised_df.groupBy(group_col).applyInArrow(fit_group, "fitted binary")
    return dict(pickle.loads(row.fitted) for row in fitted_df.collect())


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_steps: int = 200,
) -> np.ndarray:
    """Minimise a smooth `objective`, which returns (value, gradient), using L-BFGS with backtracking line search."""
    params, (value, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        while not (trial := objective(params + step))[0] <= value + 1e-4 * (
            gradient @ step
        ):
            step /= 2
            if not np.abs(step).max() > 1e-12:
                return params
        if step @ (trial[1] - gradient) > 1e-12:
            history.append((step, trial[1] - gradient))
        params, improvement, (value, gradient) = params + step, value - trial[0], trial
        if improvement <= 1e-6 * max(1.0, abs(value)):
            break
    return params


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _stratified_sample(
    df: DataFrame, key: str, label_counts: dict[Any, int], count: int
) -> DataFrame:
    """Sample up to `count` distinct rows per label, after prefiltering each class to about twice that many."""
    random_value = expr(uniform([key], "training sample"))
    fraction = expr(
        lookup(
            "label",
            {label: 2 * count / size for label, size in label_counts.items()},
            0.0,
        )
    )
    rank = row_number().over(Window.partitionBy("label").orderBy(random_value, key))
    return (
        df.filter(random_value < fraction)
        .distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= count)
        .drop("rank")
    )


def _limit_by_bytes(sample_df: DataFrame, max_bytes: int) -> DataFrame:
    label_window = Window.partitionBy("label").orderBy(xxhash64("text"))
    preceding_bytes = F.sum(octet_length("text")).over(label_window) - octet_length(
        "text"
    )
    return (
        sample_df.withColumn("before", preceding_bytes)
        .filter(col("before") < max_bytes)
        .drop("before")
    )


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, float(np.linalg.norm(gradient)))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
