"""Toxicity scores from a convolutional classifier, with decision thresholds calibrated for each language."""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from rinkline.functions.sql import aggregate, with_columns, quote_identifier, lookup
from rinkline.llm.batches import (
    MEGABYTE,
    Columns,
    add_text_columns,
    split_batches_by_bytes,
    quoted_col,
)
from rinkline.llm.fitting import (
    MAX_CLASSES,
    SampleLimit,
    count_by_label,
    fit_each,
    minimise,
    sample_labelled,
    sigmoid,
)
from rinkline.llm.text_cnn import Network, Sequences, train_network
from rinkline.operators.ordering import with_running_totals
from rinkline.operators.skew import prefilter_by_keys
from rinkline.runtime import checkpoint, collect_parameters

CALIBRATION_FOLDS = 3
MIN_CALIBRATION_ROWS = 10
DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated classifier that scores `sigmoid(slope * log_odds + shift)`, or `sigmoid(shift)` with no network."""

    network: Network | None
    slope: float
    shift: float
    thresholds: dict[str, float]

    def predict(self, texts: pa.Array) -> Columns:
        log_odds = (
            np.zeros(len(texts))
            if self.network is None
            else self.network.log_odds(Sequences.of(texts))
        )
        return {"score": sigmoid(self.slope * log_odds + self.shift)}


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = SampleLimit(),
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
) -> ToxicityModel:
    """Train on a sample of the documents labelled 0 or 1, capped at `sample_limit` per class.

    The final network and one network per held-out calibration fold are trained in separate tasks. Platt scaling is
    fitted on the sample's out-of-fold predictions, reweighted to the true class proportions. Per-language thresholds
    come from `fit_language_thresholds`, using out-of-fold scores for all labelled documents.

    Rows with a null label, id or text are ignored, and duplicate rows count once. Unless both classes are present,
    every score is the smoothed proportion of toxic labels.
    """
    valid_labels = labels.select(
        quoted_col(id_col).alias("doc_id"),
        quoted_col(label_col).cast("int").alias("label"),
    )
    valid_labels = valid_labels.filter(
        "label in (0, 1) and doc_id is not null"
    ).distinct()
    label_counts = count_by_label(valid_labels)
    texts = docs.select(
        quoted_col(id_col).alias("doc_id"),
        quoted_col(text_col).alias("text"),
        quoted_col(language_col).alias("language"),
    )
    sample = sample_labelled(texts, valid_labels, label_counts, sample_limit)
    fold_samples = sample.withColumn(
        "left_out", explode(lit(list(range(CALIBRATION_FOLDS + 1))))
    )
    fold_results = fit_each(
        fold_samples.repartitionById(CALIBRATION_FOLDS + 1, col("left_out")),
        "left_out",
        _fit_without_fold,
    )
    if not any(fold_results.values()):
        return ToxicityModel(
            None,
            0.0,
            float(
                np.log((label_counts.get(1, 0) + 0.5) / (label_counts.get(0, 0) + 1))
            ),
            {},
        )
    *fold_networks, network = (
        Network(*fold_results[fold][0]) for fold in sorted(fold_results)
    )
    log_odds, y_true = map(
        np.concatenate,
        zip(*(fold_results[fold][1:] for fold in sorted(fold_results)), strict=True),
    )
    weights = (np.array([label_counts[0], label_counts[1]]) / np.bincount(y_true))[
        y_true
    ]
    slope, shift = _fit_platt_scaling(log_odds, y_true, weights / weights.mean())

    def score_out_of_fold(batch: pa.Array) -> Columns:
        return {
            "score": sigmoid(
                slope * _predict_out_of_fold_log_odds(batch, fold_networks) + shift
            )
        }

    labelled = prefilter_by_keys(
        texts.filter("text is not null"),
        valid_labels.select("doc_id"),
        sum(label_counts.values()),
    )
    scored = (
        add_text_columns(labelled, "text", "score double", score_out_of_fold)
        .drop("text")
        .distinct()
    )
    return ToxicityModel(
        network,
        slope,
        shift,
        fit_language_thresholds(scored.join(valid_labels.hint("merge"), "doc_id")),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    language_col: str = "lang",
) -> DataFrame:
    """Add `score` (the probability that the whole text is toxic), the language's `threshold`, and `flagged`.

    The score depends only on the text, and null text is treated as empty. A row is flagged when its score is at least
    the threshold, which defaults to 0.5 for null languages and those with too few labels. Each input row, including
    duplicates, produces one output row. Existing columns with these three names are overwritten.
    """
    threshold = lookup(
        quote_identifier(language_col), model.thresholds, DEFAULT_THRESHOLD
    )
    scored = add_text_columns(docs, text_col, "score double", model.predict)
    return with_columns(scored, threshold=threshold, flagged=f"score >= {threshold}")


def fit_language_thresholds(
    scored: DataFrame, min_rows: int = MIN_CALIBRATION_ROWS
) -> dict[str, float]:
    """Return the exact F1-maximising threshold per language, given `language`, `score` and a 0/1 `label`.

    Each threshold is the midpoint of two adjacent scores, and ties go to the highest threshold. Null languages and
    those with fewer than `min_rows` rows in either class are omitted. A language's rows need not fit in a single task.
    """
    with_language = scored.filter("language is not null")
    score_counts = checkpoint(
        aggregate(
            with_language, ["language", "score"], texts="count(*)", toxic="sum(label)"
        )
    )
    cumulative_counts = with_running_totals(
        score_counts, ["language"], ["score desc"], ["texts", "toxic"]
    )
    candidates = with_columns(
        cumulative_counts.filter(
            f"least(toxic_total, texts_total - toxic_total) >= {min_rows}"
        ),
        f1_above="try_divide(2 * toxic_before, texts_before + toxic_total)",
        f1_from="2 * (toxic_before + toxic) / (texts_before + texts + toxic_total)",
    )
    best = aggregate(
        candidates,
        ["language"],
        flagged="max(struct(f1_from, score))",
        spared="max(struct(f1_above, score))",
    )
    midpoint_expr = (
        "(flagged.score + if(spared.f1_above = flagged.f1_from, spared.score, 0)) / 2"
    )
    return dict(
        sorted(
            collect_parameters(
                best.selectExpr("language", midpoint_expr), MAX_CLASSES, "languages"
            )
        )
    )


def _assign_folds(texts: pa.Array) -> np.ndarray:
    """Assign each text to a calibration fold by hash, so that duplicates share a fold."""
    return (
        np.fromiter(map(zlib.crc32, texts.cast(pa.binary()).to_pylist()), np.int64)
        % CALIBRATION_FOLDS
    )


def _fit_without_fold(
    left_out: int, rows: pa.Table
) -> tuple[tuple[np.ndarray, ...], np.ndarray, np.ndarray] | None:
    """Return the trained network and the held-out fold's log-odds and labels. Fold `CALIBRATION_FOLDS` is empty."""
    labels = rows["label"].to_numpy()
    texts = rows["text"].combine_chunks()
    if len(set(labels)) < 2:
        return None
    is_held_out = _assign_folds(texts) == left_out
    network = train_network(Sequences.of(texts), labels, np.flatnonzero(~is_held_out))
    batches = map(
        Sequences.of, split_batches_by_bytes(texts.filter(is_held_out), MEGABYTE)
    )
    return (
        tuple(network),
        np.concatenate([[], *map(network.log_odds, batches)]),
        labels[is_held_out],
    )


def _predict_out_of_fold_log_odds(
    texts: pa.Array, fold_networks: Sequence[Network]
) -> np.ndarray:
    folds = _assign_folds(texts)
    log_odds = np.zeros(len(texts))
    for fold in np.unique(folds):
        log_odds[folds == fold] = fold_networks[fold].log_odds(
            Sequences.of(texts.filter(folds == fold))
        )
    return log_odds


def _fit_platt_scaling(
    log_odds: np.ndarray, y_true: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and shift, regularised towards the identity. The slope is always positive."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        scaled = np.exp(params[0]) * log_odds
        calibrated = scaled + params[1]
        errors = weights * (sigmoid(calibrated) - y_true)
        loss = (
            weights @ (np.logaddexp(0, calibrated) - y_true * calibrated)
            + params @ params
        )
        return loss, np.array([errors @ scaled, errors.sum()]) + 2 * params

    log_slope, shift = minimise(objective, np.zeros(2))
    return float(np.exp(log_slope)), float(shift)
