"""Quality grading with ordinal cumulative-link regression (McCullagh, 1980) on hashed text features.

A single weight vector maps each text to a latent score, and ordered thresholds divide that scale into grades:
P(grade above the k-th) = sigmoid(score - threshold k).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rinkline.llm.batches import (
    MEGABYTE,
    Columns,
    add_text_columns,
    split_batches_by_bytes,
    quoted_col,
)
from rinkline.llm.fitting import (
    SampleLimit,
    count_by_label,
    fit_each,
    minimise,
    sample_labelled,
    sigmoid,
)
from rinkline.llm.words import (
    Words,
    classify_characters,
    to_code_points,
    combine_hashes,
    find_run_starts,
    hash_spans,
    encode_word_shapes,
)

NUM_BUCKETS = 2**18
PENALTY = 0.01
MAX_LENGTH_FEATURE = 12
MIN_PROBABILITY = 0.5
RATINGS_SAMPLE_LIMIT = SampleLimit(rows=1_500, text_bytes=6 * MEGABYTE)


class Features(NamedTuple):
    """A sparse feature matrix in COO format, with one row per text and one column per hash bucket."""

    texts: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Features":
        """Extract three hashed features per word: the word itself, its shape bigram and its repetition pattern.

        Each value is the square root of the bucket's relative frequency in the text, so rows have unit L2 norm
        regardless of text length.
        """
        words = Words.of(texts)
        code_points, offsets = to_code_points(words.distinct)
        starts, ends = offsets[:-1], offsets[1:] - 1
        shapes = encode_word_shapes(
            code_points, classify_characters(code_points), starts, ends
        )
        shapes = combine_hashes(
            shapes, np.minimum(ends - starts, MAX_LENGTH_FEATURE) // 2
        )[words.codes]
        hashes = hash_spans(code_points, starts, ends)[words.codes]
        has_prev = np.diff(words.owners, prepend=-1) == 0
        prev_hashes = np.roll(hashes, 1) * has_prev
        _, bigram_ids, bigram_counts = np.unique(
            combine_hashes(prev_hashes, hashes, words.owners), False, True, True
        )
        repeat_hashes = combine_hashes(
            np.minimum(bigram_counts[bigram_ids], 4), hashes == prev_hashes
        )
        feature_hashes = np.stack(
            [
                hashes,
                combine_hashes(np.roll(shapes, 1) * has_prev, shapes),
                repeat_hashes,
            ]
        )
        flat_indices = np.sort(
            words.owners.astype(np.int64) * NUM_BUCKETS
            + (feature_hashes % NUM_BUCKETS).astype(np.int64),
            axis=None,
        )
        run_starts = find_run_starts(flat_indices)
        text_ids, buckets = np.divmod(flat_indices[run_starts], NUM_BUCKETS)
        frequencies = np.diff(run_starts, append=len(flat_indices)) / (
            len(feature_hashes) * words.counts()[text_ids]
        )
        return cls(
            text_ids.astype(np.int32),
            buckets.astype(np.int32),
            np.sqrt(frequencies, dtype=np.float32),
        )

    def times(self, weights: np.ndarray, text_count: int) -> np.ndarray:
        return np.bincount(self.texts, weights[self.buckets] * self.values, text_count)


@dataclass(frozen=True)
class GradeModel:
    """An ordinal regression model. `grades` and `thresholds` are ascending, with a threshold between adjacent grades."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Return, for each text and grade, the probability of that grade or higher."""
        scores = Features.of(texts).times(self.weights, len(texts))
        return sigmoid(scores[:, None] - np.append(-np.inf, self.thresholds))


def fit_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    sample_limit: SampleLimit = RATINGS_SAMPLE_LIMIT,
    grade: str = "grade",
    doc_id: str = "doc_id",
    text: str = "text",
) -> GradeModel:
    """Fit a model on a stratified sample, reweighted to match the true grade distribution.

    `sample_limit` applies to each integer grade. Rows with a null grade, id or text are ignored; a document with
    two different ratings counts towards both grades. If there is only one grade, the model always predicts it; if
    there are none, it predicts grade 0.
    """
    labels = ratings.select(
        quoted_col(doc_id).alias("doc_id"), quoted_col(grade).cast("int").alias("label")
    )
    label_counts = count_by_label(labels)
    texts = docs.select(
        quoted_col(doc_id).alias("doc_id"), quoted_col(text).alias("text")
    )
    sample = sample_labelled(texts, labels, label_counts, sample_limit).withColumn(
        "model", lit("grades")
    )
    fitted = fit_each(sample, "model", lambda _, rows: _fit(rows, label_counts))
    return GradeModel(
        *fitted.get(
            "grades", (np.zeros(1), np.zeros(0), np.zeros(NUM_BUCKETS, np.float32))
        )
    )


def grade_documents(
    docs: DataFrame,
    model: GradeModel,
    min_grade: int,
    min_probability: float = MIN_PROBABILITY,
    text: str = "text",
) -> DataFrame:
    """Score documents, adding the `expected_grade`, `tail_probability` and `kept` columns.

    `tail_probability` is P(grade >= `min_grade`), and `kept` is true if it is at least `min_probability`.

    Texts are not truncated. Null and empty texts have a latent score of 0 and are never kept. Each input row,
    including duplicates, produces one output row; existing columns with these three names are replaced.
    """

    def grade_batch(texts: pa.Array) -> Columns:
        tail_probs = model.tails(texts)
        pass_prob = tail_probs[:, model.grades >= min_grade].max(axis=1, initial=0)
        return {
            "expected_grade": tail_probs @ np.diff(model.grades, prepend=0),
            "tail_probability": pass_prob,
            "kept": (pass_prob >= min_probability)
            & [bool(value.strip()) for value in texts.to_pylist()],
        }

    return add_text_columns(
        docs,
        text,
        "expected_grade double, tail_probability double, kept boolean",
        grade_batch,
        MEGABYTE,
    )


def ordinal_loss(
    scores: np.ndarray,
    thresholds: np.ndarray,
    ranks: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of the zero-based grade `ranks`, and its score and threshold gradients."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = cutpoints[ranks] - scores
    upper = cutpoints[ranks + 1] - scores
    # Factor sigmoid(upper) - sigmoid(lower) into a product to stay numerically stable far from the thresholds.
    gap_factor = -np.expm1(lower - upper)
    loss = sample_weights @ (
        np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
    )
    grad_lower = sample_weights * (sigmoid(lower) + (1 - gap_factor) / gap_factor)
    grad_upper = -sample_weights * (sigmoid(-upper) + (1 - gap_factor) / gap_factor)
    grad_cutpoints = np.bincount(ranks, grad_lower, len(cutpoints)) + np.bincount(
        ranks + 1, grad_upper, len(cutpoints)
    )
    return loss, -(grad_lower + grad_upper), grad_cutpoints[1:-1]


def _fit(
    rows: pa.Table, label_counts: dict[int, int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the regression and return its grades, thresholds and weights.

    Thresholds are parameterised as the first threshold and the logarithms of the gaps, which keeps them ordered.
    """
    grades, ranks, sample_counts = np.unique(
        rows["label"].to_numpy(), return_inverse=True, return_counts=True
    )
    sample_weights = (
        np.array([label_counts[grade] for grade in grades]) / sample_counts
    )[ranks]
    sample_weights /= sample_weights.mean()
    feature_batches = [
        (Features.of(batch), len(batch))
        for batch in split_batches_by_bytes(rows["text"].combine_chunks(), MEGABYTE)
    ]
    batch_ends = np.cumsum([count for _, count in feature_batches])[:-1]

    def get_threshold_gaps(params: np.ndarray) -> np.ndarray:
        return np.append(
            params[NUM_BUCKETS : NUM_BUCKETS + 1], np.exp(params[NUM_BUCKETS + 1 :])
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:NUM_BUCKETS]
        scores = np.concatenate(
            [features.times(weights, count) for features, count in feature_batches]
        )
        loss, grad_scores, grad_thresholds = ordinal_loss(
            scores, np.cumsum(get_threshold_gaps(params)), ranks, sample_weights
        )
        grad_weights = PENALTY * weights
        for (features, _), batch_grad in zip(
            feature_batches, np.split(grad_scores, batch_ends), strict=True
        ):
            grad_weights += np.bincount(
                features.buckets,
                batch_grad[features.texts] * features.values,
                NUM_BUCKETS,
            )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1]
        grad_gaps[1:] *= get_threshold_gaps(params)[1:]
        return loss + PENALTY * (weights @ weights) / 2, np.append(
            grad_weights, grad_gaps
        )

    fitted = minimise(objective, np.zeros(NUM_BUCKETS + len(grades) - 1))
    return (
        grades,
        np.cumsum(get_threshold_gaps(fitted)),
        fitted[:NUM_BUCKETS].astype(np.float32),
    )
