"""A convolutional text classifier (Kim, 2014): hashed word embeddings, filters of several widths, max pooling."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rinkline.llm.fitting import sigmoid
from rinkline.llm.words import (
    Words,
    combine_hashes,
    concat_ranges,
    hash_spans,
    to_utf8_buffer,
)

NUM_BUCKETS = 2**18
EMBEDDING_DIM = 8
# A word's embedding is the sum of one row for the whole word and one for each prefix of these byte lengths.
PREFIX_BYTES = (4, 5, 6, 7, 8)
FILTER_WIDTHS = np.repeat([1, 2, 3], 8)
MAX_FILTER_WIDTH = int(FILTER_WIDTHS.max())
WINDOWS_AT_ONCE = 2**14

BATCH_SIZE = 32
EPOCHS = 3
MIN_STEPS = 200
LEARNING_RATE = 0.01
EMBEDDING_LEARNING_RATE = 0.05


class Sequences(NamedTuple):
    """Dictionary-encoded texts. `codes` index into `buckets`, which holds each distinct word's embedding indices."""

    buckets: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sequences":
        words = Words.of(texts).letters_only()
        data, offsets = to_utf8_buffer(words.distinct)
        ends = np.minimum(
            offsets[:-1, None] + [*PREFIX_BYTES, len(data)], offsets[1:, None]
        )
        hashes = combine_hashes(
            hash_spans(data, offsets[:-1, None], ends), np.arange(ends.shape[1])
        )
        return cls((hashes % NUM_BUCKETS).astype(np.int32), words.codes, words.counts())

    def take(self, indices: np.ndarray) -> "Sequences":
        starts = np.cumsum(self.lengths) - self.lengths
        used_codes, codes = np.unique(
            self.codes[concat_ranges(starts[indices], self.lengths[indices])],
            return_inverse=True,
        )
        return Sequences(self.buckets[used_codes], codes, self.lengths[indices])

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows of `MAX_FILTER_WIDTH` codes (texts padded with -1) and each text's window offset."""
        padded_lengths = self.lengths + MAX_FILTER_WIDTH - 1
        starts = np.cumsum(padded_lengths) - padded_lengths
        padded = np.full(padded_lengths.sum() + MAX_FILTER_WIDTH - 1, -1)
        padded[concat_ranges(starts, self.lengths)] = self.codes
        return (
            np.lib.stride_tricks.sliding_window_view(padded, MAX_FILTER_WIDTH),
            starts,
        )


class Network(NamedTuple):
    """CNN parameters. Each row of `filters` spans `MAX_FILTER_WIDTH` embeddings and is zero-padded past its width."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def log_odds(self, sequences: Sequences) -> np.ndarray:
        """Return each text's log-odds, processing windows in chunks to limit memory use on long texts."""
        codes, starts = sequences.windows()
        vectors = self._vectors(sequences)
        pooled = np.zeros((len(FILTER_WIDTHS), len(starts)))
        for offset in range(0, len(codes), WINDOWS_AT_ONCE):
            _, activations = self._convolve(
                vectors, codes[offset : offset + WINDOWS_AT_ONCE]
            )
            text_slice = slice(
                np.searchsorted(starts, offset, "right") - 1,
                np.searchsorted(starts, offset + WINDOWS_AT_ONCE),
            )
            chunk_max = np.maximum.reduceat(
                activations, np.maximum(starts[text_slice] - offset, 0), axis=1
            )
            pooled[:, text_slice] = np.maximum(pooled[:, text_slice], chunk_max)
        return self.weights @ pooled + self.bias

    def gradients(
        self, sequences: Sequences, labels: np.ndarray
    ) -> tuple[np.ndarray, "Network"]:
        """Return embedding indices, which may repeat, and the mean log-loss gradient, whose `embeddings` match them."""
        codes, starts = sequences.windows()
        windows, activations = self._convolve(self._vectors(sequences), codes)
        max_indices = (
            np.array(
                [
                    segment.argmax(axis=1)
                    for segment in np.split(activations, starts[1:], axis=1)
                ]
            )
            + starts[:, None]
        )
        pooled = activations[np.arange(len(FILTER_WIDTHS)), max_indices]
        errors = (sigmoid(pooled @ self.weights + self.bias) - labels) / len(labels)
        pooled_grad = errors[:, None] * self.weights * (pooled > 0)
        filter_grad = (
            np.einsum("tf,tfi->fi", pooled_grad, windows[max_indices])
            * build_filter_mask()
        )
        pooled_codes = codes[max_indices].ravel()
        word_grad = (pooled_grad[:, :, None] * self.filters).reshape(-1, EMBEDDING_DIM)[
            pooled_codes >= 0
        ]
        bucket_ids = sequences.buckets[pooled_codes[pooled_codes >= 0]]
        embedding_grad = np.repeat(word_grad, bucket_ids.shape[1], axis=0)
        return bucket_ids.ravel(), Network(
            embedding_grad,
            filter_grad,
            pooled_grad.sum(axis=0),
            errors @ pooled,
            errors.sum(keepdims=True),
        )

    def _vectors(self, sequences: Sequences) -> np.ndarray:
        """Return the embedding of each distinct word, followed by a zero vector for padding."""
        return np.pad(
            sum(
                self.embeddings.take(bucket_ids, axis=0)
                for bucket_ids in sequences.buckets.T
            ),
            [(0, 1), (0, 0)],
        )

    def _convolve(
        self, vectors: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded windows and each filter's activation on each window.

        Windows that start on padding get an activation of 0, so max pooling also applies the ReLU.
        """
        windows = vectors.take(codes, axis=0).reshape(len(codes), -1)
        activations = self.filters @ windows.T
        activations += self.filter_biases[:, None]
        activations[:, np.flatnonzero(codes[:, 0] < 0)] = 0
        return windows, activations


def train_network(
    sequences: Sequences, labels: np.ndarray, train_indices: np.ndarray, seed: int = 0
) -> Network:
    """Train on mini-batches of `train_indices`, using Adam for the filters and output layer and SGD for embeddings."""
    rng = np.random.default_rng(seed)
    network = _init_network(
        _compute_bucket_log_ratios(sequences, labels, train_indices),
        labels[train_indices],
        rng,
    )
    if len(set(labels[train_indices])) < 2:
        return network
    num_batches = math.ceil(len(train_indices) / BATCH_SIZE)
    epochs = max(EPOCHS, math.ceil(MIN_STEPS / num_batches))
    batches = [
        batch
        for _ in range(epochs)
        for batch in np.array_split(rng.permutation(train_indices), num_batches)
    ]
    moments = [np.zeros((2, *param.shape)) for param in network[1:]]
    for step, batch in enumerate(batches, 1):
        bucket_ids, gradients = network.gradients(sequences.take(batch), labels[batch])
        lr_decay = 1 - (step - 1) / len(batches)
        np.subtract.at(
            network.embeddings,
            bucket_ids,
            (lr_decay * EMBEDDING_LEARNING_RATE * gradients.embeddings).astype(
                np.float32
            ),
        )
        for param, gradient, (first_moment, second_moment) in zip(
            network[1:], gradients[1:], moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= (
                lr_decay
                * LEARNING_RATE
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
    return network


def _init_network(
    log_ratios: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Network:
    """Initialise the first embedding dimension from `log_ratios` and weight every filter towards it. Max pooling only
    backpropagates to the top window, which under random initialisation is rarely the informative one in a long text.
    """
    embeddings = rng.standard_normal(
        (NUM_BUCKETS, EMBEDDING_DIM), np.float32
    ) * np.float32(0.01)
    embeddings[:, 0] = log_ratios / (len(PREFIX_BYTES) + 1)
    filters = rng.normal(0, 0.1, (len(FILTER_WIDTHS), MAX_FILTER_WIDTH * EMBEDDING_DIM))
    filters[:, ::EMBEDDING_DIM] += 1
    prior_log_odds = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    dense_params = (
        filters * build_filter_mask(),
        -rng.uniform(0, 1, len(filters)),
        np.full(len(filters), 0.1),
        [prior_log_odds],
    )
    return Network(embeddings, *(np.array(param, np.float32) for param in dense_params))


def _compute_bucket_log_ratios(
    sequences: Sequences, labels: np.ndarray, train_indices: np.ndarray
) -> np.ndarray:
    """Return each bucket's positive-to-negative log frequency ratio, minus two standard errors and clipped at 0."""
    doc_counts = np.full((2, NUM_BUCKETS), 0.5)
    ends = np.cumsum(sequences.lengths)
    for i in train_indices:
        doc_counts[
            labels[i],
            sequences.buckets[
                sequences.codes[ends[i] - sequences.lengths[i] : ends[i]]
            ],
        ] += 1
    log_rates = np.log(
        doc_counts / (np.bincount(labels[train_indices], minlength=2)[:, None] + 1)
    )
    return np.where(
        doc_counts[1] > 2,
        np.maximum(
            log_rates[1] - log_rates[0] - 2 * np.sqrt((1 / doc_counts).sum(axis=0)), 0
        ),
        0,
    )


def build_filter_mask() -> np.ndarray:
    return (
        np.arange(MAX_FILTER_WIDTH * EMBEDDING_DIM)
        < FILTER_WIDTHS[:, None] * EMBEDDING_DIM
    )
