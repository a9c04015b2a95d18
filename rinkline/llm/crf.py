"""A linear-chain conditional random field (Lafferty et al., 2001), vectorised over batches of sequences.

Label 0 is the 'outside' label, and every sequence is implicitly padded with it at both ends.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

from rinkline.llm.fitting import minimise
from rinkline.llm.words import concat_ranges

PENALTY = 0.02
TRAINING_STEPS = 60
# Caps the score a token can lose by taking a label other than 'outside', which keeps cumulative sums finite.
IMPOSSIBLE_PENALTY = 100


class PackedSequences:
    """Sequences of the given positive lengths, packed in time-major order so that each time step is one slice.

    `order` indexes the first token of every sequence, longest sequence first, then the second tokens, and so on.
    """

    def __init__(self, lengths: np.ndarray):
        self.firsts = np.cumsum(lengths) - lengths
        self.lasts = np.cumsum(lengths) - 1
        longest_first = np.argsort(-lengths, kind="stable")
        self.widths = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        time_steps = np.repeat(np.arange(len(self.widths)), self.widths)
        self.order = (
            self.firsts[longest_first][
                concat_ranges(np.zeros_like(self.widths), self.widths)
            ]
            + time_steps
        )

    def steps(self) -> Iterator[tuple[slice, slice]]:
        """Yield equal-length (previous, current) slices of `order` for each time step after the first."""
        starts = (np.cumsum(self.widths) - self.widths).tolist()
        for prev_start, start, width in zip(
            starts, starts[1:], self.widths[1:].tolist(), strict=False
        ):
            yield slice(prev_start, prev_start + width), slice(start, start + width)

    def in_reading_order(self, packed: np.ndarray) -> np.ndarray:
        values = np.empty_like(packed)
        values[self.order] = packed
        return values


@dataclass(frozen=True)
class Crf:
    """A CRF with `weights` of shape (features, labels) and `transitions` indexed by (label, next label).

    Token features are passed as one array of feature ids per feature template.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Sequence[np.ndarray],
        labels: np.ndarray,
        sequences: PackedSequences,
        shape: tuple[int, int],
    ) -> "Crf":
        """Maximise the L2-regularised likelihood of `labels`. `shape` is the shape of the weight matrix."""

        def unpack(parameters: np.ndarray) -> "Crf":
            return cls(*np.split(parameters.reshape(-1, shape[1]), [shape[0]]))

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = unpack(parameters).loss(features, labels, sequences)
            return (
                loss + PENALTY * (parameters @ parameters) / 2,
                gradient + PENALTY * parameters,
            )

        initial_params = np.zeros(sum(shape) * shape[1])
        return unpack(
            (
                minimise(objective, initial_params, TRAINING_STEPS)
                if len(labels)
                else initial_params
            ).astype(np.float32)
        )

    def decode(
        self, features: Iterable[np.ndarray], sequences: PackedSequences
    ) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding. Ties go to the lower label.

        Most tokens favour 'outside' by a margin their neighbours cannot overcome, so the best path must label them
        'outside'. Only the spans between them are decoded, as one batch, even if they belong to the same long sequence.
        """
        scores = self._scores(features, len(sequences.order))
        candidates = self._doubtful(scores)
        span_starts = np.flatnonzero(
            (np.diff(candidates, prepend=-2) > 1)
            | np.isin(candidates, sequences.firsts)
        )
        labels = np.zeros(len(scores), np.int64)
        labels[candidates] = self._viterbi(
            scores[candidates],
            PackedSequences(np.diff(span_starts, append=len(candidates))),
        )
        return labels

    def loss(
        self,
        features: Sequence[np.ndarray],
        labels: np.ndarray,
        sequences: PackedSequences,
    ) -> tuple[float, np.ndarray]:
        """Compute the negative log-likelihood and its gradient (weights, then transitions) by scaled forward-backward."""
        emissions = self._emissions(self._scores(features, len(labels)), sequences)
        gold_labels = labels[sequences.order]
        emissions -= emissions.max(axis=1, keepdims=True)
        exp_emissions = np.exp(emissions)
        exp_transitions = np.exp(self.transitions)
        forward = exp_emissions.copy()
        scales = exp_emissions.sum(axis=1, keepdims=True)
        for prev, curr in sequences.steps():
            forward[curr] *= forward[prev] / scales[prev] @ exp_transitions
            scales[curr] = forward[curr].sum(axis=1, keepdims=True)
        forward /= scales
        backward = np.ones_like(forward)
        expected_counts = np.zeros_like(exp_transitions)
        observed_counts = np.zeros_like(exp_transitions)
        for prev, curr in reversed(list(sequences.steps())):
            message = exp_emissions[curr] * backward[curr] / scales[curr]
            backward[prev] = message @ exp_transitions.T
            expected_counts += forward[prev].T @ message * exp_transitions
            np.add.at(observed_counts, (gold_labels[prev], gold_labels[curr]), 1)
        token_indices = np.arange(len(labels))
        loss = (
            np.log(scales).sum()
            - emissions[token_indices, gold_labels].sum()
            - (observed_counts * self.transitions).sum()
        )

        emission_grad = sequences.in_reading_order(forward * backward)
        emission_grad[token_indices, labels] -= 1
        transition_grad = expected_counts - observed_counts
        transition_grad[0] += emission_grad[sequences.firsts].sum(axis=0)
        transition_grad[:, 0] += emission_grad[sequences.lasts].sum(axis=0)
        weight_grads = [
            sum(
                np.bincount(feature_ids, label_grad, len(self.weights))
                for feature_ids in features
            )
            for label_grad in np.ascontiguousarray(emission_grad.T)
        ]
        return loss, np.vstack([np.column_stack(weight_grads), transition_grad]).ravel()

    def _doubtful(self, scores: np.ndarray) -> np.ndarray:
        """Return the indices of tokens in any span that could outscore 'outside' given best-case labels and transitions."""
        relative_transitions = self.transitions - self.transitions[0, 0]
        upper_bounds = (
            scores[:, label] + relative_transitions[:, label].max()
            for label in range(1, len(relative_transitions))
        )
        gains = (
            reduce(np.maximum, upper_bounds, scores[:, 0] - IMPOSSIBLE_PENALTY)
            - scores[:, 0]
        )
        prefix_sums = np.append(0, np.cumsum(gains, dtype=np.float64))
        max_span_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        return np.flatnonzero(max_span_gain + relative_transitions[:, 0].max() >= 0)

    def _viterbi(self, scores: np.ndarray, sequences: PackedSequences) -> np.ndarray:
        trellis = np.ascontiguousarray(self._emissions(scores, sequences).T)
        steps = list(sequences.steps())
        for prev, curr in steps:
            trellis[:, curr] += (
                trellis[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
        for prev, curr in reversed(steps):
            trellis[:, prev] += self.transitions[:, trellis[:, curr].argmax(axis=0)]
        return sequences.in_reading_order(trellis.argmax(axis=0))

    def _scores(self, features: Iterable[np.ndarray], token_count: int) -> np.ndarray:
        scores = np.zeros((token_count, len(self.transitions)), self.weights.dtype)
        for feature_ids in features:
            scores += self.weights.take(feature_ids, axis=0)
        return scores

    def _emissions(self, scores: np.ndarray, sequences: PackedSequences) -> np.ndarray:
        """Add each sequence's start and end transitions to `scores` in place, and return the scores in packed order."""
        scores[sequences.firsts] += self.transitions[0]
        scores[sequences.lasts] += self.transitions[:, 0]
        return scores.take(sequences.order, axis=0)
