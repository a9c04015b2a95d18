"""A hidden Markov model of symbol sequences: exact likelihoods and Baum-Welch counts (Rabiner 1989).

Sequences are concatenated, each terminated by `END_SYMBOL`. Only state 0 emits that symbol, so its transitions are
the initial state distribution and the whole stream forms a single chain. The stream is split into lanes (contiguous
chunks) that are vectorised together. Each lane's transfer matrix gives the exact starting distribution of the next
lane, which makes one very long sequence as cheap to process as many short ones.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

END_SYMBOL = 0
# Keeping every transition probability positive bounds how fast the products shrink between two rescalings.
MIN_TRANSITION_PROB = 1e-7
RESCALE_INTERVAL = 4
INITIAL_SELF_TRANSITION_PROB = 0.9
SYMBOL_PRIOR = 0.25


class _ForwardPass(NamedTuple):
    """Forward pass results by step and lane.

    Holds the `symbols`, their emission probabilities per state (`chances`), the forward variables after each symbol
    (`alphas`) and their scaling factors (`scales`).
    """

    symbols: np.ndarray
    chances: np.ndarray
    alphas: np.ndarray
    scales: np.ndarray
    transfers: np.ndarray


@dataclass(frozen=True)
class HiddenMarkov:
    """An HMM where `transitions[i, j]` is P(next state j | state i) and `emissions[i, s]` is P(symbol s | state i)."""

    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def first_guess(
        cls, frequencies: np.ndarray, num_states: int, seed: int = 0
    ) -> "HiddenMarkov":
        """Initialise the `END_SYMBOL` state plus `num_states` states with likely self-transitions and random emissions."""
        rng = np.random.default_rng(seed)
        emission_counts = (
            frequencies * rng.dirichlet(np.ones(num_states), len(frequencies)).T
        )
        transitions = np.ones((num_states + 1, num_states + 1))
        transitions[1:, 1:] = rng.dirichlet(np.ones(num_states), num_states) * (
            1 - INITIAL_SELF_TRANSITION_PROB
        )
        transitions[1:, 1:] += INITIAL_SELF_TRANSITION_PROB * np.eye(num_states)
        transitions[:, 0] = (frequencies[END_SYMBOL] + 1) / (frequencies.sum() + 2)
        return cls(
            _normalise_rows(_normalise_rows(transitions) + MIN_TRANSITION_PROB),
            _smooth_emissions(emission_counts),
        )

    @property
    def count_size(self) -> int:
        return 1 + self.transitions.size + self.emissions.size

    def log_chances(self, stream: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each symbol, given the preceding symbols in its sequence."""
        scales = self._forward(stream, np.float64).scales.T.ravel()[: len(stream)]
        return np.log(scales) + np.log(self.emissions.max(axis=0))[stream]

    def expected_counts(self, stream: np.ndarray) -> np.ndarray:
        """Return the log-likelihood, followed by the expected transition and emission counts (the E-step).

        Counts are additive across streams and are computed in single precision.
        """
        symbols, state_probs, alphas, scales, transfers = self._forward(
            stream, np.float32
        )
        transitions = self.transitions.astype(np.float32)
        transition_counts = np.zeros(self.transitions.shape)
        betas = _propagate_across_lanes(
            transfers[::-1].transpose(0, 2, 1), np.ones(len(transitions))
        )[:, ::-1]
        betas = betas / (alphas[-1] * betas).sum(axis=0)
        for step in reversed(range(len(symbols))):
            weighted_betas = state_probs[:, step] * betas / scales[step]
            transition_counts += alphas[step] @ weighted_betas.T
            np.multiply(alphas[step + 1], betas, out=state_probs[:, step])
            betas = transitions @ weighted_betas
        emission_counts = np.array(
            [
                np.bincount(
                    symbols.ravel(), posteriors.ravel(), self.emissions.shape[1]
                )
                for posteriors in state_probs
            ]
        )
        transition_counts *= self.transitions
        padding = symbols.size - len(stream)
        transition_counts[0, 0], emission_counts[0, END_SYMBOL] = (
            max(transition_counts[0, 0] - padding, 0),
            emission_counts[0, END_SYMBOL] - padding,
        )
        log_scale_sum = np.log(scales.T.ravel()[: len(stream)]).sum(dtype=np.float64)
        log_likelihood = log_scale_sum + emission_counts.sum(axis=0) @ np.log(
            self.emissions.max(axis=0)
        )
        return np.concatenate(
            [[log_likelihood], transition_counts.ravel(), emission_counts.ravel()]
        )

    def reestimated(self, counts: np.ndarray) -> "HiddenMarkov":
        """Return the model re-estimated from summed `expected_counts`, with light smoothing (the M-step)."""
        transition_counts, emission_counts = np.split(
            counts[1:], [self.transitions.size]
        )
        transitions = _normalise_rows(
            transition_counts.reshape(self.transitions.shape)
            + 1 / len(self.transitions)
        )
        emissions = _smooth_emissions(emission_counts.reshape(self.emissions.shape)[1:])
        return HiddenMarkov(
            _normalise_rows(transitions + MIN_TRANSITION_PROB), emissions
        )

    def _forward(self, stream: np.ndarray, dtype: type) -> _ForwardPass:
        """Run the scaled forward algorithm, with each symbol's emission probabilities divided by their maximum."""
        num_lanes = math.isqrt(len(stream)) + 1
        num_states = len(self.transitions)
        padded = np.pad(
            stream, (0, -len(stream) % num_lanes), constant_values=END_SYMBOL
        )
        symbols = np.ascontiguousarray(padded.reshape(num_lanes, -1).T, np.intp)
        emission_probs = (
            (self.emissions / self.emissions.max(axis=0))
            .astype(dtype)
            .take(symbols, axis=1)
        )
        transitions_t = np.ascontiguousarray(self.transitions.T, dtype)

        transfers = np.repeat(
            np.eye(num_states, dtype=dtype)[:, :, None], num_lanes, axis=2
        )
        for step in range(len(symbols)):
            transfers = (transitions_t @ transfers.reshape(num_states, -1)).reshape(
                transfers.shape
            )
            transfers *= emission_probs[:, None, step]
            if step % RESCALE_INTERVAL == 0:
                transfers *= 1 / transfers.sum(axis=(0, 1))
        transfers = np.ascontiguousarray(transfers.transpose(2, 0, 1))

        alphas = np.empty((len(symbols) + 1, num_states, num_lanes), dtype)
        scales = np.empty(symbols.shape, dtype)
        alphas[0] = _propagate_across_lanes(transfers, np.eye(num_states)[0])
        for step in range(len(symbols)):
            unscaled_alphas = (transitions_t @ alphas[step]) * emission_probs[:, step]
            np.divide(
                unscaled_alphas,
                unscaled_alphas.sum(axis=0, out=scales[step]),
                out=alphas[step + 1],
            )
        return _ForwardPass(symbols, emission_probs, alphas, scales, transfers)


def _propagate_across_lanes(transfers: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Propagate `vector` through `transfers` and return its normalised value on entry to each lane, one per column."""
    entry_vectors = np.empty((len(vector), len(transfers)), transfers.dtype)
    for lane, transfer in enumerate(transfers):
        entry_vectors[:, lane] = vector = vector / vector.sum()
        vector = transfer @ vector
    return entry_vectors


def _smooth_emissions(emission_counts: np.ndarray) -> np.ndarray:
    """Build the emission matrix from the counts of all states except 0.

    Each symbol gets a pseudocount of `SYMBOL_PRIOR`, split across states in proportion to their occupancy.
    """
    occupancy = emission_counts[:, END_SYMBOL + 1 :].sum(axis=1, keepdims=True) + 1
    emissions = np.zeros((len(emission_counts) + 1, emission_counts.shape[1]))
    emissions[0, END_SYMBOL], emissions[1:, END_SYMBOL + 1 :] = (
        1,
        emission_counts[:, END_SYMBOL + 1 :]
        + SYMBOL_PRIOR * occupancy / occupancy.sum(),
    )
    return _normalise_rows(emissions)


def _normalise_rows(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=1, keepdims=True)
