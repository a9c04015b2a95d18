"""Newton's method for linear classifiers, for cases where Spark ML lacks the required objective or precision.

Each iteration is one Spark job: tasks aggregate losses, gradients and Hessians per partition for several
models at once, and only the sums are collected to the driver. The intercept is the last element of a weight vector.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from rinkline.functions.sql import aggregate, with_columns, literal

NO_FOLD = -1
MAX_PASSES = 100
MAX_LASSO_ITERATIONS = 20_000
# Task completion order is nondeterministic, so floating-point sums can differ slightly between passes.
SUMMATION_TOLERANCE = 1e-12

# Maps the margins y * z, with y = +-1, to the per-row loss and its first and second derivatives.
LossFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def log_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    loss = np.logaddexp(0, -margins)
    probability = np.exp(-loss)
    return loss, probability - 1, probability * (1 - probability)


class LossStatistics(NamedTuple):
    """Loss, gradient and Hessian summed over the training rows, plus held-out row and correct prediction counts."""

    loss: float
    held_out_rows: float
    held_out_hits: float
    gradient: np.ndarray
    hessian: np.ndarray


def sum_over_rows(
    rows: DataFrame,
    columns: Sequence[str],
    statistic_fn: Callable[..., np.ndarray],
    shape: Sequence[int],
) -> np.ndarray:
    """Sum `statistic_fn(inputs, labels, folds)`, an array of the given `shape`, over all batches of `rows`.

    `inputs` holds the `columns` and a constant 1 for the intercept. Without a `fold` column, all rows are in fold 0.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            inputs = np.array(
                [*(batch[name].to_numpy() for name in columns), np.ones(batch.num_rows)]
            ).T
            total += statistic_fn(
                inputs, batch["label"].to_numpy(), batch["fold"].to_numpy()
            )
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"slot": nonzero_indices, "amount": total.ravel()[nonzero_indices]}
        )

    input_df = rows.selectExpr(
        *columns, "label", "fold" if "fold" in rows.columns else "0 as fold"
    )
    sums_df = aggregate(
        input_df.mapInArrow(sum_partition, "slot bigint, amount double"),
        ["slot"],
        amount="sum(amount)",
    )
    sums_table = sums_df.toArrow()
    total = np.zeros(shape)
    total.flat[sums_table["slot"].to_numpy()] = sums_table["amount"].to_numpy()
    return total


def measure(
    rows: DataFrame,
    columns: Sequence[str],
    loss: LossFunction,
    models: Sequence[tuple[np.ndarray, int]],
) -> list[LossStatistics]:
    """Compute loss statistics for all `models` in one pass. Each model is a (weights, held-out fold) pair."""
    num_weights = len(columns) + 1

    def compute_batch_stats(
        inputs: np.ndarray, labels: np.ndarray, folds: np.ndarray
    ) -> np.ndarray:
        signs, sums = 2.0 * labels - 1, []
        for weights, held_out_fold in models:
            scores, train_mask = inputs @ weights, folds != held_out_fold
            losses, slope, curvature = (
                term * train_mask for term in loss(signs * scores)
            )
            scalar_stats = [
                losses.sum(),
                np.sum(~train_mask),
                np.sum(~train_mask & ((scores > 0) == labels)),
            ]
            sums.append(
                np.concatenate(
                    [
                        scalar_stats,
                        (slope * signs) @ inputs,
                        ((inputs.T * curvature) @ inputs).ravel(),
                    ]
                )
            )
        return np.array(sums)

    totals = sum_over_rows(
        rows,
        columns,
        compute_batch_stats,
        (len(models), 3 + num_weights + num_weights * num_weights),
    )
    return [
        LossStatistics(
            *sums[:3],
            sums[3 : 3 + num_weights],
            sums[3 + num_weights :].reshape(num_weights, num_weights),
        )
        for sums in totals
    ]


def solve_psd_system(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a positive semi-definite linear system that may be badly scaled or rank-deficient."""
    scale = np.sqrt(np.where(matrix.diagonal() > 0, matrix.diagonal(), 1))
    return (
        np.linalg.lstsq(matrix / np.outer(scale, scale), rhs / scale, rcond=1e-12)[0]
        / scale
    )


def linear_log_odds(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Compute the log-odds, adding terms sequentially so that identical rows get exactly the same score."""
    return sum(
        map(np.multiply, weights[:-1], inputs.T), np.full(len(inputs), weights[-1])
    )


class LogOddsModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that adds a `score` column by applying the sigmoid to linear log-odds."""

    terms = Param(
        Params._dummy(),
        "terms",
        "the coefficient of each input column and of 'intercept'",
    )

    @classmethod
    def of(cls, columns: Sequence[str], weights: np.ndarray) -> "LogOddsModel":
        return cls()._set(
            terms=dict(zip([*columns, "intercept"], weights.tolist(), strict=True))
        )

    @property
    def coefficients(self) -> dict[str, float]:
        return dict(self.getOrDefault(self.terms))

    def _transform(self, rows: DataFrame) -> DataFrame:
        weights = self.coefficients
        intercept = weights.pop("intercept")
        terms = [
            literal(intercept),
            *(f"{literal(weight)} * {name}" for name, weight in weights.items()),
        ]
        return with_columns(rows, score=f"1 / (1 + exp(-({' + '.join(terms)})))")


def fit_linear_boosting(
    rows: DataFrame, columns: Sequence[str], trials: Sequence[tuple[float, int, int]]
) -> list[np.ndarray]:
    """Fit weights for each (learning rate, step count, held-out fold) trial, sharing each pass over the data.

    Trials start from the base goal rate and take damped Newton steps on the summed log-loss plus half the squared weights.
    """
    learning_rates, max_steps, folds = zip(*trials, strict=True)
    weights = np.zeros((len(trials), len(columns) + 1))
    penalty = np.diag([1.0] * len(columns) + [0.0])
    for initial_weights, stats in zip(
        weights,
        measure(rows, columns, log_loss, list(zip(weights, folds))),
        strict=True,
    ):
        # At zero weights, the intercept's second derivative is rows / 4 and its gradient is rows / 2 - goals.
        half_count = 2 * stats.hessian[-1, -1]
        intercept_gradient = stats.gradient[-1]
        initial_weights[-1] = np.log(
            (half_count - intercept_gradient + 0.5)
            / (half_count + intercept_gradient + 0.5)
        )
    active_trials, step = range(len(trials)), 0
    while active_trials := [
        index for index in active_trials if step < max_steps[index]
    ]:
        prev_weights, step = weights.copy(), step + 1
        all_stats = measure(
            rows,
            columns,
            log_loss,
            [(prev_weights[index], folds[index]) for index in active_trials],
        )
        for index, (*_, gradient, hessian) in zip(
            active_trials, all_stats, strict=True
        ):
            weights[index] -= learning_rates[index] * solve_psd_system(
                hessian + penalty, gradient + penalty @ prev_weights[index]
            )
        active_trials = [
            index
            for index in active_trials
            if not np.allclose(prev_weights[index], weights[index], 1e-9, 1e-12)
        ]
    return list(weights)


@dataclass
class LinearFitState:
    """Optimiser state for a linear classifier minimising penalty + `cost` * loss, with `dropped` weights fixed at 0.

    The penalty is the L1 norm if `sparse`, otherwise half the squared L2 norm, excluding a `free_intercept`.
    The fit converges when the next step's expected relative improvement in the objective is below `tolerance`.
    """

    weights: np.ndarray
    cost: float = 1.0
    sparse: bool = False
    free_intercept: bool = False
    held_out: int = NO_FOLD
    tolerance: float = 1e-13
    dropped: list[int] = field(default_factory=list)
    objective: float = inf
    measurement: LossStatistics | None = None
    trial: np.ndarray | None = field(init=False)

    def __post_init__(self) -> None:
        self.trial = self.weights

    def advance(self, stats: LossStatistics) -> None:
        """Accept `trial` and propose the next, or halve the step if the objective rose. `trial` is None on convergence."""
        objective = self._penalty(self.trial) + self.cost * stats.loss
        if objective > self.objective * (1 + SUMMATION_TOLERANCE):
            self.trial = (self.trial + self.weights) / 2
            return
        self.weights, self.objective, self.measurement = self.trial, objective, stats
        proposal = self.newton_point()
        step = proposal - self.weights
        expected_loss = stats.loss + step @ (stats.gradient + stats.hessian @ step / 2)
        expected_improvement = (
            objective - self._penalty(proposal) - self.cost * expected_loss
        )
        self.trial = (
            proposal if expected_improvement > self.tolerance * objective else None
        )

    def drop_weakest(self) -> None:
        """Fix the remaining weight with the smallest magnitude at zero, and warm-start from the last loss statistics."""
        remaining = [
            index for index in range(len(self.weights) - 1) if index not in self.dropped
        ]
        self.dropped.append(min(remaining, key=lambda index: abs(self.weights[index])))
        self.trial, self.objective = self.newton_point(), inf

    def newton_point(self) -> np.ndarray:
        active = np.setdiff1d(np.arange(len(self.weights)), self.dropped)
        hessian = self.cost * self.measurement.hessian[np.ix_(active, active)]
        rhs = (
            self.cost
            * (self.measurement.hessian @ self.weights - self.measurement.gradient)[
                active
            ]
        )
        solution = np.zeros_like(self.weights)
        ridge = np.diag(self._penalised[active])
        solution[active] = (
            _solve_lasso(hessian, rhs, self.weights[active])
            if self.sparse
            else solve_psd_system(hessian + ridge, rhs)
        )
        return solution

    @property
    def _penalised(self) -> np.ndarray:
        return np.append(np.ones(len(self.weights) - 1), not self.free_intercept)

    def _penalty(self, weights: np.ndarray) -> float:
        return (
            np.abs(weights).sum() if self.sparse else self._penalised @ weights**2 / 2
        )


def fit_until_convergence(
    rows: DataFrame,
    columns: Sequence[str],
    states: Sequence[LinearFitState],
    loss: LossFunction = squared_hinge,
) -> None:
    """Optimise all `states` in place until they converge, sharing each pass over the data."""
    for _ in range(MAX_PASSES):
        pending = [state for state in states if state.trial is not None]
        if not pending:
            return
        all_stats = measure(
            rows, columns, loss, [(state.trial, state.held_out) for state in pending]
        )
        for state, stats in zip(pending, all_stats, strict=True):
            state.advance(stats)
    raise ArithmeticError(f"A linear fit did not converge in {MAX_PASSES} passes.")


def _solve_lasso(hessian: np.ndarray, rhs: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Minimise w'Hw / 2 - rhs'w + |w| by coordinate descent."""
    weights = np.where(hessian.diagonal() > 0, start, 0.0)
    for _ in range(MAX_LASSO_ITERATIONS):
        prev_weights = weights.copy()
        for index in np.flatnonzero(hessian.diagonal()):
            partial_residual = (
                rhs[index]
                - hessian[index] @ weights
                + hessian[index, index] * weights[index]
            )
            weights[index] = (
                partial_residual - min(max(partial_residual, -1), 1)
            ) / hessian[index, index]
        if (
            np.square(weights - prev_weights) @ hessian.diagonal()
            <= 1e-22 * np.square(weights) @ hessian.diagonal()
        ):
            break
    return weights
