"""Distributed neural network training by iterative parameter mixing (McDonald, Hall and Mann 2010).

In each epoch, every task starts from the same weights and runs Adam on its own partition, and Spark averages the
resulting weights. An epoch is one Spark job but many optimizer steps, so larger datasets need fewer epochs.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rinkline.functions.randomness import seeded_hash
from rinkline.models.decayed_network import (
    MOMENTUM,
    SCALE_MOMENTUM,
    SMALLEST_SCALE,
    Perceptron,
)
from rinkline.models.linear import log_loss
from rinkline.operators.plays import PLAY_KEY
from rinkline.operators.sums import sum_batches, get_task_count
from rinkline.runtime import checkpoint

MINI_BATCH_SIZE = 500
LEARNING_RATE = 0.005
EARLY_STOPPING_PATIENCE = 3
MIN_TASKS = 12
MAX_ROWS_PER_TASK = 500_000


def fit_with_parameter_averaging(
    rows: DataFrame,
    features_col: str,
    watched: str,
    layer_sizes: tuple[int, ...],
    max_epochs: int,
    min_improvement: float,
) -> Perceptron:
    """Return the network with the lowest validation loss. Rows matching `watched` are held out for validation.

    Training stops after `max_epochs`, or after `EARLY_STOPPING_PATIENCE` consecutive epochs that fail to lower the
    validation loss by `min_improvement`.
    """
    num_goals, num_shots = (
        rows.filter(f"not {watched}").selectExpr("sum(label)", "count(*)").first()
    )
    num_partitions = MIN_TASKS * math.ceil(num_shots / MIN_TASKS / MAX_ROWS_PER_TASK)
    inputs = vector_to_array(col(features_col), "float32").alias("inputs")
    with_shuffle_key = rows.select(
        inputs,
        "label",
        expr(f"{watched} watched"),
        expr(f"{seeded_hash(PLAY_KEY, 'step')} draw"),
    )
    shuffled = with_shuffle_key.repartition(
        num_partitions, "draw"
    ).sortWithinPartitions("draw")
    blocks = checkpoint(
        shuffled.mapInArrow(_to_matrix_blocks, "fitted binary, watched binary")
    )

    network = Perceptron.random(
        layer_sizes, math.log((num_goals + 0.5) / (num_shots - num_goals + 0.5))
    )
    best_network = network
    best_loss = math.inf
    epochs_without_improvement = 0
    for _ in range(max_epochs):
        partial_results = blocks.mapInArrow(
            partial(_train_local_epoch, network), "sums binary"
        )
        sums = sum_batches(
            partial_results,
            _sum_partial_results,
            3 + len(network.weights),
            get_task_count(blocks),
        )
        val_count, val_loss_sum, train_count = sums[:3]
        improvement = best_loss - (val_loss := val_loss_sum / val_count)
        if improvement > 0:
            best_network, best_loss = network, val_loss
        epochs_without_improvement = (
            0 if improvement >= min_improvement else epochs_without_improvement + 1
        )
        if epochs_without_improvement == EARLY_STOPPING_PATIENCE:
            return best_network
        network = Perceptron(layer_sizes, sums[3:] / train_count)
    return network if epochs_without_improvement == 0 else best_network


def _to_matrix_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise inputs and labels as training and validation matrices, so that epochs need no per-row conversion."""
    for batch in batches:
        inputs = batch["inputs"].flatten().to_numpy().reshape(batch.num_rows, -1)
        block = np.column_stack([inputs, batch["label"].to_numpy()]).astype(np.float32)
        is_validation = batch["watched"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "fitted": [block[~is_validation].tobytes()],
                "watched": [block[is_validation].tobytes()],
            }
        )


def _train_local_epoch(
    start: Perceptron, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train for one epoch on a partition, starting from the network `start`.

    Yields the validation row count, the total validation loss of `start`, the training row count, and the updated
    weights multiplied by the training row count.
    """
    evaluator = _InPlaceOptimizer(start)
    optimizer = _InPlaceOptimizer(start)
    sums = np.zeros(3)
    for blocks in (
        blocks for batch in batches for blocks in zip(*batch.columns, strict=True)
    ):
        train_block, val_block = (
            np.frombuffer(x.as_buffer(), np.float32).reshape(-1, start.widths[0] + 1)
            for x in blocks
        )
        for rows in _split_mini_batches(val_block):
            sums[:2] += len(rows), log_loss(
                (2 * rows[:, -1] - 1) * evaluator.log_odds(rows)
            )[0].sum(dtype=np.float64)
        for rows in _split_mini_batches(train_block):
            optimizer.step(rows)
        sums[2] += len(train_block)
    yield pa.record_batch(
        {"sums": [np.append(sums, sums[2] * optimizer.weights).tobytes()]}
    )


def _split_mini_batches(block: np.ndarray) -> list[np.ndarray]:
    return (
        np.array_split(block, math.ceil(len(block) / MINI_BATCH_SIZE))
        if len(block)
        else []
    )


class _InPlaceOptimizer:
    """Adam without weight decay, using preallocated buffers because allocation would otherwise dominate small steps.

    Each layer's activations have one column per mini-batch row, plus a final row of ones for the bias term.
    """

    def __init__(self, start: Perceptron) -> None:
        self.widths = start.widths
        self.weights = start.weights.copy()
        self.steps = 0
        self.single, self.gradient, self.direction, self.scale, self.change = np.zeros(
            (5, len(self.weights)), "f4"
        )
        self.single[:] = start.single.weights
        self.matrices, self.slopes = self._by_layer(self.single), self._by_layer(
            self.gradient
        )
        self.room = np.empty(
            (2, len(self.matrices), (max(self.widths) + 1) * MINI_BATCH_SIZE), "f4"
        )

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Run a forward pass on up to `MINI_BATCH_SIZE` labelled rows. Activations are kept until the next call."""
        activations = self._shaped(self.room[0], len(rows))
        activations[0][:-1], activations[0][-1] = rows[:, :-1].T, 1
        for matrix, (layer_input, layer_output) in zip(
            self.matrices[:-1], pairwise(activations), strict=True
        ):
            units, layer_output[-1] = (
                np.matmul(matrix.T * 0.5, layer_input, out=layer_output[:-1]),
                1,
            )
            np.tanh(units, out=units)
            units *= 0.5
            units += 0.5
        return self.matrices[-1].T @ activations[-1]

    def step(self, rows: np.ndarray) -> None:
        errors = (np.tanh(self.log_odds(rows) / 2) / 2 + 0.5 - rows[:, -1]) / len(rows)
        activations, error_buffers = (
            self._shaped(buffers, len(rows)) for buffers in self.room
        )
        for layer in reversed(range(len(activations))):
            np.matmul(activations[layer], errors.T, out=self.slopes[layer])
            if layer:
                errors = np.dot(
                    self.matrices[layer][:-1], errors, out=error_buffers[layer][:-1]
                )
                units = activations[layer][:-1]
                errors *= units
                errors *= np.subtract(1, units, out=units)
        self._follow_gradient()

    def _follow_gradient(self) -> None:
        self.steps, update = self.steps + 1, self.change
        self.direction *= MOMENTUM
        self.direction += np.multiply(self.gradient, 1 - MOMENTUM, out=update)
        self.scale *= SCALE_MOMENTUM
        self.scale += np.multiply(
            np.square(self.gradient, out=update), 1 - SCALE_MOMENTUM, out=update
        )
        np.sqrt(
            np.multiply(self.scale, 1 / (1 - SCALE_MOMENTUM**self.steps), out=update),
            out=update,
        )
        update += SMALLEST_SCALE
        np.divide(self.direction, update, out=update)
        update *= LEARNING_RATE / (1 - MOMENTUM**self.steps)
        self.weights -= update
        self.single[:] = self.weights

    def _by_layer(self, flat: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum(
            [(fan_in + 1) * fan_out for fan_in, fan_out in pairwise(self.widths)]
        )
        return [
            segment.reshape(-1, width)
            for segment, width in zip(
                np.split(flat, ends[:-1]), self.widths[1:], strict=True
            )
        ]

    def _shaped(self, buffers: np.ndarray, rows: int) -> list[np.ndarray]:
        layers = zip(buffers, self.widths[:-1], strict=True)
        return [flat[: (width + 1) * rows].reshape(-1, rows) for flat, width in layers]


def _sum_partial_results(batch: pa.RecordBatch) -> np.ndarray:
    return sum(np.frombuffer(sums.as_buffer()) for sums in batch["sums"])
