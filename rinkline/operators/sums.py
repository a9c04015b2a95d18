"""Tree aggregation of a large NumPy statistic over all rows, for model fits that make one pass per iteration."""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

FAN_IN = 16
PARTITIONS_PER_TASK = 8

Statistic = Callable[[pa.RecordBatch], np.ndarray]


def get_task_count(df: DataFrame) -> int:
    """Choose the task count for a pass over checkpointed data. Each task emits a full vector, so it reads several partitions."""
    num_partitions = df.rdd.getNumPartitions()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        min(num_partitions, 2 * num_cores),
        math.ceil(num_partitions / PARTITIONS_PER_TASK),
        1,
    )


def sum_batches(
    rows: DataFrame, statistic: Statistic, size: int, tasks: int
) -> np.ndarray:
    """Sum `statistic`, which returns a vector of length `size`, over all Arrow batches of `rows`.

    Partial sums are merged by tree aggregation, so no node receives many more than `FAN_IN` of them.
    """
    partial_sums = rows.coalesce(tasks).mapInArrow(
        partial(_compute_partial_sum, statistic, size), "total binary"
    )
    while tasks > FAN_IN:
        tasks = math.ceil(tasks / FAN_IN)
        partial_sums = partial_sums.repartition(tasks).mapInArrow(
            partial(_compute_partial_sum, _merge_partial_sums, size), "total binary"
        )
    return sum(
        (np.frombuffer(row.total) for row in partial_sums.collect()), np.zeros(size)
    )


def _compute_partial_sum(
    statistic: Statistic, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch(
        {"total": [sum(map(statistic, batches), np.zeros(size)).tobytes()]}
    )


def _merge_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
    return sum(np.frombuffer(partial_sum.as_buffer()) for partial_sum in batch["total"])
