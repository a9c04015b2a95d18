import numpy as np
import pytest

from rinkline.operators.sums import FAN_IN, sum_batches


@pytest.mark.parametrize(("rows", "tasks"), [(0, 1), (1000, 3), (1000, FAN_IN + 2)])
def test_sum_batches_is_independent_of_task_count(spark, rows, tasks):
    def count_last_digits(batch):
        return np.bincount(batch["id"].to_numpy() % 10, minlength=10)

    assert (
        sum_batches(
            spark.range(rows, numPartitions=20), count_last_digits, 10, tasks
        ).tolist()
        == [rows / 10] * 10
    )
