import pytest

from rinkline.models.training import repartition_for_training


@pytest.mark.parametrize(
    ("row_count", "tasks"),
    [(0, 2), (35_000, 2), (350_000, 3), (3_500_000, 12), (21_000_000, 24)],
)
def test_training_partition_count_scales_with_row_count(spark, row_count, tasks):
    df = repartition_for_training(
        spark.range(100).selectExpr("id as game_id", "0 as event_idx"), row_count
    )
    assert df.rdd.getNumPartitions() == tasks and df.count() == 100
