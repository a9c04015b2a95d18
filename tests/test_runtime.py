from types import SimpleNamespace

import pytest

from rinkline.runtime import (
    broadcast_if_small,
    collect_parameters,
    concurrently,
    resolve_output_dir,
    get_shared_dir,
)


def test_output_dir_defaults_to_unique_path_under_shared_dir(spark):
    first = resolve_output_dir(spark, "job")
    second = resolve_output_dir(spark, "job")
    assert first != second and first.startswith(get_shared_dir(spark))
    assert resolve_output_dir(spark, "job", "/given") == "/given"


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_broadcasts_only_within_row_limit(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, max_rows=9) is df
    broadcast_df = broadcast_if_small(df, max_rows=10)
    assert broadcast_df is not df and broadcast_df.count() == 10


def test_collect_parameters_raises_instead_of_truncating(spark):
    assert len(collect_parameters(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_parameters(spark.range(3), 2, "rows")


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert concurrently(spark, [spark.range(size).count for size in range(12)]) == list(
        range(12)
    )
    with pytest.raises(ZeroDivisionError):
        concurrently(spark, [lambda: 1, lambda: 1 / 0])
