import pytest

from rinkline.operators.ordering import (
    first_per_group,
    last_per_group,
    with_group_position,
    with_running_totals,
)
from rinkline.operators.skew import look_up
from tests.comparing import values


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with half of its rows on one hot key and one group with a null key."""
    group_key_expr = (
        "case when id % 2 = 0 then 'hot' when id % 7 > 0 then string(id % 5) end"
    )
    return spark.range(1000).selectExpr(
        "id", f"{group_key_expr} as name", "id * 37 % 11 as amount"
    )


def test_first_and_last_row_of_each_group(skewed):
    expected = values(skewed.groupBy("name").agg({"id": "max"}))
    assert (
        values(last_per_group(skewed.union(skewed), ["name"], ["id"]), "name", "id")
        == expected
    )
    assert (
        values(first_per_group(skewed, ["name"], ["id desc"]), "name", "id") == expected
    )


def test_row_numbers_across_partitions_match_window_function(skewed):
    expected_df = skewed.selectExpr(
        "*",
        "row_number() over (partition by name order by amount desc, id) - 1",
        "count(*) over (partition by name)",
    )
    assert sorted(
        with_group_position(skewed, ["name"], ["amount desc", "id"]).collect()
    ) == sorted(expected_df.collect())


@pytest.mark.parametrize("by", [["name"], []])
def test_running_totals_across_partitions_match_window_function(skewed, by):
    partition_clause = "partition by name" if by else ""
    preceding_sum_expr = (
        f"sum(amount) over ({partition_clause} order by id desc) - amount"
    )
    expected_df = skewed.selectExpr(
        "*", preceding_sum_expr, f"sum(amount) over ({partition_clause})"
    )
    assert sorted(
        with_running_totals(skewed, by, ["id desc"], ["amount"]).collect()
    ) == sorted(expected_df.collect())


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_salted_and_broadcast_lookups_match_left_join(skewed, broadcast_rows):
    lookup_df = skewed.where("name is distinct from '3'").groupBy("name").count()
    actual_df = look_up(
        skewed, lookup_df, "name", ["id"], broadcast_rows=broadcast_rows
    )
    assert values(actual_df) == values(
        skewed.join(lookup_df, "name", "left"), *actual_df.columns
    )


def test_salted_lookup_distributes_hot_key_across_partitions(spark, skewed):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.createDataFrame(skewed.toArrow())
    joined_df = look_up(
        df, df.groupBy("name").count(), "name", ["id"], broadcast_rows=0
    )
    partition_ids = (
        joined_df.selectExpr("name", "count", "spark_partition_id() as task")
        .toPandas()
        .query("name == 'hot'")
        .task
    )
    assert partition_ids.value_counts(normalize=True).max() < 0.5
