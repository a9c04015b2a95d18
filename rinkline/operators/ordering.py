"""Skew-resistant ranking and running totals for groups of any size.

A plain window function sorts each group in a single task. These operators either limit each group
before the shuffle, or range-partition it and combine the per-partition subtotals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, desc

from rinkline.functions.sql import aggregate, with_columns
from rinkline.runtime import broadcast_if_small, checkpoint

PRECEDING_ROWS_FRAME = "rows between unbounded preceding and 1 preceding"


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    count: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `count` rows of each group, with a 1-based row number in `rank_column`.

    Spark applies the limit both before and after the shuffle, so a hot key shuffles at most `count` rows per task.
    """
    row_number_sql = f"row_number() over (partition by {', '.join(by)} order by {', '.join(order_by)})"
    return with_columns(df, **{rank_column: row_number_sql}).filter(
        f"{rank_column} <= {count}"
    )


def first_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group when sorted by `order_by`."""
    return top_n_per_group(df, by, order_by, 1, "_rank").drop("_rank")


def last_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group when sorted by `order_by`."""
    return first_per_group(df, by, [f"{column} desc" for column in order_by])


def with_group_position(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's 0-based `position` within its group and the `group_size`. `order_by` must not produce ties."""
    partitioned_df = checkpoint(
        with_columns(
            _repartition_by_range(df, by, order_by).sortWithinPartitions(
                *_parse_sort_columns([*by, *order_by])
            ),
            _slice="spark_partition_id()",
            _serial="monotonically_increasing_id()",
        )
    )
    keyed_df = with_columns(partitioned_df, _group=_group_key_sql(by))
    subtotals = aggregate(
        keyed_df, ["_group", "_slice"], size="count(*)", first_serial="min(_serial)"
    )
    offsets = subtotals.selectExpr(
        "_group",
        "_slice",
        f"{_preceding_partitions_sum_sql('size')} - first_serial as _shift",
        "sum(size) over (partition by _group) as group_size",
    )
    joined_df = keyed_df.join(
        broadcast_if_small(checkpoint(offsets)), ["_group", "_slice"]
    )
    return with_columns(joined_df, position="_serial + _shift").select(
        *df.columns, "position", "group_size"
    )


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """For each value column, add `<column>_before` (sum of the group's preceding rows) and `<column>_total`."""
    partitioned_df = checkpoint(
        with_columns(
            _repartition_by_range(df, by, order_by), _slice="spark_partition_id()"
        )
    )
    keyed_df = with_columns(partitioned_df, _group=_group_key_sql(by))
    offsets = aggregate(
        keyed_df,
        ["_group", "_slice"],
        **{name: f"sum({name})" for name in value_columns},
    ).selectExpr(
        "_group",
        "_slice",
        *(
            f"{_preceding_partitions_sum_sql(name)} as {name}_before"
            for name in value_columns
        ),
        *(
            f"sum({name}) over (partition by _group) as {name}_total"
            for name in value_columns
        ),
    )
    partition_window = f"(partition by _group, _slice order by {', '.join(order_by)} {PRECEDING_ROWS_FRAME})"
    return with_columns(
        keyed_df.join(offsets, ["_group", "_slice"]),
        **{
            f"{name}_before": f"{name}_before + coalesce(sum({name}) over {partition_window}, 0)"
            for name in value_columns
        },
    ).drop("_group", "_slice")


def _repartition_by_range(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition by the group and sort keys. Boundaries are sampled, so checkpoint before reading twice."""
    return df.repartitionByRange(*_parse_sort_columns([*by, *order_by]))


def _parse_sort_columns(order_by: Sequence[str]) -> list[Column]:
    return [
        desc(key.removesuffix(" desc")) if key.endswith(" desc") else asc(key)
        for key in order_by
    ]


def _group_key_sql(by: Sequence[str]) -> str:
    """Return SQL for a null-safe join key. Structs with null fields compare equal, so null groups still match."""
    return f"struct({', '.join(by)})" if by else "0"


def _preceding_partitions_sum_sql(column: str) -> str:
    return f"coalesce(sum({column}) over (partition by _group order by _slice {PRECEDING_ROWS_FRAME}), 0)"
