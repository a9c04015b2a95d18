"""Lookup joins and deduplication for skewed inputs, where one key may hold a large share of the rows."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from rinkline.functions.sql import with_columns
from rinkline.runtime import BROADCAST_ROWS, checkpoint

NUM_SALTS = 4096


def look_up(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    row_id: Sequence[str],
    condition: str = "true",
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Left-join `rows` to a narrow lookup `table` on `key` and an optional extra `condition`.

    A table of at most `broadcast_rows` rows is broadcast. Otherwise the join is salted by hashing
    `row_id`, and each lookup row is replicated only for the salts that occur with its key. A hot key
    is spread over up to `NUM_SALTS` join keys, while a key with a single row needs no replication.
    """
    lookup = checkpoint(table.withColumnRenamed(key, "_key"))
    join_condition = f"{key} = _key and {condition}"
    if lookup.count() <= broadcast_rows:
        return rows.join(broadcast(lookup), expr(join_condition), "left").drop("_key")
    salted_rows = with_columns(
        rows, _row_salt=f"pmod(hash({', '.join(row_id)}), {NUM_SALTS})"
    )
    salted_lookup = lookup.join(
        salted_rows.selectExpr(f"{key} as _key", "_row_salt as _salt").distinct(),
        "_key",
    )
    return salted_rows.join(
        salted_lookup, expr(f"_row_salt = _salt and {join_condition}"), "left"
    ).drop("_key", "_salt", "_row_salt")


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, size: int) -> DataFrame:
    """Semi-join `rows` to `keys` if its row count `size` allows a broadcast; otherwise skip it to avoid a shuffle."""
    if size == 0:
        return rows.filter("false")
    return (
        rows.join(broadcast(keys), keys.columns, "left_semi")
        if size <= BROADCAST_ROWS
        else rows
    )


def deduplicate_rows(rows: DataFrame, row_id: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame, assuming rows with the same `row_id` are identical.

    In batch mode Spark deduplicates before the shuffle, and comparing whole rows keeps that a hash aggregation.
    Streaming has no such map-side step, so it is added here, and the state store holds only the ids.
    """
    return (
        deduplicate_within_batches(rows).dropDuplicates([row_id])
        if rows.isStreaming
        else rows.distinct()
    )


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch to reduce the shuffle volume from heavily duplicated rows."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema.toNullable())
