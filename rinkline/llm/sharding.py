"""Byte-balanced sharding with histogram sort (Kale and Krishnan, 1993), using only DataFrame operations.

Rows are ordered by a 64-bit key. Each pass counts the exact bytes and rows below candidate key boundaries, and
the next pass probes only between the two candidates around each unmet target. Once all splitters are known, the
rows are shuffled once. The counts also give each key range its starting slot, so that the rows of a shard can be
numbered by many tasks in parallel.
"""

from bisect import bisect_right
from collections.abc import Sequence
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from rinkline.functions.sql import literal_list
from rinkline.llm.batches import quoted_col, unique_column_name
from rinkline.runtime import checkpoint

DEFAULT_NUM_SHARDS = 8
TOLERANCE = 0.005
PROBE_BITS = 8
TIEBREAK_BITS = 24

_LOWEST_KEY, _HIGHEST_KEY = -(2**63), 2**63 - 1


class Boundary(NamedTuple):
    """A candidate splitter, with the exact byte and row counts below its key."""

    key: int
    bytes: int
    rows: int


class SplitTarget(NamedTuple):
    """A target split point, where the cumulative `measure` ('bytes' or 'rows') is within `slack` of `amount`."""

    measure: str
    amount: float
    slack: float


def content_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Return a pseudorandom sort key that keeps duplicate texts adjacent; the low bits break ties by id."""
    text_hash = shiftleft(
        shiftright(xxhash64(quoted_col(text)), TIEBREAK_BITS), TIEBREAK_BITS
    )
    return text_hash + pmod(xxhash64(quoted_col(doc_id)), lit(2**TIEBREAK_BITS))


def assign_shards(
    docs: DataFrame,
    shards: int = DEFAULT_NUM_SHARDS,
    tolerance: float = TOLERANCE,
    key: Column | None = None,
    text: str = "text",
) -> DataFrame:
    """Add `size` (the text's UTF-8 bytes plus one), a zero-based `shard`, and `slot`, the row's index in its shard.

    Shards are contiguous ranges of the long `key`, which defaults to `content_key`. Each splitter is within
    `tolerance` (a fraction of a shard's bytes) of its ideal position, or as close as row boundaries allow. Duplicate
    texts are split across shards only when balancing requires it. Slots are consecutive from 0. Rows with the same
    key, such as duplicate rows, share a shard and get their slots in arbitrary order; null keys sort first. A null
    text has size 1. Small inputs may leave some shards empty, and empty input gives empty output. Existing columns
    with these three names are replaced.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    sort_key_col = unique_column_name(docs, "sort_key")
    range_col = unique_column_name(docs, "key_range")
    key = coalesce(
        (content_key(text=text) if key is None else key).cast("long"), lit(_LOWEST_KEY)
    )
    size = coalesce(octet_length(quoted_col(text)), lit(0)).cast("long") + 1
    keyed_df = docs.withColumns({sort_key_col: key, "size": size})
    sizes_df = checkpoint(keyed_df.select(col(sort_key_col).alias("key"), "size"))
    end = Boundary(
        _HIGHEST_KEY + 1,
        *sizes_df.selectExpr("coalesce(sum(size), 0)", "count(*)").first(),
    )

    # Subdivide the shards with lower-precision splitters to limit task skew in both bytes and rows.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_targets = [
        *_build_even_targets("bytes", end, num_partitions, 0.5),
        *_build_even_targets("rows", end, num_partitions, 0.5),
    ]
    splitters = find_splitters(
        sizes_df,
        end,
        [*_build_even_targets("bytes", end, shards, tolerance), *partition_targets],
    )
    origin = Boundary(_LOWEST_KEY, 0, 0)
    shard_starts = [origin, *sorted(splitters[: shards - 1])]
    range_starts = sorted({origin, *splitters} - {end})
    shard_ids = [bisect_right(shard_starts, start) - 1 for start in range_starts]
    slot_offsets = [
        start.rows - shard_starts[shard].rows
        for start, shard in zip(range_starts, shard_ids, strict=True)
    ]

    ranged_df = keyed_df.withColumn(
        range_col,
        _binary_search_floor([start.key for start in range_starts], col(sort_key_col)),
    )
    index_in_range = (
        row_number().over(Window.partitionBy(range_col).orderBy(sort_key_col)) - 1
    )
    shard_columns = {
        "shard": _long_array(shard_ids)[col(range_col)].cast("int"),
        "slot": _long_array(slot_offsets)[col(range_col)] + index_in_range,
    }
    return (
        ranged_df.repartitionById(len(range_starts), col(range_col))
        .withColumns(shard_columns)
        .drop(sort_key_col, range_col)
    )


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write the result of `assign_shards` as Parquet partitioned by shard. `path` must not already exist."""
    assign_shards(docs, **options).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def find_splitters(
    sizes_df: DataFrame, end: Boundary, targets: Sequence[SplitTarget]
) -> list[Boundary]:
    """Return, for each target, a boundary in `sizes_df` (`key`, `size`) that meets it, or else the nearest one."""
    candidates, splitters = [Boundary(_LOWEST_KEY, 0, 0), end], {}
    for bits in range(64, -1, -PROBE_BITS):
        unresolved_starts = set()
        for target in set(targets) - splitters.keys():
            get_measure = attrgetter(target.measure)
            upper_idx = min(
                bisect_right(candidates, target.amount, key=get_measure),
                len(candidates) - 1,
            )
            error, nearest = min(
                (abs(get_measure(boundary) - target.amount), boundary)
                for boundary in candidates[upper_idx - 1 : upper_idx + 1]
            )
            if (
                error <= target.slack
                or candidates[upper_idx].rows - candidates[upper_idx - 1].rows <= 1
                or bits == 0
            ):
                splitters[target] = nearest
            else:
                unresolved_starts.add(candidates[upper_idx - 1])
        if not unresolved_starts:
            break
        candidates = sorted(
            {*candidates, *_probe_boundaries(sizes_df, sorted(unresolved_starts), bits)}
        )
    return [splitters[target] for target in targets]


def _probe_boundaries(
    sizes_df: DataFrame, starts: Sequence[Boundary], bits: int
) -> list[Boundary]:
    """Split the 2^`bits` keys from each start into 2^PROBE_BITS buckets and return the non-empty buckets' boundaries."""
    if bits < 64:
        sizes_df = sizes_df.filter(
            f"shiftright(key, {bits}) in ({literal_list(start.key >> bits for start in starts)})"
        )
    bucket_bits = bits - PROBE_BITS
    histogram_df = sizes_df.groupBy(shiftright("key", bucket_bits)).agg(
        F.sum("size"), count("*")
    )
    boundaries, current = [], starts[0]
    for bucket, bucket_bytes, bucket_rows in sorted(histogram_df.collect()):
        current = max(
            current,
            starts[
                bisect_right(starts, bucket << bucket_bits, key=attrgetter("key")) - 1
            ],
        )
        boundaries.append(current._replace(key=bucket << bucket_bits))
        current = Boundary(
            (bucket + 1) << bucket_bits,
            current.bytes + bucket_bytes,
            current.rows + bucket_rows,
        )
        boundaries.append(current)
    return boundaries


def _build_even_targets(
    measure: str, end: Boundary, num_parts: int, tolerance: float
) -> list[SplitTarget]:
    part_size = getattr(end, measure) / num_parts
    return [
        SplitTarget(measure, part_size * part, part_size * tolerance)
        for part in range(1, num_parts)
    ]


def _binary_search_floor(sorted_values: Sequence[int], value: Column) -> Column:
    """Return the index of the last entry that is at most `value`. Assumes the first entry never exceeds `value`."""
    entries = _long_array(sorted_values)
    steps = [2**power for power in reversed(range(len(sorted_values).bit_length()))]
    return aggregate(
        lit(steps),
        lit(0),
        lambda idx, step: when(get(entries, idx + step) <= value, idx + step).otherwise(
            idx
        ),
    )


def _long_array(values: Sequence[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")
