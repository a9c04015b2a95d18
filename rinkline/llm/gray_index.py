"""An exact Hamming self-join of 64-bit fingerprints on a Gray-order hierarchical index (Tang et al., 2015).

Fingerprints that are close in Gray order differ in few leading bits, wherever the sequence is split. Each index node
covers a contiguous range and stores its common bits as two masks: `ones` and `zeros`, the bits set and clear in every
member. Children inherit and extend these masks, so the distance between two nodes can only grow with depth, and a
pair that exceeds the threshold is pruned along with its descendants.

The levels above pages of `page_rows` fingerprints are DataFrames, traversed with joins. The levels within a page are
arrays, traversed inside tasks. Each task keeps a block of adjacent pages in memory (the `hosts`, or build side). These
have most of their candidate pages in common, so each candidate (the probe side) is streamed once for the whole block.

The index is built three times, each with a different third of the bits rotated to the front. Two close fingerprints
have at most a third of their differing bits in one of these prefixes, so each rotation can also prune pairs whose
prefix distance exceeds a third of the threshold. This keeps the candidates per page logarithmic in the page count.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    explode,
    expr,
    lit,
    sequence,
    shiftrightunsigned,
)

from rinkline.functions.sql import aggregate, with_columns
from rinkline.llm.components import merge_components
from rinkline.operators.ordering import with_group_position
from rinkline.runtime import checkpoint

PAGE_ROWS = 2**15
UPPER_FAN_OUT = 16
ROTATIONS = 3
PREFIX_BITS = 64 // ROTATIONS
PAIR_BATCH_SIZE = 2**15
BLOCK_PAGES = 32
PROBE_PAGES_PER_TASK = 512
BLOCKS_PER_SENDER = 256

_TASK_KEY = ("rotation", "block", "share")
_EDGE_SCHEMA = pa.schema({"node": pa.int64(), "other": pa.int64()})

Level = tuple[np.ndarray, np.ndarray]


class _Page(NamedTuple):
    codes: np.ndarray
    ids: np.ndarray


def find_similarity_edges(
    fingerprints: DataFrame, max_distance: int, page_rows: int = PAGE_ROWS
) -> DataFrame:
    """Return edges (`node`, `other`) with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must have the long columns `id` and `fingerprint`, each unique. Each page pair emits only a spanning
    forest of its close pairs, so the number of edges for a dense cluster is proportional to its size.
    """
    page_count = math.ceil(fingerprints.count() / page_rows)
    pages_df = checkpoint(build_pages(fingerprints, page_rows))
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    block_pages = min(max(page_count // parallelism, 1), BLOCK_PAGES)
    assignments_df = deliveries(
        find_candidate_page_pairs(pages_df, page_count, max_distance), block_pages
    )
    # Salt the join to avoid skew: a page needed by many blocks is first replicated across several `sender` keys.
    assignments_df = checkpoint(
        with_columns(assignments_df, sender=f"block div {BLOCKS_PER_SENDER}")
    )
    salted_keys_df = assignments_df.select("rotation", "node", "sender").distinct()
    replicas_df = salted_keys_df.join(
        pages_df.select("rotation", "node", "members").hint("merge"),
        ["rotation", "node"],
    )
    task_pages_df = assignments_df.join(
        replicas_df.hint("merge"), salted_keys_df.columns
    ).select(*_TASK_KEY, "node", "is_host", "hosts", "members")
    partitioned_df = task_pages_df.repartition(*_TASK_KEY).sortWithinPartitions(
        *_TASK_KEY, "node"
    )
    return partitioned_df.mapInArrow(
        partial(_find_block_edges, max_distance=max_distance), "node long, other long"
    )


def deliveries(
    pairs_df: DataFrame,
    block_pages: int = BLOCK_PAGES,
    guest_pages: int = PROBE_PAGES_PER_TASK,
) -> DataFrame:
    """Assign pages to tasks, returning one row per task (`rotation`, `block`, `share`) and page `node`.

    `is_host` marks build-side pages, and `hosts` lists the build-side pages that a page is compared with. Each pair is
    compared once, in the block of its left page. A block with more than `guest_pages` probe pages is split into
    several shards (`share`), so a page that is close to all others doesn't force one task to read them all.
    """
    blocks_df = with_columns(pairs_df, block=f"left div {block_pages}")
    probes_df = aggregate(
        blocks_df, ["rotation", "block", "right"], hosts="collect_list(left)"
    )
    shard_counts_df = aggregate(
        probes_df, ["rotation", "block"], shares=f"ceil(count(*) / {guest_pages})"
    )
    sharded_df = with_columns(
        probes_df.join(shard_counts_df, ["rotation", "block"]),
        share="pmod(xxhash64(right), shares)",
    )
    required_pages_df = with_columns(
        sharded_df, node="explode(array_append(hosts, right))"
    )
    hosts_expr = "max(if(node = right, hosts, array()))"
    return aggregate(
        required_pages_df,
        [*_TASK_KEY, "node"],
        hosts=hosts_expr,
        is_host="any(array_contains(hosts, node))",
    )


def gray_rank(code: Column) -> Column:
    """Return the rank of `code` in the reflected Gray sequence, with the sign bit flipped so it sorts as a long."""
    decoded = F.aggregate(lit([1, 2, 4, 8, 16, 32]), code, _xor_shift)
    return decoded.bitwiseXOR(lit(-(2**63)))


def find_candidate_page_pairs(
    pages_df: DataFrame, page_count: int, max_distance: int
) -> DataFrame:
    """Return the page pairs (`rotation`, `left` <= `right`) that remain after pruning the index from the root down."""
    pairs_df = pages_df.filter("node = 0").selectExpr(
        "rotation", "node as left", "node as right"
    )
    spans = [
        UPPER_FAN_OUT**height
        for height in range(64)
        if UPPER_FAN_OUT**height < page_count
    ]
    for span in reversed(spans):
        ancestors_df = with_columns(pages_df, node=f"node div {span}")
        nodes_df = aggregate(
            ancestors_df,
            ["rotation", "node"],
            ones="bit_and(ones)",
            zeros="bit_and(zeros)",
        )
        for side in ("left", "right"):
            children = sequence(
                col(side) * UPPER_FAN_OUT, (col(side) + 1) * UPPER_FAN_OUT - 1
            )
            masks_df = nodes_df.toDF("rotation", side, f"{side}_ones", f"{side}_zeros")
            pairs_df = pairs_df.withColumn(side, explode(children)).join(
                masks_df, ["rotation", side]
            )
        diff_bits = expr("(left_ones & right_zeros) | (left_zeros & right_ones)")
        prefix_distance = bit_count(shiftrightunsigned(diff_bits, 64 - PREFIX_BITS))
        is_close = (bit_count(diff_bits) <= max_distance) & (
            prefix_distance <= max_distance // ROTATIONS
        )
        pairs_df = pairs_df.filter(is_close & (col("left") <= col("right"))).select(
            "rotation", "left", "right"
        )
    return pairs_df


def find_close_pairs(
    left: np.ndarray, right: np.ndarray | None, max_distance: int
) -> Iterator[Level]:
    """Yield batches of index pairs within both `max_distance` and this rotation's prefix distance limit.

    `left` and `right` are Gray-ordered pages. If `right` is None, `left` is joined with itself.
    """
    height = (max(len(left), 0 if right is None else len(right), 2) - 1).bit_length()
    left_levels = _build_tree_levels(left, height)
    right_levels = left_levels if right is None else _build_tree_levels(right, height)
    stack = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, left_idx, right_idx = stack.pop()
        if level == 0:
            yield left_idx, right_idx
            continue
        left_idx = (2 * left_idx[:, None] + [0, 0, 1, 1]).ravel()
        right_idx = (2 * right_idx[:, None] + [0, 1, 0, 1]).ravel()
        (left_ones, left_zeros), (right_ones, right_zeros) = (
            left_levels[level - 1],
            right_levels[level - 1],
        )
        is_valid = (
            (left_idx < len(left_ones))
            & (right_idx < len(right_ones))
            & ((left_idx <= right_idx) | (right is not None))
        )
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]
        diff_bits = (
            left_ones[left_idx] & right_zeros[right_idx]
            | left_zeros[left_idx] & right_ones[right_idx]
        )
        prefix_distance = np.bitwise_count(diff_bits >> 64 - PREFIX_BITS)
        close_idx = np.flatnonzero(
            (np.bitwise_count(diff_bits) <= max_distance)
            & (prefix_distance <= max_distance // ROTATIONS)
        )
        for start in range(0, len(close_idx), PAIR_BATCH_SIZE):
            batch = close_idx[start : start + PAIR_BATCH_SIZE]
            stack.append((level - 1, left_idx[batch], right_idx[batch]))


def build_pages(fingerprints: DataFrame, page_rows: int) -> DataFrame:
    """Return one row per `rotation` and page `node`, with its bit masks and up to `page_rows` Gray-ordered `members`."""
    replicated_df = fingerprints.withColumn(
        "rotation", explode(lit([PREFIX_BITS * i for i in range(ROTATIONS)]))
    )
    rotated_df = with_columns(
        replicated_df,
        code="shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, 64 - rotation)",
    )
    ranked_df = rotated_df.select(
        "rotation", "id", "code", gray_rank(col("code")).alias("rank")
    )
    paged_df = with_columns(
        with_group_position(ranked_df, ["rotation"], ["rank"]),
        node=f"position div {page_rows}",
    )
    members_expr = "transform(sort_array(collect_list(struct(rank, code, id))), m -> struct(m.code as code, m.id as id))"
    return aggregate(
        paged_df,
        ["rotation", "node"],
        ones="bit_and(code)",
        zeros="bit_and(~code)",
        members=members_expr,
    )


def _xor_shift(bits: Column, shift: Column) -> Column:
    return bits.bitwiseXOR(call_function("shiftrightunsigned", bits, shift))


def _build_tree_levels(codes: np.ndarray, height: int) -> list[Level]:
    """Return the `ones` and `zeros` masks for each level of a binary tree over `codes`, leaves first."""
    levels = [(codes, ~codes)]
    for _ in range(height):
        levels.append(
            tuple(
                np.bitwise_and.reduceat(bits, np.arange(0, len(bits), 2))
                for bits in levels[-1]
            )
        )
    return levels


def _find_block_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges for each task. Pages arrive sorted, so build-side pages come first; only those are cached."""
    current_task, build_side_pages = None, {}
    for batch in batches:
        for row, members in zip(
            batch.drop_columns("members").to_pylist(), batch["members"], strict=True
        ):
            if (task_key := [row[name] for name in _TASK_KEY]) != current_task:
                current_task, build_side_pages = task_key, {}
            codes, ids = (
                members.values.field(name).to_numpy().copy() for name in ("code", "id")
            )
            page = _Page(codes.view(np.uint64), ids)
            if row["is_host"]:
                build_side_pages[row["node"]] = page
            for build_node in row["hosts"]:
                yield _find_spanning_edges(
                    build_side_pages[build_node], page, max_distance
                )


def _find_spanning_edges(
    left: _Page, right: _Page, max_distance: int
) -> pa.RecordBatch:
    ids, id_indices = np.unique(
        np.concatenate([left.ids, right.ids]), return_inverse=True
    )
    roots = np.arange(len(ids))
    for left_idx, right_idx in find_close_pairs(
        left.codes, None if right is left else right.codes, max_distance
    ):
        roots = merge_components(
            roots, id_indices[left_idx], id_indices[len(left.ids) + right_idx]
        )
    non_roots = np.flatnonzero(roots != np.arange(len(ids)))
    return pa.record_batch([ids[non_roots], ids[roots[non_roots]]], schema=_EDGE_SCHEMA)
