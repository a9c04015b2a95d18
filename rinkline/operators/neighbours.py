"""Distributed k-nearest-neighbour search with bounded work per point.

Points are recursively partitioned into a tree of cells of bounded size. A local search within each
point's own cell gives an upper bound on its search radius. The point then probes the `probes` nearest
cells whose bounding boxes intersect that radius. Cells are stored as a DataFrame, so nothing has to fit
on one machine, and hot cells are replicated across tasks. Only the upper tree levels are broadcast, up
to a limit on the cell count, so that points traverse them without a shuffle.

A "resident" is a point indexed in a cell. A "visit" is a (query point, cell) pair to search, and its
`gap` is the distance from the query point to the cell's bounding box.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rinkline.functions.sql import aggregate, with_columns
from rinkline.operators.ordering import top_n_per_group
from rinkline.operators.skew import look_up
from rinkline.runtime import checkpoint

POINTS_PER_CELL = 2048
NUM_PROBES = 8
QUERIES_PER_TASK = 20_000
MAX_AXES_PER_SPLIT = 3
BROADCAST_CELLS = 50_000
QUERIES_PER_BLOCK = 256
# Relative tolerance so that floating-point error does not exclude a point exactly on the search radius.
DISTANCE_TOLERANCE = 1e-9


class _UpperCells(NamedTuple):
    """In-memory index of the root and the first `levels` tree levels, with cells indexed in name order.

    `low` and `high` hold the bounding boxes, with one row per axis. Each row of `parts` holds the indices of
    a cell's children, or the cell's own index if it is a leaf, padded with -1.
    """

    names: pa.Array
    low: np.ndarray
    high: np.ndarray
    parts: np.ndarray
    levels: int

    @classmethod
    def of(cls, levels: Sequence[DataFrame], dimensions: int) -> "_UpperCells":
        names, low, high = (
            [""],
            np.full(dimensions, -np.inf),
            np.full(dimensions, np.inf),
        )
        if levels:
            boxes = (
                reduce(DataFrame.union, levels)
                .select("cell", "low", "high")
                .toArrow()
                .sort_by("cell")
            )
            names += boxes["cell"].to_pylist()
            low, high = np.append(low, pc.list_flatten(boxes["low"])), np.append(
                high, pc.list_flatten(boxes["high"])
            )
        index_by_name = {name: idx for idx, name in enumerate(names)}
        children = np.full((len(names), 2**MAX_AXES_PER_SPLIT), -1)
        for name in names[1:]:
            children[index_by_name[name[:-1]], int(name[-1])] = index_by_name[name]
        leaves = np.flatnonzero(children.max(axis=1) < 0)
        children[leaves, 0] = leaves
        return cls(
            pa.array(names),
            *(x.reshape(-1, dimensions).T.copy() for x in (low, high)),
            children,
            len(levels),
        )

    def visits(
        self, points: np.ndarray, radii: np.ndarray, probes: int | None
    ) -> tuple[np.ndarray, ...]:
        """Return query indices, cell indices and box distances, equivalent to running `_descend` over these levels."""
        query_idx = np.arange(len(points))
        cell_idx = np.zeros(len(points), np.intp)
        box_distances = np.zeros(len(points))
        for _ in range(self.levels):
            visit_idx, child_slot = np.nonzero(self.parts[cell_idx] >= 0)
            query_idx = query_idx[visit_idx]
            cell_idx = self.parts[cell_idx[visit_idx], child_slot]
            squared_distances = 0.0
            for axis_values, low, high in zip(
                points.T, self.low, self.high, strict=True
            ):
                query_values = axis_values[query_idx]
                squared_distances += np.square(
                    np.maximum(
                        np.maximum(
                            low[cell_idx] - query_values, query_values - high[cell_idx]
                        ),
                        0,
                    )
                )
            box_distances = np.sqrt(squared_distances)
            selected = np.flatnonzero(
                box_distances <= radii[query_idx] * (1 + DISTANCE_TOLERANCE)
            )
            selected = selected[
                np.lexsort(
                    (cell_idx[selected], box_distances[selected], query_idx[selected])
                )
            ]
            selected = selected[
                np.arange(len(selected))
                - np.searchsorted(query_idx[selected], query_idx[selected])
                < probes
            ]
            query_idx = query_idx[selected]
            cell_idx = cell_idx[selected]
            box_distances = box_distances[selected]
        return query_idx, cell_idx, box_distances


def find_nearest_neighbours(
    rows: DataFrame,
    key: Sequence[str],
    coordinates: Sequence[str],
    count: int,
    cell_points: int = POINTS_PER_CELL,
    probes: int | None = NUM_PROBES,
) -> DataFrame:
    """Find each row's `count` nearest neighbours by Euclidean `distance`, ranked from 1 in `neighbour_no`.

    `id` and `neighbour` are structs of the `key` columns. Ties go to the lower key. Returned distances are exact.
    A neighbour can be missed only if more than `probes` cells are within the search radius and it lies in one of
    the farthest. If `probes` is None or 0, all cells within the radius are probed and the search is exact.
    """
    if min(cell_points, probes or cell_points) <= count:
        raise ValueError(
            "There must be more points in a cell, and more cells probed, than neighbours sought."
        )
    points = rows.selectExpr(
        f"struct({', '.join(key)}) as id", f"array({', '.join(coordinates)}) as point"
    )
    # Cap duplicate points at count + 1: no search needs more, and identical points cannot be split across cells.
    capped_points = checkpoint(
        with_columns(
            top_n_per_group(points, ["point"], ["id"], count + 1, "copy_no"),
            cell="''",
            radius="double('inf')",
        )
    )
    residents, levels = _split_into_cells(capped_points.drop("copy_no"), cell_points)
    level_sizes = [boxes.count() for boxes in levels]
    # Skip the broadcast for exact search: visits per point are unbounded, so no task should hold a whole cell's visits.
    num_broadcast_levels = (
        sum(total <= BROADCAST_CELLS for total in accumulate(level_sizes))
        if probes
        else 0
    )
    broadcast_index = rows.sparkSession.sparkContext.broadcast(
        _UpperCells.of(levels[:num_broadcast_levels], len(coordinates))
    )

    def compute_initial_visits(cell: pa.Table) -> pa.Table:
        radii = _compute_local_radii(cell, count)
        query_idx, cell_idx, box_distances = broadcast_index.value.visits(
            _to_coordinate_matrix(cell), radii, probes
        )
        query_columns = {name: cell[name].take(query_idx) for name in ("id", "point")}
        return pa.table(
            query_columns
            | {
                "cell": broadcast_index.value.names.take(cell_idx),
                "radius": radii[query_idx],
                "gap": box_distances,
            }
        )

    visits = residents.groupBy("cell").applyInArrow(
        compute_initial_visits, with_columns(residents, gap="0D").schema
    )
    for boxes, num_cells in zip(
        levels[num_broadcast_levels:], level_sizes[num_broadcast_levels:], strict=True
    ):
        if num_cells > BROADCAST_CELLS:
            # A salted join reads its input twice, so without a checkpoint the work would double at every level.
            visits = checkpoint(visits)
        visits = _descend(visits, boxes, len(coordinates), probes)
    salted_df = _queue_by_task(residents, checkpoint(visits))
    schema_template_df = salted_df.selectExpr(
        "id", "id as neighbour", "radius as distance"
    )
    sorted_df = salted_df.repartition("cell").sortWithinPartitions("cell", "visiting")
    candidates = sorted_df.mapInArrow(
        partial(_search_cells, count=count), schema_template_df.schema
    ).filter("id != neighbour")
    points_at_cap = capped_points.filter(f"copy_no = {count + 1}")
    if not points_at_cap.isEmpty():
        candidates = candidates.unionByName(
            _get_duplicate_point_candidates(points, capped_points, count)
        )
    return top_n_per_group(
        candidates, ["id"], ["distance", "neighbour"], count, "neighbour_no"
    )


def _split_into_cells(
    points: DataFrame, cell_points: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their leaf `cell` (a path of digits) and the bounding boxes of each non-root level."""
    levels = []
    while True:
        boxes = checkpoint(
            _compute_cell_stats(
                points.filter(f"length(cell) = {len(levels)}"), cell_points
            )
        )
        levels.append(boxes)
        oversized_cells = boxes.filter(f"size > {cell_points}").select(
            "cell", "cuts", "diagonal"
        )
        if oversized_cells.isEmpty():
            return points, levels[1:]
        child_digit = "aggregate(cuts, 0, (digit, cut) -> 2 * digit + int(point[cut.axis] > cut.at))"
        # An oversized cell contains enough neighbours for each of its points, so its diagonal bounds the search radius.
        reassigned_df = _join_cells(points, oversized_cells).selectExpr(
            "id",
            "point",
            f"coalesce(concat(cell, {child_digit}), cell) as cell",
            "coalesce(diagonal, radius) as radius",
        )
        points = checkpoint(reassigned_df)


def _compute_cell_stats(points: DataFrame, cell_points: int) -> DataFrame:
    """Compute each cell's size, bounding box and split points (`cuts`): the means of its highest-variance axes."""
    summary = Summarizer.metrics("count", "min", "max", "mean", "variance").summary(
        array_to_vector(col("point"))
    )
    vector_metrics = {
        "low": "min",
        "high": "max",
        "mean": "mean",
        "variance": "variance",
    }
    cell_stats = (
        points.groupBy("cell")
        .agg(summary.alias("summary"))
        .select(
            "cell",
            col("summary.count").alias("size"),
            *(
                vector_to_array(col(f"summary.{metric}")).alias(name)
                for name, metric in vector_metrics.items()
            ),
        )
    )
    split_value = (
        "if(mean[axis] >= low[axis] and mean[axis] < high[axis], mean[axis], low[axis])"
    )
    candidate_splits = f"transform(variance, (spread, axis) -> struct(spread, axis as axis, {split_value} as at))"
    num_axes = f"int(greatest(1, least({MAX_AXES_PER_SPLIT}, ceil(log2(size / {cell_points})))))"
    return with_columns(
        cell_stats,
        cuts=f"slice(sort_array({candidate_splits}, false), 1, {num_axes})",
        diagonal="sqrt(aggregate(zip_with(low, high, (a, b) -> (b - a) * (b - a)), 0D, (total, side) -> total + side))",
    ).drop("mean", "variance")


def _descend(
    visits: DataFrame, boxes: DataFrame, dimensions: int, probes: int | None
) -> DataFrame:
    """Expand visits to non-leaf cells into visits to their children, keeping the nearest within the search radius."""
    child_cells = boxes.selectExpr(
        "left(cell, length(cell) - 1) as cell", "cell as part", "low", "high"
    )
    squared_distance = " + ".join(
        f"pow(greatest(low[{i}] - point[{i}], point[{i}] - high[{i}], 0D), 2)"
        for i in range(dimensions)
    )
    expanded_df = _join_cells(visits, child_cells).selectExpr(
        "id",
        "point",
        "coalesce(part, cell) as cell",
        "radius",
        f"if(part is null, gap, sqrt({squared_distance})) as gap",
    )
    in_radius_df = expanded_df.filter(f"gap <= radius * {1 + DISTANCE_TOLERANCE}D")
    return (
        top_n_per_group(in_radius_df, ["id"], ["gap", "cell"], probes, "probe_no").drop(
            "probe_no"
        )
        if probes
        else in_radius_df
    )


def _queue_by_task(residents: DataFrame, visits: DataFrame) -> DataFrame:
    """Union indexed points with query points (flagged `visiting`) and salt `cell` to bound the queries per task.

    Indexed points are replicated to every salt bucket of their cell, while each query is hashed to one bucket.
    """
    hot_cells = aggregate(
        visits, ["cell"], copies=f"ceil(count(*) / {QUERIES_PER_TASK})"
    ).filter("copies > 1")
    combined_df = with_columns(residents, visiting="false").unionByName(
        with_columns(visits.drop("gap"), visiting="true")
    )
    joined_df = with_columns(
        _join_cells(combined_df, hot_cells), copies="coalesce(copies, 1L)"
    )
    salted_df = with_columns(
        joined_df,
        copy="explode(if(visiting, array(pmod(xxhash64(id), copies)), sequence(0L, copies - 1)))",
    )
    return salted_df.selectExpr(
        "id", "point", "concat(cell, '/', copy) as cell", "radius", "visiting"
    )


def _join_cells(points: DataFrame, cells: DataFrame) -> DataFrame:
    return look_up(points, cells, "cell", ["id"], broadcast_rows=BROADCAST_CELLS)


def _get_duplicate_point_candidates(
    points: DataFrame, capped_points: DataFrame, count: int
) -> DataFrame:
    """Pair each duplicate excluded from the search with the retained copies of the same point, at distance 0."""
    duplicate_groups = aggregate(
        capped_points, ["point"], twins="collect_list(id)"
    ).filter(f"size(twins) > {count}")
    excluded_df = look_up(
        points, duplicate_groups, "point", ["id"], broadcast_rows=BROADCAST_CELLS
    ).filter("id > array_max(twins)")
    return excluded_df.selectExpr("id", "explode(twins) as neighbour", "0D as distance")


def _compute_local_radii(cell: pa.Table, count: int) -> np.ndarray:
    """Return each point's distance to its `count`-th in-cell neighbour, or its inherited radius if there are too few."""
    inherited_radii = cell["radius"].to_numpy()
    if cell.num_rows <= count:
        return inherited_radii
    points = _to_coordinate_matrix(cell)
    radii = np.zeros(cell.num_rows)
    for query_idx, _, distances in _find_nearest_in_radius(
        points, inherited_radii, points, count + 1
    ):
        np.maximum.at(radii, query_idx, distances)
    return radii


def _search_cells(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Yield neighbour candidates by buffering each cell's indexed points and streaming its queries against them.

    The input must be sorted so that a cell's indexed points precede its queries.
    """
    buffered_cell, buffered_batches = None, []
    for batch in _split_batches_by_key(batches, ["cell", "visiting"]):
        cell = batch["cell"][0].as_py()
        if not batch["visiting"][0].as_py():
            buffered_cell, buffered_batches = cell, (
                [*buffered_batches, batch] if cell == buffered_cell else [batch]
            )
            continue
        residents = pa.concat_batches(buffered_batches)
        matches = _find_nearest_in_radius(
            _to_coordinate_matrix(batch),
            batch["radius"].to_numpy(),
            _to_coordinate_matrix(residents),
            count + 1,
        )
        for query_idx, neighbour_idx, distances in matches:
            columns = {
                "id": batch["id"].take(query_idx),
                "neighbour": residents["id"].take(neighbour_idx),
                "distance": distances,
            }
            yield pa.record_batch(columns)


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_ends = {
            end
            for name in columns
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        yield from (batch[start:end] for start, end in pairwise([0, *sorted(run_ends)]))


def _find_nearest_in_radius(
    queries: np.ndarray, radii: np.ndarray, residents: np.ndarray, count: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, neighbour indices and distances for each query's `count` nearest points within its radius.

    Ties are included.
    """
    centroid = residents.mean(axis=0)
    centred_points = residents - centroid
    point_sq_norms = np.square(centred_points).sum(axis=1)
    kth = min(count, len(residents)) - 1
    for start in range(0, len(queries), QUERIES_PER_BLOCK):
        query_block = queries[start : start + QUERIES_PER_BLOCK] - centroid
        query_sq_norms = np.square(query_block).sum(axis=1)
        # Squared distances minus the query's squared norm. Fast but imprecise, so only used to select candidates.
        approx_scores = point_sq_norms - (2 * query_block) @ centred_points.T
        radius_bound = (
            np.square(radii[start : start + QUERIES_PER_BLOCK]) - query_sq_norms
        )
        threshold = np.minimum(
            np.partition(approx_scores, kth, axis=1)[:, kth], radius_bound
        ) + DISTANCE_TOLERANCE * (query_sq_norms + point_sq_norms.max())
        query_idx, neighbour_idx = np.nonzero(approx_scores <= threshold[:, None])
        yield start + query_idx, neighbour_idx, np.linalg.norm(
            queries[start + query_idx] - residents[neighbour_idx], axis=1
        )


def _to_coordinate_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["point"]).to_numpy().reshape(rows.num_rows, -1)
