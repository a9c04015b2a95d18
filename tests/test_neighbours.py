import numpy as np
import pandas as pd
import pytest

from rinkline.operators import neighbours
from rinkline.operators.neighbours import find_nearest_neighbours

RNG = np.random.default_rng(5)
POINT_CLOUDS = {
    "heavy tails": RNG.standard_cauchy((900, 3)),
    "many ties": RNG.integers(0, 6, (500, 3)).astype(float),
    "a third are copies": np.vstack([RNG.normal(size=(400, 3)), np.ones((200, 3))]),
    "all copies": np.zeros((100, 3)),
    "three points": RNG.normal(size=(3, 3)),
    "one point": np.zeros((1, 3)),
}


@pytest.fixture(scope="module")
def searches(spark, side_by_side):
    def search(cloud):
        points_df = spark.createDataFrame(
            pd.DataFrame(POINT_CLOUDS[cloud], columns=["x", "y", "z"]).reset_index(
                names="row"
            )
        )
        pairs_df = find_nearest_neighbours(
            points_df, ["row"], ["x", "y", "z"], count=4, cell_points=40, probes=0
        )
        return sorted(
            pairs_df.select(
                "id.row", "neighbour_no", "neighbour.row", "distance"
            ).collect()
        )

    return side_by_side(search, POINT_CLOUDS)


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_nearest_neighbours_match_brute_force_with_unlimited_probes(searches, cloud):
    points = POINT_CLOUDS[cloud]
    actual = searches[cloud].result()
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    np.fill_diagonal(distances, np.inf)
    k = min(4, len(points) - 1)
    assert [pair[:2] for pair in actual] == [
        (point_id, rank + 1) for point_id in range(len(points)) for rank in range(k)
    ]
    assert len(
        {(point_id, neighbour_id) for point_id, _, neighbour_id, _ in actual}
    ) == len(actual)
    actual_distances = [pair.distance for pair in actual]
    assert actual_distances == pytest.approx(
        [distances[point_id, neighbour_id] for point_id, _, neighbour_id, _ in actual]
    )
    assert actual_distances == pytest.approx(
        np.sort(distances, axis=1)[:, :k].ravel().tolist()
    )


@pytest.mark.parametrize("cloud", ["heavy tails", "many ties"])
def test_small_tree_levels_skip_joins_and_probe_the_same_cells(
    spark, monkeypatch, cloud
):
    points_df = spark.createDataFrame(
        pd.DataFrame(POINT_CLOUDS[cloud], columns=["x", "y", "z"]).reset_index(
            names="row"
        )
    )
    descend = neighbours._descend
    queue_by_task = neighbours._queue_by_task
    # Splits on tied points depend on summation order, so reuse the cells from the first search.
    split_into_cells = neighbours._split_into_cells
    cached_cells = []
    monkeypatch.setattr(
        neighbours,
        "_split_into_cells",
        lambda *args: cached_cells
        or cached_cells.extend(split_into_cells(*args))
        or cached_cells,
    )

    def trace_search(broadcast_cells):
        joins, probes = [], []
        monkeypatch.setattr(neighbours, "BROADCAST_CELLS", broadcast_cells)
        monkeypatch.setattr(
            neighbours, "_descend", lambda *args: joins.append(1) or descend(*args)
        )
        monkeypatch.setattr(
            neighbours,
            "_queue_by_task",
            lambda *args: probes.extend(args[1].collect()) or queue_by_task(*args),
        )
        find_nearest_neighbours(
            points_df,
            ["row"],
            ["x", "y", "z"],
            count=2,
            cell_points=points_df.count() // 9,
            probes=3,
        )
        return len(joins), sorted(probes)

    (
        (no_joins, direct_probes),
        (some_joins, mixed_probes),
        (all_joins, joined_probes),
    ) = map(trace_search, (1000, 8, 0))
    assert 0 == no_joins < some_joins < all_joins
    assert direct_probes == mixed_probes == joined_probes
