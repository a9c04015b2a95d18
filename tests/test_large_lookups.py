"""Check that results are unchanged when lookup tables are too large to broadcast."""

import pytest

from rinkline.operators import neighbours
from rinkline.operators.skew import look_up
from tests.comparing import values


@pytest.fixture
def forbid_broadcasts(spark, monkeypatch):
    def disable_broadcast_joins():
        monkeypatch.setattr(look_up, "__defaults__", (*look_up.__defaults__[:-1], 0))
        monkeypatch.setattr(neighbours, "BROADCAST_CELLS", 0)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    yield disable_broadcast_joins
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_nearest_neighbours_are_unchanged_without_broadcast_joins(
    spark, forbid_broadcasts
):
    points_df = spark.range(150).selectExpr(
        "id", "if(id < 50, 1D, sin(id)) as x", "if(id < 50, 1D, cos(3 * id)) as y"
    )
    expected = values(
        neighbours.find_nearest_neighbours(
            points_df, ["id"], ["x", "y"], count=2, cell_points=60
        )
    )
    forbid_broadcasts()
    assert (
        values(
            neighbours.find_nearest_neighbours(
                points_df, ["id"], ["x", "y"], count=2, cell_points=60
            )
        )
        == expected
    )
