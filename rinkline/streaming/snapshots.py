"""Tables built from each game's latest poll. Every poll is a full snapshot, so it replaces the previous one."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from rinkline.models.registry import RegisteredModel, score
from rinkline.operators.expected_goals import (
    SCOREBOARD_COLUMNS,
    SCOREBOARD_INPUT_COLUMNS,
    build_scoreboard,
)
from rinkline.operators.features import build_live_model_matrix
from rinkline.operators.plays import FEED_ORDER, get_latest_games
from rinkline.operators.shots import nest_shots
from rinkline.runtime import cached
from rinkline.sources.polls import get_latest_valid_polls, convert_polls_to_feeds
from rinkline.sources.schemas import to_ddl, to_struct_array_ddl
from rinkline.sources.versioned_table import VersionedTable
from rinkline.streaming.job import VersionedTableJob

_SCORED_SHOT_COLUMNS = {
    "event_idx": "int",
    "team": "string",
    "shot_distance": "double",
    "preds_prob": "double",
    "prediction": "int",
    "label": "int",
}


class SnapshotJob(VersionedTableJob):
    """Rebuilds a game's row whenever a newer valid poll with live data arrives; stale polls are ignored."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: RegisteredModel | None,
        columns: str,
    ) -> None:
        schema = f"game_id bigint, fetched_at timestamp, feed_id bigint, {columns}"
        super().__init__(VersionedTable(spark, path, schema, version=FEED_ORDER))
        self.model = model

    @abstractmethod
    def rebuild(self, games: DataFrame) -> DataFrame:
        """Build one table row for each game in `games`."""

    def update(self, batch: DataFrame) -> None:
        with cached(
            get_latest_games(
                convert_polls_to_feeds(
                    get_latest_valid_polls(batch, with_live_data=True)
                )
            )
        ) as games:
            self.table.append(self.rebuild(self.table.newer(games)))


class CorrectedShots(SnapshotJob):
    """Scored shots with official corrections applied: relocated shots are rescored and deleted shots are dropped."""

    def __init__(
        self, spark: SparkSession, path: str, model: RegisteredModel | None
    ) -> None:
        super().__init__(
            spark, path, model, f"shots {to_struct_array_ddl(_SCORED_SHOT_COLUMNS)}"
        )

    def rebuild(self, games: DataFrame) -> DataFrame:
        scored_shots = score(build_live_model_matrix(games, keep=["team"]), self.model)
        return nest_shots(
            games.select("game_id", *FEED_ORDER),
            scored_shots,
            ["game_id"],
            _SCORED_SHOT_COLUMNS,
        )

    def read(self) -> DataFrame:
        shots = self.table.current().selectExpr(
            "game_id", "feed_id as poll_id", "inline(shots)"
        )
        return shots.select(
            "game_id", "event_idx", "poll_id", *list(_SCORED_SHOT_COLUMNS)[1:]
        )


class Scoreboard(SnapshotJob):
    """Expected and actual goals, period and time remaining for every tracked game."""

    def __init__(
        self, spark: SparkSession, path: str, model: RegisteredModel | None
    ) -> None:
        super().__init__(spark, path, model, to_ddl(SCOREBOARD_COLUMNS))

    def rebuild(self, games: DataFrame) -> DataFrame:
        scored_shots = score(
            build_live_model_matrix(games, keep=SCOREBOARD_INPUT_COLUMNS), self.model
        )
        return build_scoreboard(
            scored_shots,
            games.select("game_id", *FEED_ORDER, "state", "home_team", "away_team"),
        )

    def read(self) -> DataFrame:
        return self.table.current().selectExpr(
            "game_id", "feed_id as poll_id", *SCOREBOARD_COLUMNS
        )
