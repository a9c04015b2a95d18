"""Season counts maintained incrementally from new feeds."""

from pyspark.sql import DataFrame, SparkSession

from rinkline.operators.plays import to_game_rows
from rinkline.operators.sketches import (
    SKETCH_SCHEMA,
    estimate_season_counts,
    build_season_sketches,
)
from rinkline.operators.tidy import tidy_shots
from rinkline.sources.batch_log import BatchLog
from rinkline.streaming.job import StreamJob


class SeasonCounts(StreamJob):
    """Stores sketches for each batch of feeds and merges them on read. Feeds are never shuffled or reread.

    Sketches don't support deletion, so a game or shooter counts for a team once any fetch has listed it for that team.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(path)
        self.sketches = BatchLog(spark, f"{path}/sketches", SKETCH_SCHEMA, "year")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.sketches.add(
            batch_id, build_season_sketches(tidy_shots(to_game_rows(batch)))
        )

    def read(self) -> DataFrame:
        return estimate_season_counts(self.sketches.read()).drop("shots")
