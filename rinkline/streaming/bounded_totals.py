"""Exact running totals with bounded streaming state.

The totals are stored in the table `<path>/totals` instead of the state store. Each batch is deduplicated by
`StreamDeduplicator`, aggregated and merged into the affected keys, so a finished game or a retired model costs only
a stored row.
"""

from collections.abc import Mapping
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rinkline.functions.sql import aggregate, with_columns
from rinkline.operators.evaluation import GOAL_THRESHOLD, accuracy_and_f1_sql
from rinkline.runtime import checkpoint
from rinkline.sources.versioned_table import VersionedTable
from rinkline.streaming.first_deliveries import LATENESS_MINUTES, StreamDeduplicator
from rinkline.streaming.job import StreamJob
from rinkline.streaming.totals import extract_poll_statuses

# Compaction interval in batches. Every batch adds files that later batches must read.
COMPACT_EVERY = 120

_MERGE_TEMPLATES = {
    "sum": "{0} + coalesce(stored.{0}, 0)",
    "min": "least({0}, stored.{0})",
    "max": "greatest({0}, stored.{0})",
}


class AggregateColumn(NamedTuple):
    """A column of SQL type `kind`, computed by aggregating the expression `amount` with `function`."""

    function: Literal["sum", "min", "max"]
    amount: str
    kind: str = "bigint"


class BoundedTotals(StreamJob):
    """Maintains `totals` per game or per model. Each row records the last batch merged, so replays are idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        deliveries: StreamDeduplicator,
        key: Literal["game_id", "model_name"],
        totals: Mapping[str, AggregateColumn],
    ) -> None:
        super().__init__(path, lateness_minutes=deliveries.lateness_minutes)
        self.deliveries = deliveries
        self.totals = totals
        keyed_by_game = key == "game_id"
        columns_ddl = ", ".join(
            f"{name} {column.kind}" for name, column in totals.items()
        )
        schema = f"{key} {'bigint' if keyed_by_game else 'string'}, {columns_ddl}, batch bigint"
        self.table = VersionedTable(
            spark, f"{path}/totals", schema, ("batch",), key, keyed_by_game
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        agg_exprs = {
            name: f"{column.function}({column.amount})"
            for name, column in self.totals.items()
        }
        batch_totals = checkpoint(
            aggregate(
                self.deliveries.take(batch, batch_id), [self.table.key], **agg_exprs
            )
        )
        if not batch_totals.isEmpty():
            unmerged_totals = self.table.with_stored(batch_totals).filter(
                f"stored is null or stored.batch < {batch_id}"
            )
            merge_exprs = {
                name: _MERGE_TEMPLATES[column.function].format(name)
                for name, column in self.totals.items()
            }
            self.table.append(
                with_columns(unmerged_totals, **merge_exprs, batch=f"{batch_id}L")
            )
        if (batch_id + 1) % COMPACT_EVERY == 0:
            self.table.compact()


class BoundedGameTracker(BoundedTotals):
    """A bounded-state version of `GameTracker` that also counts late polls per game."""

    def __init__(
        self, spark: SparkSession, path: str, lateness_minutes: int = LATENESS_MINUTES
    ) -> None:
        status_expr = "struct(unix_micros(polled_at) as at, poll_id, status)"
        status_type = "struct<at: bigint, poll_id: bigint, status: string>"
        totals = {
            "polls": AggregateColumn("sum", "1"),
            "good_polls": AggregateColumn("sum", "int(status is not null)"),
            "last_good": AggregateColumn(
                "max", f"if(status is null, null, {status_expr})", status_type
            ),
            "first_final": AggregateColumn(
                "min", f"if(status = 'FINAL', {status_expr}, null)", status_type
            ),
            "max_plays": AggregateColumn("max", "plays", "int"),
            "late_polls": AggregateColumn("sum", "int(is_late)"),
        }
        deduplicator = StreamDeduplicator(
            spark, path, "poll_id", "polled_at", lateness_minutes
        )
        super().__init__(spark, path, deduplicator, "game_id", totals)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.deliveries.watch(stream, extract_poll_statuses(stream))

    def read(self) -> DataFrame:
        return self.table.current().selectExpr(
            *(
                "game_id",
                "polls",
                "good_polls",
                "last_good.status",
                "first_final.poll_id as first_final_poll_id",
            ),
            *("first_final is null as active", "max_plays", "late_polls"),
        )


class BoundedModelMonitor(BoundedTotals):
    """A bounded-state version of `ModelMonitor` that also counts late shots per model."""

    def __init__(
        self, spark: SparkSession, path: str, lateness_minutes: int = LATENESS_MINUTES
    ) -> None:
        prediction_expr = f"int(preds_prob > {GOAL_THRESHOLD}D)"
        totals = {
            "shots": AggregateColumn("sum", "1"),
            "goals": AggregateColumn("sum", "label"),
            "xg": AggregateColumn("sum", "preds_prob", "double"),
            "hits": AggregateColumn("sum", f"label * {prediction_expr}"),
            "misses": AggregateColumn("sum", f"int(label != {prediction_expr})"),
            "late_shots": AggregateColumn("sum", "int(is_late)"),
        }
        deduplicator = StreamDeduplicator(
            spark, path, "prediction_id", "logged_at", lateness_minutes
        )
        super().__init__(spark, path, deduplicator, "model_name", totals)

    def prepare(self, stream: DataFrame) -> DataFrame:
        predictions = stream.select(
            "prediction_id", "logged_at", "model_name", "preds_prob", "label"
        )
        return self.deliveries.watch(
            stream, predictions.dropna(subset=["preds_prob", "label"])
        )

    def read(self) -> DataFrame:
        metrics = with_columns(
            self.table.current(), **accuracy_and_f1_sql("shots", "hits", "misses")
        )
        return metrics.select(
            "model_name", "shots", "goals", "xg", "accuracy", "f1", "late_shots"
        )
