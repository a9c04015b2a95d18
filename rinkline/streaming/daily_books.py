"""Daily totals over an unbounded prediction stream, keeping state only for open days.

<path>/ledger   every counted prediction
<path>/late     predictions that first arrived after their day had closed
<path>/totals   a row per model when a day closes, plus a delta row whenever late data arrives for it
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from rinkline.functions.sql import aggregate, with_columns, literal, filter_by_values
from rinkline.operators.skew import deduplicate_within_batches
from rinkline.runtime import cached, checkpoint
from rinkline.sources.batch_log import BatchLog, EventTimeTracker
from rinkline.streaming.job import StreamJob

GRACE_DAYS = 1

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_SECONDS_PER_DAY = 24 * 3600
_PREDICTION_SCHEMA = """prediction_id bigint, model_name string, day string, score double, label int, is_late boolean,
    month string"""
_AGGREGATE_EXPRS = {
    "shots": "count(*)",
    "goals": "sum(label)",
    "xg": "sum(score)",
    "late_shots": "count_if(is_late)",
}
_DAILY_TOTALS_SCHEMA = "model_name string, day string, shots bigint, goals bigint, xg double, late_shots bigint, month string"


class DailyTotals(StreamJob):
    """Aggregates by UTC day. A day closes after a batch contains a row logged more than `grace_days` past its end.

    Spark's state deduplicates rows within open days. The watermark advances a day at a time, so all of a day's IDs
    are evicted when it closes. Spark would silently drop later rows for that day, so they bypass the stateful
    operator and are deduplicated against that day's ledger instead.
    """

    def __init__(
        self, spark: SparkSession, path: str, grace_days: int = GRACE_DAYS
    ) -> None:
        super().__init__(path, grace_days=grace_days)
        self.open_days = grace_days + 1
        self.clock = EventTimeTracker(spark, f"{path}/clock")
        self.ledger = BatchLog(spark, f"{path}/ledger", _PREDICTION_SCHEMA, "month")
        self.late = BatchLog(spark, f"{path}/late", _PREDICTION_SCHEMA, "month")
        self.totals = BatchLog(spark, f"{path}/totals", _DAILY_TOTALS_SCHEMA, "month")

    def prepare(self, stream: DataFrame) -> DataFrame:
        epoch_day_expr = f"int(floor(unix_seconds(logged_at) / {_SECONDS_PER_DAY}))"
        predictions = stream.selectExpr(
            *(
                "prediction_id",
                "model_name",
                "preds_prob as score",
                "label",
                "unix_micros(logged_at) as at",
            ),
            f"string(date_from_unix_date({epoch_day_expr})) as day",
            f"timestamp_seconds({epoch_day_expr} * {_SECONDS_PER_DAY}L) as midnight",
        )
        watermarked = deduplicate_within_batches(predictions).withWatermark(
            "midnight", f"{self.open_days} days"
        )
        deduplicated = with_columns(
            watermarked.dropDuplicates(["prediction_id", "midnight"]), is_checked="true"
        )
        return deduplicated.unionByName(
            with_columns(predictions, is_checked="false")
        ).drop("midnight")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        prev_event_time = self.clock.after(batch_id - 1)
        # The watermark starts at the Unix epoch, and passes a day one microsecond before that day closes.
        last_evicted_day = max(
            self._last_closed_day(prev_event_time and prev_event_time + 1),
            f"{_EPOCH:%F}",
        )
        with cached(
            batch.filter(f"is_checked = (day > {literal(last_evicted_day)})")
        ) as incoming:
            max_event_time = incoming.selectExpr(
                f"greatest(max(at), {literal(prev_event_time)})"
            ).first()[0]
            prev_closed_day = self._last_closed_day(prev_event_time)
            last_closed_day = self._last_closed_day(max_event_time)
            valid_rows = incoming.dropna(subset=["score", "label"])
            deduplicated = valid_rows.filter("is_checked").unionByName(
                self._unrecorded(valid_rows.filter("not is_checked"), batch_id)
            )
            new_rows = checkpoint(
                with_columns(
                    deduplicated,
                    is_late=f"day <= {literal(prev_closed_day)}",
                    month="left(day, 7)",
                )
            )
        self.ledger.add(batch_id, new_rows)
        self.late.add(batch_id, new_rows.filter("is_late"))
        closed_rows = new_rows.filter(f"day <= {literal(last_closed_day)}")
        if last_closed_day > prev_closed_day:
            newly_closed_rows = self._open_rows(prev_closed_day, batch_id - 1).filter(
                f"day <= {literal(last_closed_day)}"
            )
            closed_rows = closed_rows.unionByName(
                newly_closed_rows, allowMissingColumns=True
            )
        self.totals.add(
            batch_id,
            aggregate(closed_rows, ["model_name", "day", "month"], **_AGGREGATE_EXPRS),
        )
        self.clock.record(batch_id, max_event_time)

    def closed_days(self) -> DataFrame:
        """Return the stored totals per model and closed day, including late rows."""
        return self._closed_days(self.clock.last_batch())

    def read(self) -> DataFrame:
        """Return `closed_days` plus the running totals for days that are still open."""
        last_batch_id = self.clock.last_batch()
        open_rows = self._open_rows(
            self._last_closed_day(self.clock.after(last_batch_id)), last_batch_id
        )
        return self._closed_days(last_batch_id).unionByName(
            aggregate(open_rows, ["model_name", "day"], **_AGGREGATE_EXPRS)
        )

    def _closed_days(self, last_batch_id: int) -> DataFrame:
        partial_totals = self.totals.read().filter(f"batch <= {last_batch_id}")
        return aggregate(
            partial_totals,
            ["model_name", "day"],
            **{name: f"sum({name})" for name in _AGGREGATE_EXPRS},
        )

    def _open_rows(self, last_closed_day: str, last_batch_id: int) -> DataFrame:
        recent_rows = self.ledger.read(lambda month: month >= last_closed_day[:7])
        return recent_rows.filter(
            f"day > {literal(last_closed_day)} and batch <= {last_batch_id}"
        )

    def _unrecorded(self, predictions: DataFrame, batch_id: int) -> DataFrame:
        """Return distinct `predictions` that no earlier batch counted. Distinct days are few enough to collect."""
        days = predictions.selectExpr("collect_set(day)").first()[0]
        months = {day[:7] for day in days}
        existing_rows = filter_by_values(
            self.ledger.read(lambda month: month in months), day=days
        ).filter(f"batch < {batch_id}")
        return predictions.distinct().join(
            existing_rows, ["prediction_id"], "left_anti"
        )

    def _last_closed_day(self, max_event_time: int | None) -> str:
        if max_event_time is None:
            return ""
        return (
            (_EPOCH + timedelta(days=-self.open_days, microseconds=max_event_time - 1))
            .date()
            .isoformat()
        )
