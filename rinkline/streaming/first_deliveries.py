"""Deduplicate an unbounded stream, keeping state only for recent rows.

<path>/ledger   the ID of every emitted row, partitioned by the UTC month of its event time
<path>/clock    the maximum event time seen by the end of each batch
"""

from pyspark.sql import DataFrame, SparkSession

from rinkline.functions.sql import aggregate, with_columns, literal
from rinkline.operators.skew import deduplicate_within_batches, prefilter_by_keys
from rinkline.operators.watches import MICROS_PER_MINUTE
from rinkline.runtime import checkpoint
from rinkline.sources.batch_log import BatchLog, EventTimeTracker

LATENESS_MINUTES = 6 * 60

_MONTH_EXPR = (
    f"left(string(date_from_unix_date(int(at div {24 * 60 * MICROS_PER_MINUTE}))), 7)"
)


class StreamDeduplicator:
    """Deduplicates rows by `id_column`. Duplicates must have the same `time_column`, and neither column may be null.

    Spark's state covers IDs less than `lateness_minutes` behind the latest row of earlier batches, and evicts them
    at twice that age. Spark would silently drop older rows, so only the IDs go through the stateful operator. The
    full rows bypass it, and older rows are deduplicated against the ledger partition for their month.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        id_column: str,
        time_column: str,
        lateness_minutes: int,
    ) -> None:
        if lateness_minutes < 0:
            raise ValueError("The lateness can't be negative.")
        self.row_id = id_column
        self.time = time_column
        self.lateness_minutes = lateness_minutes
        self.clock = EventTimeTracker(spark, f"{path}/clock")
        self.ledger = BatchLog(
            spark, f"{path}/ledger", "id bigint, is_late boolean, month string", "month"
        )

    def watch(self, stream: DataFrame, rows: DataFrame) -> DataFrame:
        """Build the stream that `take` consumes. `rows` must derive from `stream`, with at most one row per input row."""
        key_exprs = (f"{self.row_id} as id", f"unix_micros({self.time}) as at")
        ids = deduplicate_within_batches(stream.select(self.row_id, self.time))
        watermarked = ids.withWatermark(self.time, f"{self.lateness_minutes} minutes")
        new_ids = watermarked.dropDuplicatesWithinWatermark([self.row_id]).selectExpr(
            *key_exprs
        )
        return rows.selectExpr(*key_exprs, "struct(*) as content").unionByName(
            new_ids, allowMissingColumns=True
        )

    def take(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the distinct rows not seen in earlier batches. Replaying a batch returns the same rows.

        `is_late` is true if an earlier batch contained a row that is newer by more than `lateness_minutes`.
        """
        prev_event_time = self.clock.after(batch_id - 1)
        late_cutoff = (
            None
            if prev_event_time is None
            else prev_event_time - self.lateness_minutes * MICROS_PER_MINUTE
        )
        merged = aggregate(
            batch,
            ["id", "at"],
            is_unseen="any(content is null)",
            content="any_value(content, true)",
        )
        incoming = with_columns(
            checkpoint(merged),
            month=_MONTH_EXPR,
            is_late=f"(at < {literal(late_cutoff)}) is true",
            # Spark's watermark starts at the Unix epoch and never advances past the cutoff.
            is_old=f"at <= {max(late_cutoff or 0, 0)}",
        )
        max_event_time, months, old_count = aggregate(
            incoming,
            [],
            now=f"greatest(max(at), {literal(prev_event_time)})",
            months="collect_set(if(is_old, month, null))",
            old_count="count_if(is_old)",
        ).first()

        rows = incoming.filter("content is not null")
        old_rows = rows.filter("is_old")
        ledger = self.ledger.read(lambda month: month in months)
        seen_ids = prefilter_by_keys(
            ledger.filter(f"batch < {batch_id}"), old_rows.select("id"), old_count
        )
        new_rows = rows.filter("is_unseen and not is_old").unionByName(
            old_rows.join(seen_ids, "id", "left_anti")
        )
        self.ledger.add(batch_id, new_rows)
        self.clock.record(batch_id, max_event_time)
        return new_rows.select("content.*", "is_late")
