"""Resolve which model is active at any point in time from the model swap requests.

Requests are ordered within daily partitions, and each day inherits the last active model from earlier days,
so the only global sort is over calendar days.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from rinkline.functions.sql import aggregate, with_columns, literal
from rinkline.models.registry import (
    DEFAULT_MODEL_NAME,
    DEFAULT_MODEL_VERSION,
    IS_USABLE,
)
from rinkline.operators.ordering import PRECEDING_ROWS_FRAME
from rinkline.operators.skew import look_up
from rinkline.runtime import checkpoint
from rinkline.sources.folders import read_or_empty

_DEFAULT_MODEL_SQL = f"struct({literal(DEFAULT_MODEL_NAME)} as model_name, {literal(DEFAULT_MODEL_VERSION)} as model_version)"
_SWAP_ORDER_KEY = "struct(requested_at, swap_id)"
_ACTIVE_MODEL_SCHEMA = (
    "requested_at timestamp, swap_id bigint, active_name string, active_version string"
)


def build_swap_history(swaps: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each swap request with its `outcome` and the model active after it. Failed loads keep the current model."""
    requests = _validate_swap_requests(swaps, registry)
    start_of_day_models = _get_end_of_day_models(requests).selectExpr(
        "day",
        f"last(model, true) over (order by day {PRECEDING_ROWS_FRAME}) as opening",
    )
    first_uses = aggregate(requests, ["model"], first_use=f"min({_SWAP_ORDER_KEY})")
    same_day_model_sql = f"last(model, true) over (partition by day order by requested_at, swap_id {PRECEDING_ROWS_FRAME})"
    with_previous = with_columns(
        requests.join(start_of_day_models, "day"),
        before=f"coalesce({same_day_model_sql}, opening, {_DEFAULT_MODEL_SQL})",
    )
    return with_previous.join(first_uses, "model", "left").selectExpr(
        "swap_id",
        "requested_at",
        f"""case
            when model is null then 'failed'
            when model = before then 'unchanged'
            when model = {_DEFAULT_MODEL_SQL} or first_use < {_SWAP_ORDER_KEY} then 'cached'
            else 'loaded' end as outcome""",
        "coalesce(model, before).model_name as active_name",
        "coalesce(model, before).model_version as active_version",
    )


def with_active_model(
    df: DataFrame,
    row_key: Sequence[str],
    timestamp_col: str,
    swaps: DataFrame,
    registry: DataFrame,
) -> DataFrame:
    """Add the `model_name` and `model_version` active at each row's `timestamp_col`, using an as-of join keyed by day."""
    valid_swaps = checkpoint(
        _validate_swap_requests(swaps, registry).filter("model is not null")
    )
    end_of_day_models = with_columns(
        _get_end_of_day_models(valid_swaps),
        next_day="lead(day, 1, day + 1) over (order by day)",
    )
    forward_filled = end_of_day_models.selectExpr(
        "explode(sequence(day + 1, next_day)) as day", "model"
    )
    interval_starts = valid_swaps.select(
        "day", "model", "requested_at", "swap_id"
    ).unionByName(forward_filled, allowMissingColumns=True)
    intervals = interval_starts.selectExpr(
        "day as service_day",
        "model as term_model",
        "requested_at as term_start",
        "lead(requested_at) over (partition by day order by requested_at nulls first, swap_id) as term_end",
    )
    # The active model is constant after the last swap, so clamp later days to the day after that swap.
    last_day = valid_swaps.selectExpr("max(day) + 1").first()[0]
    with_day = with_columns(
        df, service_day=f"least({_epoch_day_sql(timestamp_col)}, {literal(last_day)})"
    )
    join_condition = f"(term_start > {timestamp_col}) is not true and (term_end <= {timestamp_col}) is not true"
    joined = look_up(with_day, intervals, "service_day", row_key, join_condition)
    return with_columns(
        joined, term_model=f"coalesce(term_model, {_DEFAULT_MODEL_SQL})"
    ).select(*df.columns, "term_model.*")


def write_active_model(history: DataFrame, path: str) -> None:
    """Append to `path` the model that is active after the latest request in `history`."""
    latest = history.orderBy(desc("requested_at"), desc("swap_id")).limit(1)
    latest.select(
        "requested_at", "swap_id", "active_name", "active_version"
    ).write.parquet(path, mode="append")


def read_active_model(spark: SparkSession, path: str) -> tuple[str, str]:
    """Return the model name and version to serve after a restart: the latest recorded, or the default if there is none."""
    records = read_or_empty(spark, path, _ACTIVE_MODEL_SCHEMA)
    latest = records.orderBy(desc("requested_at"), desc("swap_id")).first()
    return (
        (latest.active_name, latest.active_version)
        if latest
        else (DEFAULT_MODEL_NAME, DEFAULT_MODEL_VERSION)
    )


def _validate_swap_requests(swaps: DataFrame, registry: DataFrame) -> DataFrame:
    """Add each request's epoch `day` and requested `model`, which is null if the registry cannot load it."""
    join_keys = ["model_name", "model_version"]
    usable_models = with_columns(
        registry.filter(IS_USABLE).select(*join_keys).distinct(),
        model=f"struct({', '.join(join_keys)})",
    )
    return with_columns(
        swaps.join(usable_models, join_keys, "left"), day=_epoch_day_sql("requested_at")
    )


def _get_end_of_day_models(requests: DataFrame) -> DataFrame:
    return aggregate(
        requests,
        ["day"],
        model=f"max_by(model, if(model is null, null, {_SWAP_ORDER_KEY}))",
    )


def _epoch_day_sql(timestamp_col: str) -> str:
    return f"unix_seconds({timestamp_col}) div 86400"
