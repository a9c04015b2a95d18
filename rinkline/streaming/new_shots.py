"""Score each live shot once, using the earliest poll that contains it, until the game is final."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rinkline.functions.sql import with_columns, literal
from rinkline.models.registry import (
    RegisteredModel,
    score,
    score_with_assigned_model,
    load_usable_models,
)
from rinkline.models.swaps import with_active_model
from rinkline.operators.features import build_live_model_matrix
from rinkline.operators.ordering import PRECEDING_ROWS_FRAME, first_per_group
from rinkline.operators.plays import FEED_KEY, FEED_ORDER, to_game_rows
from rinkline.operators.shots import nest_shots, with_shot_count
from rinkline.runtime import broadcast_if_small, cached
from rinkline.sources.polls import (
    SHOT_COUNT_BODY_SCHEMA,
    distinct_polls,
    convert_polls_to_feeds,
)
from rinkline.sources.schemas import to_ddl, to_struct_array_ddl
from rinkline.sources.versioned_table import VersionedTable
from rinkline.streaming.job import VersionedTableJob

# Adds model_name, model_version, preds_prob and prediction to encoded shots that have a `fetched_at` column.
Scorer = Callable[[DataFrame], DataFrame]

_PROGRESS_COLUMNS = {
    "game_id": "bigint",
    "fetched_at": "timestamp",
    "feed_id": "bigint",
    "shot_count": "int",
    "is_final": "boolean",
}
_SCORED_SHOT_COLUMNS = {
    "shot_no": "int",
    "event_idx": "int",
    "team": "string",
    "model_name": "string",
    "model_version": "string",
    "preds_prob": "double",
    "prediction": "int",
    "label": "int",
}
_PRIOR_POLLS_WINDOW = (
    f"(partition by game_id order by {', '.join(FEED_ORDER)} {PRECEDING_ROWS_FRAME})"
)
_PRIOR_SHOT_COUNT_EXPR = f"coalesce(max(shot_count) over {_PRIOR_POLLS_WINDOW}, 0)"
_ALREADY_FINAL_EXPR = f"coalesce(max(is_final) over {_PRIOR_POLLS_WINDOW}, false)"


def make_fixed_model_scorer(model: RegisteredModel | None) -> Scorer:
    """Return a scorer that always uses `model`."""
    name, version = (model.name, model.version) if model else ("", "")
    return lambda shots: score(
        with_columns(shots, model_name=literal(name), model_version=literal(version)),
        model,
    )


def make_active_model_scorer(
    read_swaps: Callable[[], DataFrame], read_registry: Callable[[], DataFrame]
) -> Scorer:
    """Return a scorer that uses the model active at poll time. Both tables are reloaded for every batch.

    Only the models that a batch needs are compiled.
    """

    def score_shots(shots: DataFrame) -> DataFrame:
        registry = read_registry()
        shots_with_model = with_active_model(
            shots, FEED_KEY, "fetched_at", read_swaps(), registry
        )
        active_models = shots_with_model.select(
            "model_name", "model_version"
        ).distinct()
        return score_with_assigned_model(
            shots_with_model,
            load_usable_models(
                registry.join(active_models, active_models.columns, "left_semi")
            ),
        )

    return score_shots


class IncrementalShotScorer(VersionedTableJob):
    """Stores one row per poll that adds shots or marks the game final, with its shot count and the new shots.

    Progress and shots are therefore written together. A late poll appends its own row, and
    `read` attributes each shot to the earliest poll that contains it.
    """

    def __init__(self, spark: SparkSession, path: str, scorer: Scorer) -> None:
        schema = f"{to_ddl(_PROGRESS_COLUMNS)}, shots {to_struct_array_ddl(_SCORED_SHOT_COLUMNS)}"
        super().__init__(VersionedTable(spark, path, schema, version=FEED_ORDER))
        self.scorer = scorer

    def update(self, batch: DataFrame) -> None:
        """Count shots without shuffling poll bodies. Only polls that advance a game are shuffled and fully parsed."""
        feeds = with_shot_count(
            convert_polls_to_feeds(batch, SHOT_COUNT_BODY_SCHEMA, keep=["state"])
        )
        progress = with_columns(
            feeds, game_id="game_pk", is_final="state <=> 'Final'"
        ).select(*_PROGRESS_COLUMNS)
        with cached(progress) as polls:
            self.advance(batch, polls)

    def advance(self, batch: DataFrame, polls: DataFrame) -> None:
        """Score and append new shots, given the shot count and game state of the valid `polls` in `batch`."""
        with cached(self._advances(polls)) as advancing_polls:
            poll_keys = advancing_polls.selectExpr(
                "game_id as game_pk", "feed_id as poll_id", "scored_before"
            )
            raw_polls = distinct_polls(
                batch.join(broadcast_if_small(poll_keys), ["game_pk", "poll_id"])
            )
            games = to_game_rows(
                convert_polls_to_feeds(raw_polls, keep=["scored_before"]),
                keep=["scored_before"],
            )
            numbered_shots = with_columns(
                build_live_model_matrix(
                    games, keep=["team", "fetched_at", "scored_before"]
                ),
                shot_no=f"row_number() over (partition by {', '.join(FEED_KEY)} order by event_idx)",
            )
            with cached(numbered_shots.filter("shot_no > scored_before")) as shots:
                self.table.append(
                    nest_shots(
                        advancing_polls.select(*_PROGRESS_COLUMNS),
                        self.scorer(shots),
                        FEED_KEY,
                        _SCORED_SHOT_COLUMNS,
                    )
                )

    def read(self) -> DataFrame:
        in_game_polls = with_columns(
            self.table.history(), game_over=_ALREADY_FINAL_EXPR
        ).filter("not game_over")
        shots = in_game_polls.selectExpr("game_id", *FEED_ORDER, "inline(shots)")
        return first_per_group(
            shots, ["game_id", "shot_no"], FEED_ORDER
        ).withColumnRenamed("feed_id", "poll_id")

    def _advances(self, polls: DataFrame) -> DataFrame:
        """Return new polls that add shots or mark the game final, with the prior shot count as `scored_before`."""
        stored_polls = self.table.history_of(polls).selectExpr(
            *_PROGRESS_COLUMNS, "false as is_new"
        )
        all_polls = stored_polls.unionByName(
            polls.selectExpr(*_PROGRESS_COLUMNS, "true as is_new")
        )
        # However often a game is polled, this leaves at most two rows per shot for the window below.
        deduplicated = first_per_group(
            all_polls, ["game_id", "shot_count", "is_final"], [*FEED_ORDER, "is_new"]
        )
        progress = with_columns(
            deduplicated,
            scored_before=_PRIOR_SHOT_COUNT_EXPR,
            game_over=_ALREADY_FINAL_EXPR,
        )
        return progress.filter(
            "is_new and not game_over and (shot_count > scored_before or is_final)"
        )
