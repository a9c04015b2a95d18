"""Exact AUC and accuracy of many models whose scores are worked out inside the tasks.

Scores travel as *tallies*, arrays of distinct scores with their counts, instead of as a row each. A model's scores are
cut into slices by value, so no model has to fit one task: pairs are counted within a slice, and follow from the
slices' sizes across them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rinkline.functions.sql import aggregate, with_columns
from rinkline.operators.evaluation import GOAL_THRESHOLD
from rinkline.operators.ordering import PRECEDING_ROWS_FRAME

SCORE_COUNTS_SCHEMA = "number int, fold int, slice int, label int, tally binary"

_SCORE_COUNT_DTYPE = np.dtype([("score", np.float64), ("rows", np.int32)])
_TRIAL_KEY = ["number", "fold"]
_PAIR_COUNTS_SCHEMA = "number int, fold int, slice int, goals bigint, no_goals bigint, hits bigint, wins double"


def build_score_counts(
    number: int, fold: int, scores: np.ndarray, labels: np.ndarray, cuts: np.ndarray
) -> Iterator[tuple]:
    """Rows of `TALLY_SCHEMA` for some of a model's scores. All of its scores must be sliced at the same `cuts`."""
    for label in (0, 1):
        distinct, counts = np.unique(scores[labels == label], return_counts=True)
        entries = np.empty(len(distinct), _SCORE_COUNT_DTYPE)
        entries["score"], entries["rows"] = distinct, counts
        for place, part in enumerate(
            np.split(entries, np.searchsorted(distinct, cuts))
        ):
            if len(part):
                yield number, fold, place, label, part.tobytes()


def compute_metrics_from_counts(tallied: DataFrame) -> DataFrame:
    """`auc` and `accuracy` by model `number` and `fold`."""
    slices = tallied.groupBy(*_TRIAL_KEY, "slice").applyInArrow(
        _count_concordant_pairs, _PAIR_COUNTS_SCHEMA
    )
    higher = f"coalesce(sum(goals) over (partition by {', '.join(_TRIAL_KEY)} order by slice desc {PRECEDING_ROWS_FRAME}), 0)"
    return aggregate(
        with_columns(slices, goals_above=higher),
        _TRIAL_KEY,
        auc="try_divide(sum(wins + double(no_goals) * goals_above), double(sum(goals)) * sum(no_goals))",
        accuracy="sum(hits) / sum(goals + no_goals)",
    )


def _count_concordant_pairs(part: pa.Table) -> pa.Table:
    """Each non-goal is outscored by the goals above it and by half of those tied with it."""
    no_goals, goals = (
        np.frombuffer(
            b"".join(
                part["tally"].filter(part["label"].to_numpy() == label).to_pylist()
            ),
            _SCORE_COUNT_DTYPE,
        )
        for label in (0, 1)
    )
    goals = goals[np.argsort(goals["score"])]
    before = np.append(0, goals["rows"].cumsum(dtype=np.int64))
    below, up_to = (
        before[np.searchsorted(goals["score"], no_goals["score"], side)]
        for side in ("left", "right")
    )
    hits = goals["rows"] @ (goals["score"] > GOAL_THRESHOLD).astype(np.int64)
    hits += no_goals["rows"] @ (no_goals["score"] <= GOAL_THRESHOLD).astype(np.int64)
    counts = {
        "goals": [before[-1]],
        "no_goals": [no_goals["rows"].sum(dtype=np.int64)],
        "hits": [hits],
        "wins": [no_goals["rows"] @ (before[-1] - (below + up_to) / 2)],
    }
    return pa.table({name: part[name][:1] for name in [*_TRIAL_KEY, "slice"]} | counts)
