"""Model registry: models are stored as rows of weights or tree nodes and scored with native Spark SQL expressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from rinkline.functions.sql import with_columns, quote_identifier, literal
from rinkline.operators.evaluation import GOAL_THRESHOLD
from rinkline.runtime import collect_parameters

DEFAULT_MODEL_NAME = "boosted-extra"
DEFAULT_MODEL_VERSION = "1.0.0"
MAX_MODELS = 1000
MAX_FLAT_SUM_TERMS = 64

# A failed upload leaves an entry with a null intercept.
IS_USABLE = "intercept is not null"
PREDICTION_SQL = f"int(preds_prob > {GOAL_THRESHOLD}D)"


class TreeNode(NamedTuple):
    """Heap-indexed tree node: node n routes to 2n if feature < threshold, else to 2n + 1. Leaves have no feature."""

    feature: str | None
    threshold: float | None
    leaf: float | None
    cover: int


Tree = dict[int, TreeNode]


@dataclass(frozen=True)
class RegisteredModel:
    name: str
    version: str
    features: tuple[str, ...]
    intercept: float
    weights: tuple[tuple[str, float], ...] = ()
    trees: tuple[Tree, ...] = ()

    @classmethod
    def from_entry(cls, entry: Row) -> "RegisteredModel":
        trees: dict[int, Tree] = {}
        for node in entry.nodes or []:
            trees.setdefault(node.tree, {})[node.node] = TreeNode(
                node.feature, node.threshold, node.leaf, node.cover
            )
        return cls(
            entry.model_name,
            entry.model_version,
            tuple(entry.features),
            entry.intercept,
            tuple((term.feature, term.weight) for term in entry.weights or []),
            tuple(trees[tree_id] for tree_id in sorted(trees)),
        )

    def to_entry(self, entry_id: int) -> tuple:
        nodes = [
            (tree_id, node_id, *node)
            for tree_id, tree in enumerate(self.trees)
            for node_id, node in tree.items()
        ]
        return (
            entry_id,
            self.name,
            self.version,
            self.features,
            self.intercept,
            self.weights,
            nodes,
        )

    def log_odds(self) -> str:
        """Return a SQL expression that computes the log-odds from the feature columns.

        Whole-stage code generation would put all trees into one method, too large for the JVM to compile.
        Using `aggregate` disables it, so Spark generates a short method per subtree, which is six times faster.
        """
        terms = [
            literal(self.intercept),
            *(
                f"{literal(weight)} * {quote_identifier(name)}"
                for name, weight in self.weights
            ),
        ]
        linear_sql = (
            f"aggregate(array({', '.join(terms)}), 0D, (total, term) -> total + term)"
        )
        return _balanced_sum_sql([linear_sql, *map(_tree_to_sql, self.trees)])

    def probability(self) -> str:
        return f"1 / (1 + exp(-{self.log_odds()}))"

    def is_named(self) -> str:
        """Return a SQL predicate that matches rows with this model's `model_name` and `model_version`."""
        return f"model_name = {literal(self.name)} and model_version = {literal(self.version)}"


def load_usable_models(registry_df: DataFrame) -> list[RegisteredModel]:
    entries = collect_parameters(
        registry_df.filter(IS_USABLE), MAX_MODELS, "usable models; filter the registry"
    )
    return [
        RegisteredModel.from_entry(entry)
        for entry in sorted(entries, key=lambda entry: entry.entry_id)
    ]


def load_model(
    registry_df: DataFrame,
    name: str = DEFAULT_MODEL_NAME,
    version: str = DEFAULT_MODEL_VERSION,
) -> RegisteredModel | None:
    """Load the model with the given name and version, or return None if it is missing or unusable."""
    matching_df = registry_df.filter(
        (col("model_name") == name) & (col("model_version") == version)
    )
    return next(iter(load_usable_models(matching_df)), None)


def score(df: DataFrame, model: RegisteredModel | None) -> DataFrame:
    """Add the goal probability `preds_prob` and the binary `prediction`. The result is empty if `model` is None."""
    if model is None:
        return with_columns(
            df.filter("false"), preds_prob="double(null)", prediction="int(null)"
        )
    return with_columns(
        with_columns(df, preds_prob=model.probability()), prediction=PREDICTION_SQL
    )


def score_with_assigned_model(
    df: DataFrame, models: Sequence[RegisteredModel]
) -> DataFrame:
    """Score each row with the model matching its `model_name` and `model_version`; unmatched rows get nulls."""
    when_clauses = " ".join(
        f"when {model.is_named()} then {model.probability()}" for model in models
    )
    return with_columns(
        with_columns(
            df, preds_prob=f"case {when_clauses} end" if models else "double(null)"
        ),
        prediction=PREDICTION_SQL,
    )


def score_with_all_models(
    df: DataFrame, models: Sequence[RegisteredModel], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return one row per input row and model, with `passthrough_cols`, `model_name`, `model_version` and `score`."""
    score_structs = ", ".join(
        f"struct({literal(m.name)}, {literal(m.version)}, {m.probability()})"
        for m in models
    )
    array_type = (
        "array<struct<model_name: string, model_version: string, score: double>>"
    )
    return df.selectExpr(
        *passthrough_cols, f"inline(cast(array({score_structs}) as {array_type}))"
    )


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Return SQL for the sum of `terms`, splitting long sums recursively to keep the expression tree shallow."""
    if len(terms) > MAX_FLAT_SUM_TERMS:
        terms = [
            _balanced_sum_sql(terms[: len(terms) // 2]),
            _balanced_sum_sql(terms[len(terms) // 2 :]),
        ]
    return f"({' + '.join(terms)})"


def _tree_to_sql(tree: Tree, number: int = 1) -> str:
    node = tree[number]
    if node.feature is None:
        return literal(node.leaf)
    left_sql = _tree_to_sql(tree, 2 * number)
    right_sql = _tree_to_sql(tree, 2 * number + 1)
    return f"if({quote_identifier(node.feature)} < {literal(node.threshold)}, {left_sql}, {right_sql})"
