"""Exact Shapley values of a registered model's log-odds.

In a linear model, a feature contributes its weight times its deviation from the mean. In a tree, splits on an absent
feature are averaged by cover (Lundberg et al. 2018). A leaf's expected value is then a product with one factor per
feature on its path, and the Shapley value of a product is the integral of a polynomial, which Gauss-Legendre
quadrature evaluates exactly.
"""

from collections.abc import Iterator, Sequence
from math import fsum, inf, prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rinkline.functions.sql import aggregate, with_columns, literal
from rinkline.models.registry import RegisteredModel, Tree


class PathCondition(NamedTuple):
    """A tree path's bounds on one feature, and the fraction (`share`) of training rows that pass its splits."""

    low: float = -inf
    high: float = inf
    share: float = 1.0


Leaf = tuple[float, dict[str, PathCondition]]


def explain(
    df: DataFrame,
    model: RegisteredModel,
    key_cols: Sequence[str],
    features: Sequence[str],
    background_df: DataFrame | None = None,
) -> DataFrame:
    """Return each row's `value` and `contribution` per `feature`; contributions plus `base_value` sum to its log-odds.

    Tree models record their training distribution in the node covers. Linear models don't, so they require
    `background_df` as a baseline, and the result is empty if it has no rows.
    """
    if model.weights and background_df is None:
        raise ValueError(
            f"{model.name} {model.version} is not made of trees, so it needs background rows."
        )
    input_df = df.select(*key_cols, *features)
    wide_df = (
        _compute_linear_shap(input_df, model, features, background_df)
        if model.weights
        else _compute_tree_shap(input_df, model, features)
    )
    stack_args = ", ".join(f"{literal(name)}, {name}, part_{name}" for name in features)
    return wide_df.selectExpr(
        *key_cols,
        f"stack({len(features)}, {stack_args}) as (feature, value, contribution)",
        "base_value",
    )


def _compute_linear_shap(
    input_df: DataFrame,
    model: RegisteredModel,
    features: Sequence[str],
    background_df: DataFrame,
) -> DataFrame:
    weights = {
        name: fsum(weight for feature, weight in model.weights if feature == name)
        for name in features
    }
    means = aggregate(
        background_df,
        [],
        size="count(*)",
        **{name: f"nvl(avg({name}), 0D)" for name in features},
    ).first()
    base_value = model.intercept + fsum(
        weights[name] * means[name] for name in features
    )
    contribution_exprs = {
        f"part_{name}": f"{literal(weights[name])} * ({name} - {literal(means[name])})"
        for name in features
    }
    return with_columns(
        input_df if means.size else input_df.filter("false"),
        **contribution_exprs,
        base_value=literal(base_value),
    )


def _compute_tree_shap(
    input_df: DataFrame, model: RegisteredModel, features: Sequence[str]
) -> DataFrame:
    leaves = [leaf for tree in model.trees for leaf in _iter_leaves(tree, 1, {})]
    base_value = model.intercept + sum(
        leaf_value * prod(condition.share for condition in path.values())
        for leaf_value, path in leaves
    )
    schema = with_columns(
        input_df, **{f"part_{name}": "double(null)" for name in features}
    ).schema

    def append_contributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contributions = _sum_leaf_contributions(
                leaves, {name: batch[name].to_numpy() for name in features}
            )
            yield pa.record_batch(
                [*batch.columns, *contributions.values()], names=schema.names
            )

    return with_columns(
        input_df.mapInArrow(append_contributions, schema.toNullable()),
        base_value=literal(base_value),
    )


def _iter_leaves(
    tree: Tree, node_id: int, path: dict[str, PathCondition]
) -> Iterator[Leaf]:
    node = tree[node_id]
    if node.feature is None:
        yield node.leaf, path
        return
    low, high, cover_fraction = path.get(node.feature, PathCondition())
    child_bounds = {
        2 * node_id: (low, min(high, node.threshold)),
        2 * node_id + 1: (max(low, node.threshold), high),
    }
    for child_id, bounds in child_bounds.items():
        condition = PathCondition(
            *bounds, cover_fraction * tree[child_id].cover / node.cover
        )
        yield from _iter_leaves(tree, child_id, path | {node.feature: condition})


def _sum_leaf_contributions(
    leaves: Sequence[Leaf], feature_values: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    totals = {name: np.zeros(len(column)) for name, column in feature_values.items()}
    for leaf_value, path in leaves:
        if not path:
            continue
        satisfied = np.array(
            [
                (feature_values[name] >= condition.low)
                & (feature_values[name] < condition.high)
                for name, condition in path.items()
            ]
        )
        cover_fractions = np.array([[condition.share] for condition in path.values()])
        if 2 ** len(path) < satisfied.shape[1]:
            # Short paths have few combinations of satisfied conditions: compute each once and look rows up by bitmask.
            bit_positions = np.arange(len(path), dtype=np.int32)[:, None]
            patterns = (np.arange(2 ** len(path)) >> bit_positions) & 1
            contributions = (
                leaf_value * _compute_product_shapley(patterns, cover_fractions)
            ).take((satisfied << bit_positions).sum(axis=0), axis=1)
        else:
            contributions = leaf_value * _compute_product_shapley(
                satisfied, cover_fractions
            )
        for name, feature_contributions in zip(path, contributions, strict=True):
            totals[name] += feature_contributions
    return totals


def _compute_product_shapley(
    satisfied: np.ndarray, cover_fractions: np.ndarray
) -> np.ndarray:
    """Compute Shapley values of a product whose factors are `satisfied` (0 or 1) if present, else `cover_fractions`."""
    integral = np.zeros(satisfied.shape)
    for point, weight in zip(
        *_get_gauss_legendre_rule((len(satisfied) + 1) // 2), strict=True
    ):
        factors = cover_fractions + (satisfied - cover_fractions) * point
        integral += weight * factors.prod(axis=0) / factors
    return (satisfied - cover_fractions) * integral


def _get_gauss_legendre_rule(count: int) -> tuple[np.ndarray, np.ndarray]:
    points, weights = np.polynomial.legendre.leggauss(count)
    return (points + 1) / 2, weights / 2
