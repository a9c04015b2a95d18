"""Connected components for skewed graphs, where one node may be adjacent to a large fraction of the others."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from rinkline.runtime import checkpoint

NUM_SALTS = 1024


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges (`node`, `other`), map each non-root `node` to its `root`, the smallest node in its component.

    Alternates large-star and small-star steps until the graph is a star forest (Kiveris et al., 2014). Neither step
    increases the edge count, and a path converges in a number of iterations logarithmic in its length.
    """
    edges_df = edges_df.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    edges_df = checkpoint(edges_df.filter("node > other").distinct())
    while not _is_star_forest(edges_df):
        large_star_df = _with_min_neighbour(_symmetrize_edges(edges_df)).filter(
            "other > node"
        )
        small_star_df = _with_min_neighbour(
            large_star_df.selectExpr("other as node", "least(node, lowest) as other")
        )
        next_edges_df = small_star_df.selectExpr(
            "if(other = lowest, node, other) as node", "lowest as other"
        )
        edges_df = checkpoint(next_edges_df.distinct())
    return edges_df.withColumnRenamed("other", "root")


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the edges `left`-`right` into `roots` with in-memory union-find; return each index's smallest connected index."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def compute_salt(*columns: str | Column) -> Column:
    return pmod(xxhash64(*columns), lit(NUM_SALTS)).cast("short")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, node, other, other, node) as (node, other)")


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    """Add `lowest`, the minimum `other` per `node`, using a salted join that replicates it for each of the node's salts."""
    salted_df = edges_df.withColumn("salt", compute_salt("other"))
    min_df = salted_df.groupBy("node").agg(
        F.min("other").alias("lowest"), collect_set("salt").alias("salts")
    )
    return salted_df.join(
        min_df.select("node", "lowest", explode("salts").alias("salt")),
        ["node", "salt"],
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.min("other").alias("lowest"), count("*").alias("degree"))
    )
    return nodes_df.filter("lowest < node and degree > 1").count() == 0
