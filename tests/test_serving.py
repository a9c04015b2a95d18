from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from rinkline.models.registry import TreeNode, RegisteredModel, load_model, score
from rinkline.models.shapley import explain
from rinkline.sources.tables import read_table
from tests.builders import at, make_registry_entry, feed, make_tree_nodes
from tests.comparing import values

# The first tree splits on `a` twice along one path; the second is a single leaf.
TREES = [
    {
        1: ("a", 2.0, 100),
        2: ("b", 1.0, 30),
        3: ("c", 2.0, 70),
        4: (1.0, 10),
        5: ("a", 1.0, 20),
        6: (-2.0, 45),
        7: ("b", 3.0, 25),
        10: (0.5, 15),
        11: (4.0, 5),
        14: (3.0, 24),
        15: (-1.0, 1),
    },
    {1: (0.25, 100)},
]


def expected_tree_output(tree, row, coalition, node=1):
    if len(tree[node]) == 2:
        return tree[node][0]
    feature, threshold, cover = tree[node]
    if feature in coalition:
        return expected_tree_output(
            tree, row, coalition, 2 * node + (row[feature] >= threshold)
        )
    return sum(
        tree[child][-1] / cover * expected_tree_output(tree, row, coalition, child)
        for child in (2 * node, 2 * node + 1)
    )


@pytest.mark.parametrize("size", [1, 80])
def test_contributions_match_brute_force_shapley_values(spark, tables, size):
    registry_df = read_table(
        spark,
        tables(
            model_registry=[make_registry_entry(1, "m", nodes=make_tree_nodes(*TREES))]
        ),
        "model_registry",
    )
    samples = pd.DataFrame(
        np.random.default_rng(0).integers(0, 4, (size, 4)).astype(float),
        columns=list("abcd"),
    )
    df = spark.createDataFrame(samples.reset_index(names="row")).coalesce(1)
    attributions = explain(
        df, load_model(registry_df, "m"), ["row"], list("abcd")
    ).collect()
    assert len(attributions) == 4 * size
    inputs = {record.row: record for record in df.collect()}
    for row_id, feature, feature_value, contribution, base_value in attributions:
        assert feature_value == inputs[row_id][feature]
        sample, coalitions = samples.loc[row_id].to_dict(), [
            order[: order.index(feature)] for order in permutations("abcd")
        ]
        marginal_contributions = [
            expected_tree_output(TREES[0], sample, {*coalition, feature})
            - expected_tree_output(TREES[0], sample, coalition)
            for coalition in coalitions
        ]
        assert contribution == pytest.approx(np.mean(marginal_contributions), abs=1e-12)
        assert base_value == pytest.approx(
            -1 + sum(expected_tree_output(tree, sample, ()) for tree in TREES)
        )


def test_scores_large_tree_ensemble(spark):
    leaves = {2: TreeNode(None, None, 0.0, 1), 3: TreeNode(None, None, 0.01, 1)}
    stumps = [
        {1: TreeNode("id", threshold + 0.5, None, 2), **leaves}
        for threshold in range(600)
    ]
    scored_df = score(
        spark.range(0, 600, 150),
        RegisteredModel("large", "1", ("id",), -3.0, trees=tuple(stumps)),
    )
    assert [row.preds_prob for row in scored_df.collect()] == pytest.approx(
        1 / (1 + np.exp([3, 1.5, 0, -1.5]))
    )
