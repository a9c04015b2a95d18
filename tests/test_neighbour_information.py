import numpy as np
import pandas as pd
import pytest

from rinkline.models.neighbour_information import (
    digamma_sql,
    compute_knn_mutual_information,
)


def psi(counts):
    return (
        np.append(0, np.cumsum(1 / np.arange(1, np.max(counts))))[
            np.asarray(counts) - 1
        ]
        - np.euler_gamma
    )


def brute_force_mutual_information(feature, labels, num_neighbours=3):
    non_singleton_mask = np.bincount(labels)[labels] > 1
    points = np.rint(feature[non_singleton_mask] * 100)
    labels = labels[non_singleton_mask]
    distances = np.abs(points[:, None] - points)
    same_class = labels[:, None] == labels
    class_sizes = same_class.sum(axis=1)
    radii = np.sort(np.where(same_class, distances, np.inf))[
        np.arange(len(points)), np.minimum(num_neighbours, class_sizes - 1)
    ]
    k, m = (
        ((distances <= radii[:, None]) & mask).sum(axis=1) - (radii > 0)
        for mask in (same_class, True)
    )
    return max(np.mean(psi(len(points)) - psi(class_sizes) + psi(k) - psi(m)), 0)


def test_digamma_matches_harmonic_sums(spark):
    counts = [1, 2, 3, 15, 16, 1000, 100_000]
    actual = (
        spark.range(1)
        .selectExpr(*(digamma_sql(f"{count}L") for count in counts))
        .first()
    )
    assert list(actual) == pytest.approx(psi(counts), abs=1e-11)


@pytest.mark.parametrize(
    ("rows", "goals", "neighbours"),
    [(900, 120, 3), (300, 90, 5), (12, 2, 3), (9, 1, 3)],
)
def test_mutual_information_matches_brute_force_with_ties_and_small_classes(
    spark, rows, goals, neighbours
):
    rng = np.random.default_rng(rows)
    labels = (np.arange(rows) < goals).astype(int)
    features = {
        "smooth": (rng.normal(0, 30, rows) + 40 * labels).round(2),
        "tied": (rng.integers(-20, 20, rows) * (1 + labels)) / 100,
        "flag": (rng.random(rows) < 0.2 + 0.5 * labels).astype(float),
        "flat": np.zeros(rows),
        "also_flat": np.full(rows, 0.1 + 0.2),
    }
    train_df = spark.createDataFrame(
        pd.DataFrame({"label": labels, **features})
    ).repartition(3)
    actual = compute_knn_mutual_information(
        train_df, list(features), 4, neighbours
    ).collect()
    expected = {
        name: brute_force_mutual_information(feature, labels, neighbours)
        for name, feature in features.items()
    }
    assert {row.feature: row.information for row in actual} == pytest.approx(
        expected, abs=1e-10
    )
    lowest_ranked_feature = max(
        expected, key=lambda name: (-round(expected[name], 9), name)
    )
    assert [row.feature for row in actual if not row.selected] == [
        lowest_ranked_feature
    ]
