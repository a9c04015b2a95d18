import numpy as np
import pandas as pd
import pytest

from rinkline.cli import discover_jobs
from rinkline.models import sampling
from rinkline.models.scaling import CATEGORICAL_FEATURES, Scaling
from rinkline.operators.features import ALL_FEATURES, build_feature_table
from rinkline.plans import preparation
from rinkline.plans.inputs import load_archived_games
from rinkline.sources.feature_tables import write_feature_table
from tests.comparing import run_reference_query, values

KEY = ["game_id", "event_idx"]
FEATURES = list(ALL_FEATURES)


def index_by_key(pdf):
    return pdf.set_index(KEY).sort_index()


@pytest.fixture(scope="module")
def results(spark, sample_dir, side_by_side):
    jobs = {
        name: job
        for name, job in discover_jobs().items()
        if job.__module__ == preparation.__name__
    }
    return side_by_side(lambda name: jobs[name](spark, sample_dir).toPandas(), jobs)


@pytest.fixture(scope="module")
def scaled(sample_dir):
    return index_by_key(run_reference_query("scaled_features", sample_dir).df())


def test_target_encoding_adds_noise_only_to_training_rows(results, scaled):
    encoded = index_by_key(results["target_encoding"].result())
    codes = encoded[[f"{name}_code" for name in CATEGORICAL_FEATURES]].to_numpy()
    noisy_codes = np.stack(encoded.noisy_codes)
    assert codes == pytest.approx(scaled[list(CATEGORICAL_FEATURES)].to_numpy())
    train_mask = (encoded.split == "train").to_numpy()
    assert (noisy_codes[~train_mask] == codes[~train_mask]).all()
    valid_mask = train_mask & (codes > 0).all(axis=1)
    noise_factors = noisy_codes[valid_mask] / codes[valid_mask]
    assert noise_factors.mean(axis=0) == pytest.approx(1, abs=0.01)
    assert np.cov(noise_factors.T) == pytest.approx(0.01 * np.eye(3), abs=0.001)


def test_constant_feature_scales_to_zero(train):
    constant_df = train.selectExpr("* except (speed)", "0.1D as speed")
    assert values(
        Scaling.fit(constant_df).apply(constant_df).select("speed").distinct()
    ) == [(0.0,)]


def test_pca_components_are_leading_eigenvectors(results, scaled):
    train_pdf = scaled.query("split == 'train'")[FEATURES]
    covariance = train_pdf.cov().to_numpy()
    eigenvalues = np.linalg.eigvalsh(covariance)[::-1]
    components = results["pca_components"].result().sort_values("component")
    loadings = np.stack(components.loadings)
    assert (
        components.cumulative_share.iloc[-2]
        < 0.99
        <= components.cumulative_share.iloc[-1]
    )
    assert components.variance.to_numpy() == pytest.approx(
        eigenvalues[: len(components)]
    )
    assert components.share.to_numpy() == pytest.approx(
        components.variance / eigenvalues.sum()
    )
    assert loadings @ covariance @ loadings.T == pytest.approx(
        np.diag(components.variance), abs=1e-9
    )

    projected = index_by_key(results["pca_projection"].result())
    expected = (scaled[FEATURES] - train_pdf.mean()).to_numpy() @ loadings.T
    assert np.allclose(np.stack(projected.components), expected, atol=1e-8)
    assert np.allclose(projected.squared_length, np.square(expected).sum(axis=1))


def test_rebalancing_yields_two_to_five_class_ratio(train):
    goals = sampling.count_classes(train).non_goals // 5
    assert sampling.count_classes(sampling.rebalance(train)) == (
        goals,
        int(2.5 * goals),
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda df: sampling.assign_stratified_folds(df, 3),
        lambda df: sampling.sample(df, 50),
        sampling.undersample,
        sampling.synthetic_goals,
    ],
)
def test_sampling_is_independent_of_partitioning(train, draw):
    assert values(draw(train)) == values(draw(train.repartition(5, "speed")))


def test_stored_features_and_raw_feeds_give_same_results(
    spark, sample_dir, results, side_by_side, tmp_path
):
    def sort_rows(pdf):
        return pdf.sort_values(list(pdf.select_dtypes("integer")), ignore_index=True)

    jobs = discover_jobs([preparation])
    path = str(tmp_path / "features")
    write_feature_table(
        build_feature_table(load_archived_games(spark, sample_dir)), path
    )
    stored = side_by_side(
        lambda name: jobs[name](spark, str(tmp_path), features_path=path).toPandas(),
        jobs,
    )
    for name in jobs:
        pd.testing.assert_frame_equal(
            sort_rows(stored[name].result()),
            sort_rows(results[name].result()),
            obj=name,
        )
