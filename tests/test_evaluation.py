import numpy as np
import pytest

from rinkline.models.reports import read_metrics
from rinkline.plans import evaluation
from tests.builders import prediction
from tests.comparing import assert_matches_reference_query, pairwise_auc

NUM_ROWS = 4000


@pytest.fixture(scope="module")
def samples():
    rng = np.random.default_rng(3)
    probs = rng.random(NUM_ROWS)
    labels = (rng.random(NUM_ROWS) < probs).astype(int)
    scores = {
        "plain": probs,
        "tied": probs.round(1),
        "tiny": probs**8 * 1e-9,
        "crowded": 0.3 + probs * 1e-7,
    }
    # With 164 rows, floating-point bin edges differ from exact ones.
    small_samples = {
        "short": (probs[:164], labels[:164]),
        "one_label": (probs[:3], np.zeros(3, int)),
    }
    return {name: (values, labels) for name, values in scores.items()} | small_samples


@pytest.fixture(scope="module")
def log_dir(tables, samples):
    cases = [
        (*case, name)
        for name, sample in samples.items()
        for case in zip(*sample, strict=True)
    ]
    rows = [
        prediction(prediction_id, *case) for prediction_id, case in enumerate(cases, 1)
    ]
    return tables(prediction_log=rows + rows[::3])


def test_approximate_auc_is_within_tolerance_across_score_distributions(
    spark, log_dir, samples
):
    estimates = {
        row.model_name: row
        for row in evaluation.roc_auc_approx(spark, log_dir).collect()
    }
    assert estimates.keys() == samples.keys()
    for name, (scores, labels) in samples.items():
        expected_auc = (
            pytest.approx(pairwise_auc(scores, labels), abs=0.002)
            if labels.any()
            else None
        )
        assert estimates[name][1:] == (len(labels), labels.sum(), expected_auc)


def test_approximate_percentiles_are_within_rank_error_bound(spark, log_dir, samples):
    percentiles = evaluation.score_percentiles_approx(spark, log_dir).collect()
    assert len(percentiles) == 21 * len(samples)
    for name, pct, shot_count, threshold in percentiles:
        scores = samples[name][0]
        assert shot_count == len(scores)
        assert (scores < threshold).sum() <= (pct / 100 + 0.001) * shot_count + 1
        assert (scores <= threshold).sum() >= (pct / 100 - 0.001) * shot_count - 1


def test_rank_bins_use_floating_point_edges(spark, log_dir):
    assert_matches_reference_query(
        evaluation.rank_bin_gains(spark, log_dir), "rank_bin_gains", log_dir
    )


def test_each_report_writes_curves_and_appends_metrics(
    spark, log_dir, samples, tmp_path
):
    for _ in range(2):
        report_df = evaluation.model_evaluation_report(spark, log_dir, str(tmp_path))
    assert report_df.filter("model_name = 'tied'").first().auc == pytest.approx(
        pairwise_auc(*samples["tied"])
    )
    assert read_metrics(spark, str(tmp_path)).select(
        "run", "model_name"
    ).distinct().count() == 2 * len(samples)
    latest_run_dir = max((tmp_path / "runs").iterdir())
    curve_queries = {
        "roc": "roc_curves",
        "goal_rates": "percentile_goal_rates",
        "calibration": "calibration_curves",
    }
    for subdir, query_name in curve_queries.items():
        assert_matches_reference_query(
            spark.read.parquet(str(latest_run_dir / subdir)), query_name, log_dir
        )
