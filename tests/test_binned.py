"""Test binned training for large datasets, which should produce the same models as MLlib does from vectors."""

from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from hourcast.models import binned, training, trees
from hourcast.models.grids import BOOSTING, LASSO, Candidate
from hourcast.plans.preprocess import preprocess
from hourcast.schema import GUEST
from tests.support import make_raw_df, report

ARROW_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def large():
    """Force binned training regardless of training set size."""
    return patch.object(training, "_MAX_UNBINNED_ROWS", 0)


def candidate(family: str, user_type=GUEST, **hyperparams) -> Candidate:
    return Candidate(user_type, family, tuple(hyperparams.items()))


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    rng = np.random.default_rng(7)
    reports = [
        report(
            hour,
            station_id=station_id,
            weather=weather,
            temperature=float(rng.normal(20, 5)),
            guest_users=int(
                rng.poisson(5 + hour % 24 * (1 if weather == "snow" else 4))
            ),
            registered_users=int(rng.poisson(90 + hour % 168)),
        )
        for station_id in (1, 2)
        for hour, weather in enumerate(
            rng.choice(["clear", "cloudy", "snow"], 1200).tolist()
        )
    ]
    return preprocess(
        make_raw_df(spark, reports), str(tmp_path_factory.mktemp("features"))
    )


def collect_predictions(dataset, forecaster) -> np.ndarray:
    return np.array(
        [
            row.change
            for row in forecaster.predict(dataset.rows, "change")
            .select("change")
            .collect()
        ]
    )


def test_trees_sample_rows_independently_at_given_rate():
    keys = np.arange(200_000, dtype=np.uint32)
    counts_a, counts_b = (
        trees.sample_row_counts(keys, seed, 1.0, True) for seed in (1, 2)
    )
    assert [counts_a.mean(), counts_a.var(), np.mean(counts_a == 0)] == pytest.approx(
        [1, 1, np.exp(-1)], abs=0.02
    )
    assert abs(np.corrcoef(counts_a, counts_b)[0, 1]) < 0.02
    assert np.bincount(trees.sample_row_counts(keys, 1, 0.75, False)) / len(
        keys
    ) == pytest.approx([0.25, 0.75], abs=0.01)
    assert (trees.sample_row_counts(keys, 1, 1.0, False) == 1).all()


def test_models_find_predictive_category_in_high_cardinality_column(spark, tmp_path):
    labels = [f"w{hour % 601:03d}" if hour % 11 else "zz" for hour in range(1500)]
    reports = [
        report(hour, weather=label, guest_users=90 if label == "zz" else 3)
        for hour, label in enumerate(labels)
    ]
    wide_store = preprocess(make_raw_df(spark, reports), str(tmp_path))
    candidates = [
        candidate(BOOSTING, n_estimators=1, max_depth=2),
        candidate(LASSO, alpha=0.01),
    ]
    with large():
        tree, lasso = training.fit_forecasters(wide_store, candidates)
    feature_index = wide_store.feature_names.index("weather_ZZ")
    assert feature_index > 512 and tree.model.featureImportances[feature_index] > 0.3
    assert np.argmax(lasso.model.coefficients.toArray()) == feature_index


def test_paired_column_aggregation_matches_per_column_histograms():
    rng = np.random.default_rng(3)
    bins_per_column = [32, 32, 2, 24, 32, 600, 7]
    binned_cols = [
        rng.integers(num_bins, size=9000).astype(np.min_scalar_type(num_bins))
        for num_bins in bins_per_column
    ]
    row_indices = np.arange(0, 9000, 2)
    values = rng.integers(-50, 50, 4500).astype(float)
    with patch.object(
        trees, "_sum_by_bin", side_effect=trees._sum_by_bin
    ) as mock_sum_by_bin:
        histograms = trees._BinnedColumns(binned_cols, bins_per_column).sums(
            range(len(bins_per_column)), row_indices, values
        )
    assert mock_sum_by_bin.call_count == 5
    for histogram, column, num_bins in zip(
        histograms, binned_cols, bins_per_column, strict=True
    ):
        np.testing.assert_array_equal(
            histogram, np.bincount(column[row_indices], values, num_bins)
        )
