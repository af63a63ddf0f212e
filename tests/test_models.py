"""Tests for model quality on holdout data, determinism and absence of target leakage."""

from collections import Counter
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.datasets import silver_row, utc_datetime, write_dataset
from tests.helpers import QUERIES, assert_same_rows, collect_rows, run_sql
from tillbook.models.queries import FORECAST_TRAINING_PERIOD, HOLDOUT_START_DATE
from tillbook.schema import KEY


def test_void_risk_meets_auc_and_calibration_thresholds(spark, large_data):
    scores = QUERIES["void_risk_model"](spark, large_data).toArrow().to_pandas()
    assert scores.void_probability.between(0, 1).all()
    labeled = scores.dropna()
    is_voided = labeled.is_voided.astype(bool)
    mean_rank = labeled.void_probability.rank()[is_voided].mean()
    roc_auc = (mean_rank - (is_voided.sum() + 1) / 2) / (~is_voided).sum()
    assert roc_auc >= 0.68
    assert labeled.void_probability.mean() == pytest.approx(is_voided.mean(), abs=0.03)


@pytest.mark.parametrize("dataset", ["medium_data", "large_data"])
def test_category_imputation_beats_majority_class_baseline(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    mode_query = f"SELECT mode(category) FROM stored_silver WHERE event_date < '{HOLDOUT_START_DATE}'"
    [(majority_class,)] = collect_rows(run_sql(mode_query, data_dir))
    predictions = QUERIES["category_imputation"](spark, data_dir).toArrow().to_pandas()
    assert predictions.predicted_category.notna().all()
    actual = predictions.dropna().known_category
    predicted = predictions.dropna().predicted_category
    assert (actual == predicted).mean() >= (actual == majority_class).mean() + 0.15


@pytest.mark.parametrize("dataset", ["small_data", "medium_data", "large_data"])
def test_customer_segments_have_low_within_cluster_variance(spark, request, dataset):
    segments_df = QUERIES["customer_segments"](spark, request.getfixturevalue(dataset))
    customers = segments_df.toArrow().to_pandas()
    features = np.log1p(customers[["transaction_count", "spend", "units"]].to_numpy())
    assert set(customers.segment) == set(range(5))
    centroids = np.array(
        [features[customers.segment == n].mean(axis=0) for n in range(5)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), customers.segment]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.3 * ((features - features.mean(axis=0)) ** 2).sum()
    )


def test_forecast_beats_regional_mean_baseline(spark, large_data):
    daily_units_query = """
        SELECT region, event_date, coalesce(sum(quantity), 0)::INT FROM stored_silver GROUP BY ALL
    """
    units = {
        (region, day): n
        for region, day, n in collect_rows(run_sql(daily_units_query, large_data))
    }
    training_days = set(FORECAST_TRAINING_PERIOD.days())
    region_means = Counter()
    for (region, day), n in units.items():
        if day in training_days:
            region_means[region] += n / len(training_days)

    forecasts = collect_rows(QUERIES["daily_units_forecast"](spark, large_data))
    assert len(forecasts) == 28 * len(region_means)
    assert all(
        actual == units.get((region, day), 0) for region, day, actual, _ in forecasts
    )
    total_abs_error = sum(
        abs(actual - forecast) for _, _, actual, forecast in forecasts
    )
    assert total_abs_error <= 0.85 * sum(
        abs(actual - region_means[region]) for region, _, actual, _ in forecasts
    )


@pytest.mark.parametrize(
    "name, first_day, change, predictions",
    [
        (
            "void_risk_model",
            HOLDOUT_START_DATE,
            {"status": "voided"},
            [KEY, "void_probability"],
        ),
        (
            "category_imputation",
            HOLDOUT_START_DATE,
            {"category": "New"},
            [KEY, "predicted_category"],
        ),
        (
            "daily_units_forecast",
            date(2025, 12, 4),
            {"quantity": 99},
            ["region", "forecast_units"],
        ),
        (
            "customer_segments",
            date.min,
            {"status": "voided"},
            ["customer_id", "segment"],
        ),
    ],
)
def test_predictions_are_independent_of_holdout_labels_and_row_order(
    spark, awkward_data, tmp_path, name, first_day, change, predictions
):
    silver_rows = pq.read_table(f"{awkward_data}/stored_silver.parquet").to_pylist()
    modified_rows = [
        row | change if (row["event_date"] or date.min) >= first_day else row
        for row in silver_rows
    ]
    data_dirs = awkward_data, write_dataset(
        tmp_path, stored_silver=reversed(modified_rows)
    )
    before, after = (
        collect_rows(QUERIES[name](spark, data_dir), *predictions)
        for data_dir in data_dirs
    )
    assert before and all(prediction not in (None, "NaN") for _, prediction in before)
    assert_same_rows(after, before)


@pytest.mark.parametrize(
    "name", ["void_risk_model", "category_imputation", "customer_segments"]
)
def test_models_predict_with_single_training_example(spark, tmp_path, name):
    holdout_row = silver_row(
        "B", utc_datetime(2025, 12, 24), amount=None, quantity=0, region="Elsewhere"
    )
    data_dir = write_dataset(tmp_path, stored_silver=[silver_row("A"), holdout_row])
    [(*_, prediction)] = collect_rows(QUERIES[name](spark, data_dir))
    assert prediction is not None
