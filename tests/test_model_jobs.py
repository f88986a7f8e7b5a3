"""Test model jobs end to end, mostly with small ensembles: training row selection, outputs and accuracy."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from meterwise.operators.features import AIRPORT_FEATURES
from meterwise.plans import comparisons, networks
from tests import brute_force, made_up
from tests.support import as_pandas, assert_same_rows, query_trip_features, read_csv


def to_sorted_pandas(df) -> pd.DataFrame:
    return as_pandas(df).sort_values("trip_key", ignore_index=True)


def assert_beats_mean_baseline(
    predictions: pd.DataFrame, holdout_mask: pd.Series, max_error_ratio: float = 0.45
) -> None:
    """Assert that the holdout MAE is below ``max_error_ratio`` times the MAE of predicting the mean training fare."""
    assert np.isfinite(predictions.prediction).all()
    fares = predictions.fare_amount
    baseline_mae = (fares[holdout_mask] - fares[~holdout_mask].mean()).abs().mean()
    assert (fares - predictions.prediction)[
        holdout_mask
    ].abs().mean() < max_error_ratio * baseline_mae


def assert_metrics_match_predictions(
    predictions: pd.DataFrame, output_dir, group_col: str = "split"
) -> None:
    metrics = read_csv(output_dir / "metrics.csv").set_index(group_col)
    for name, group in predictions.groupby(group_col):
        errors = group.fare_amount - group.prediction
        mse = (errors**2).mean()
        expected = [
            len(group),
            1 - mse / group.fare_amount.var(ddof=0),
            errors.abs().mean(),
            mse,
            math.sqrt(mse),
        ]
        assert metrics.loc[name].tolist() == pytest.approx(expected)


def assert_scores_every_key(result_df, data_dir: str) -> None:
    predictions = to_sorted_pandas(result_df)
    trips = query_trip_features(data_dir, "scoring")
    assert predictions.trip_key.tolist() == trips.trip_key.tolist()
    assert (
        predictions.scorable.tolist()
        == (trips.located & trips.timed).tolist()
        == np.isfinite(predictions.fare_amount).tolist()
    )
    scorable_nonzero = predictions.scorable & (trips.distance > 0)
    assert (
        predictions.fare_amount[scorable_nonzero]
        .rank()
        .corr(trips.distance[scorable_nonzero].rank())
        > 0.8
    )


def power_transform_distance(
    train: pd.DataFrame, column: str, method: str, fit_data: pd.DataFrame | None = None
) -> pd.DataFrame:
    exponent = brute_force.find_power_exponent(
        (train if fit_data is None else fit_data)[column], method
    )
    return train.assign(
        distance=brute_force.power_transform(train[column], exponent, method)
    )


def zscores(train: pd.DataFrame) -> pd.Series:
    distances_by_fare = train.groupby("fare_cents").distance
    z = (
        train.distance - distances_by_fare.transform("mean")
    ) / distances_by_fare.transform("std")
    return z.where(distances_by_fare.transform("nunique") > 1).where(
        distances_by_fare.transform("size") > 1, 0
    )


def two_sided_inlier_mask(train, _):
    return (
        zscores(power_transform_distance(train, "distance", "yeo-johnson")).abs() < 3
    ) | (train.fare_amount >= 9999)


def upper_tail_inlier_mask(train, fit_data):
    z = zscores(
        power_transform_distance(train, "positive_distance", "box-cox", fit_data)
    )
    return (z < 2.58) | ~train.fare_cents.between(1411, 5999)


def interval_inlier_mask(train, _):
    is_inlier = pd.Series(True, train.index)
    sorted_trips = power_transform_distance(
        train, "positive_distance", "box-cox"
    ).sort_values(["distance", "trip_key"])
    for cents, group in sorted_trips.groupby("fare_cents"):
        if cents < 1650 and len(group) >= 4:
            low, high = (
                max(int(bound), 0)
                for bound in brute_force.mean_confidence_interval(
                    group.distance, len(train)
                )
            )
            is_inlier[group.index] = [
                low <= position < len(group) - high for position in range(len(group))
            ]
    return is_inlier


def lof_inlier_mask(train, _):
    points = power_transform_distance(train, "distance", "yeo-johnson")[
        ["fare_amount", *AIRPORT_FEATURES]
    ].to_numpy(float)
    return brute_force.local_outlier_factors(points) <= 1.5


@pytest.mark.parametrize(
    "job, kept, held_out, limit",
    [
        (networks.neural_fare_job, "wide", "test", 0.6),
        (networks.deep_neural_fit, "tight", "test", 0.5),
    ],
)
def test_holdout_jobs_with_default_settings(
    spark, medium_dir, tmp_path, job, kept, held_out, limit
):
    predictions = to_sorted_pandas(job(spark, medium_dir, str(tmp_path)))
    assert (
        predictions.trip_key.tolist()
        == query_trip_features(
            medium_dir, f"labelled WHERE {kept} AND timed"
        ).trip_key.tolist()
    )
    assert (predictions.split == held_out).mean() == pytest.approx(0.2, abs=0.0002)
    assert_beats_mean_baseline(predictions, predictions.split == held_out, limit)
    assert_metrics_match_predictions(predictions, tmp_path)


@pytest.mark.parametrize(
    "job, held_out",
    [
        (networks.neural_fare_job, "split == 'test'"),
    ],
)
def test_predictions_are_independent_of_holdout_labels_and_row_order(
    spark, odd_dir, tmp_path, job, held_out
):
    before = to_sorted_pandas(job(spark, odd_dir)).query(held_out)
    holdout_keys = set(before.trip_key)
    modified_trips = [
        row | {"fare_amount": 77.0} if row["trip_key"] in holdout_keys else row
        for row in made_up.make_edge_case_trips()
    ]
    after = to_sorted_pandas(
        job(spark, made_up.write_data_dir(tmp_path, trips=modified_trips[::-1]))
    ).query(held_out)
    assert np.isfinite(before.prediction).all()
    assert_same_rows(
        after[["trip_key", "prediction"]],
        before[["trip_key", "prediction"]],
        tolerance=1e-12,
    )


def assert_valid_search_log(
    log: pd.DataFrame, data_dir: str, output_dir, patience: int
) -> None:
    """Assert that a resumable search tunes one hyperparameter per stage and its saved trials ended by early stopping."""
    log = log.sort_values(["stage", "trial"], ignore_index=True)
    assert log.run.tolist() == [
        1 + ((row.stage, row.trial) > (3, 1)) for row in log.itertuples()
    ]
    param_names = [
        "feature_fraction",
        "leaves",
        "row_fraction",
        "penalty",
        "min_leaf_rows",
    ]
    for stage, tuned_param in enumerate(param_names, start=1):
        stage_trials = log[log.stage == stage]
        prior_best_idx = log.validation_rmse.where(log.stage < stage, math.inf).idxmin()
        fixed_params = [name for name in param_names if name != tuned_param]
        assert stage_trials[tuned_param].nunique() >= 2 and (
            stage_trials[fixed_params] == log.loc[prior_best_idx, fixed_params]
        ).all(axis=None)
    best_idx = log.validation_rmse.idxmin()
    assert log.reloaded_rmse.dropna().to_dict() == {
        best_idx: pytest.approx(log.validation_rmse[best_idx], rel=1e-9)
    }
    fares = query_trip_features(data_dir, "labelled WHERE tight AND timed").fare_amount
    assert set(log.validation_rows) == {math.ceil(len(fares) / 5)}
    assert (
        log.split_trees.min() >= 20
        and log.validation_rmse[best_idx] < 0.7 * fares.std()
    )

    saved_trials = pd.concat(
        pd.read_json(path, lines=True)
        for path in output_dir.glob("trial_log/*/searches/*/*.json")
    )
    assert (saved_trials.rounds_run == saved_trials.best_round + patience).all()
    assert ((saved_trials.rounds_derived == 0) == (saved_trials.row_fraction < 1)).all()
