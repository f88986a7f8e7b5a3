"""Test regressors on small synthetic datasets: accuracy, stopping criteria, reproducibility and persistence."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from meterwise.ml import network_kernels
from meterwise.ml.evaluation import format_metric_lines, regression_metrics
from meterwise.ml.network import NeuralModel, NeuralRegressor
from meterwise.ml.training import build_training_matrix
from meterwise.operators.features import BASE_FEATURES, with_features
from tests.made_up import random_trips
from tests.support import (
    collect_by_key,
    leaving_no_shuffle_files,
    table,
    create_trips_df,
)


def matrix_of(spark, trips):
    return build_training_matrix(
        with_features(create_trips_df(spark, trips)), BASE_FEATURES
    )


@pytest.fixture(scope="module")
def train(spark):
    return matrix_of(spark, random_trips(600))


@pytest.fixture(scope="module")
def held_out(spark):
    return matrix_of(spark, random_trips(200, seed=2))


def two_binary_features(spark):
    """Build a training matrix with fare = 4x + 2y, where binary x and y explain 4 and 1 of the total variance of 5."""
    rows = (
        (f"k{i}", i % 2, i // 2 % 2, 4.0 * (i % 2) + 2.0 * (i // 2 % 2))
        for i in range(40)
    )
    return build_training_matrix(
        table(spark, rows, "trip_key string, x int, y int, fare_amount double"),
        ["x", "y"],
    )


def compute_metrics(model, df):
    return regression_metrics(model.transform(df)).first()


def test_regression_metrics_match_hand_computed_values(spark):
    predictions_df = table(
        spark,
        [(1, 2), (4, 4), (7, 7), (10, 12)],
        "fare_amount double, prediction double",
    )
    assert tuple(regression_metrics(predictions_df).first()) == pytest.approx(
        (4, 0.888889, 0.75, 1.25, 1.118034)
    )


def test_metric_formatting_avoids_negative_zero(spark):
    lines_df = format_metric_lines(
        table(spark, [(-1e-9, 2.5)], "r2 double, mae double"),
        {"r2": "R2", "mae": "MAE"},
    )
    assert [row.log_line for row in lines_df.collect()] == ["R2 : 0.000", "MAE : 2.500"]


def test_training_matrix_is_independent_of_input_order(spark, train):
    assert matrix_of(spark, random_trips(600)[::-1]).collect() == train.collect()


def test_training_matrix_leaves_no_shuffle_files(spark):
    with leaving_no_shuffle_files(spark):
        matrix = matrix_of(spark, random_trips(50))
    assert matrix.count() == 50


@pytest.mark.parametrize("fit", [NeuralRegressor().fit])
def test_fit_raises_on_empty_input(train, fit):
    with pytest.raises(ValueError, match="No trips"):
        fit(train.limit(0))


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(11)
    layer_sizes = [3, 4, 2, 1]
    inputs = rng.normal(size=(9, 3))
    labels = rng.normal(size=9)
    weights = network_kernels.init_weights(layer_sizes, seed=1)

    def loss_and_gradient(params):
        return network_kernels.compute_loss_and_gradient(
            network_kernels.unpack_layers(params, layer_sizes), inputs, labels
        )

    steps = 1e-6 * np.eye(len(weights))
    numerical_gradient = [
        (loss_and_gradient(weights + step)[0] - loss_and_gradient(weights - step)[0])
        / 2e-6
        for step in steps
    ]
    np.testing.assert_allclose(
        loss_and_gradient(weights)[1], numerical_gradient, atol=1e-7
    )


def test_network_trains_reproducibly_and_round_trips_through_save_and_load(
    train, held_out, tmp_path
):
    regressor = NeuralRegressor(hiddenLayers=[8], batchRows=20, maxIter=45)
    model = regressor.fit(train)
    assert len(model.getOrDefault("losses")) == 45
    assert compute_metrics(model, held_out).r2 > 0.9
    assert regressor.fit(train).getOrDefault("weights") == model.getOrDefault("weights")

    model.save(str(tmp_path / "network"))
    reloaded = NeuralModel.load(str(tmp_path / "network"))
    assert collect_by_key(reloaded.transform(held_out), "prediction") == collect_by_key(
        model.transform(held_out), "prediction"
    )


def test_epoch_loss_covers_all_training_rows(train):
    model = NeuralRegressor(hiddenLayers=[3], stepSize=0.0, maxIter=2).fit(train)
    assert model.getOrDefault("losses") == pytest.approx(
        [compute_metrics(model, train).mse] * 2, rel=1e-5
    )


def test_feature_vector_preserves_column_order(spark):
    (trip,) = random_trips(1)
    vector = matrix_of(spark, [trip]).select(vector_to_array("features")).first()[0]
    assert vector[:5] == [trip[name] for name in BASE_FEATURES[:5]]
