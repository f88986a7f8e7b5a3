"""Test the binned random forest used for large tables against Spark ML's trees on synthetic trips."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from meterwise.ml import binned
from meterwise.ml.tree_kernels import draw_sample_counts
from tests.made_up import random_trips
from tests.support import collect_by_key, force_binned_training
from tests.test_models import matrix_of


@pytest.fixture(scope="module")
def train(spark):
    return matrix_of(spark, random_trips(1500))


@pytest.fixture(autouse=True)
def large(monkeypatch):
    force_binned_training(monkeypatch, RandomForestRegressor)


def predict_by_key(model, df) -> dict:
    return collect_by_key(model.transform(df), "prediction")


def test_bootstrap_counts_follow_poisson_distribution():
    frequencies = np.bincount(draw_sample_counts([1, 2], 10**6, None))[:5] / 10**6
    assert frequencies == pytest.approx(
        np.exp(-1) / np.array([1, 1, 2, 6, 24]), abs=0.002
    )
