"""Model evaluation and interpretation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.ml import Model
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.numeric import linspace_point
from meterwise.ml.training import (
    LABEL,
    PREDICTION,
    build_assembler,
    get_fit_parallelism,
)
from meterwise.ml.trees import compute_feature_gains
from meterwise.operators.moments import is_non_constant
from meterwise.operators.profile import compute_column_moments
from meterwise.runtime import run_concurrently, create_small_table


def metric_columns(label: Column, prediction: Column) -> list[Column]:
    """Return aggregate expressions for ``r2``, ``mae``, ``mse`` and ``rmse``.

    R2 uses the mean label of the evaluated rows as its baseline and is null if the label is constant.
    """
    error = label - prediction
    mse = F.avg(error * error)
    return [
        F.when(is_non_constant(label), 1 - F.try_divide(mse, F.var_pop(label))).alias(
            "r2"
        ),
        F.avg(F.abs(error)).alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
    ]


def regression_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    label: str = LABEL,
    prediction: str = PREDICTION,
) -> DataFrame:
    """Return one row per group with its ``trips`` count and the metrics from ``metric_columns``."""
    return scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("trips"), *metric_columns(F.col(label), F.col(prediction))
    )


def format_metric_lines(metrics_df: DataFrame, titles: Mapping[str, str]) -> DataFrame:
    """Format a log line such as ``MAE : 2.500`` for each row and each column in ``titles``, avoiding negative zero."""
    lines = (
        F.format_string(f"{title} : %.3f", F.round(name, 3) + 0.0)
        for name, title in titles.items()
    )
    return metrics_df.select(F.explode(F.array(*lines)).alias("log_line"))


def get_feature_importances(
    spark: SparkSession, model: Model, features: Sequence[str]
) -> DataFrame:
    """Return each ``feature`` of a tree model with its ``importance``, its share of the squared error reduction."""
    is_boosted = isinstance(model, GBTRegressionModel)
    gains = (
        compute_feature_gains(spark, model)
        if is_boosted
        else model.featureImportances.toArray().tolist()
    )
    importances = [gain / (sum(gains) or 1) for gain in gains]
    return create_small_table(
        spark,
        zip(features, importances, strict=True),
        "feature string, importance double",
    )


def predict_out_of_fold(
    matrix: DataFrame, num_folds: int, fit: Callable[[DataFrame], Model]
) -> DataFrame:
    """Add an out-of-fold ``prediction`` column, scoring each ``fold`` with a model trained on the other folds."""

    def predict_fold(fold: int) -> DataFrame:
        held_out = F.col("fold") == fold
        return fit(matrix.filter(~held_out)).transform(matrix.filter(held_out))

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            matrix.sparkSession,
            predict_fold,
            range(num_folds),
            get_fit_parallelism(matrix),
        ),
    )


def build_prediction_grid(
    model: Model,
    df: DataFrame,
    features: Sequence[str],
    x: str,
    y: str,
    steps: int = 50,
) -> DataFrame:
    """Predict on a square grid spanning the ranges of two features in ``df``.

    The other features are held at their means. Returns ``x_step``, ``y_step``, the two features and
    ``prediction``.
    """
    if x == y or not {x, y} <= set(features):
        raise ValueError(f"Expected two different features out of {list(features)}")
    moments = {
        row["column_name"]: row
        for row in compute_column_moments(df, features).collect()
    }
    values = {name: F.lit(moments[name]["mean"]) for name in features}
    for name, step_col in ((x, "x_step"), (y, "y_step")):
        low = F.lit(moments[name]["minimum"])
        high = F.lit(moments[name]["maximum"])
        values[name] = linspace_point(low, high, F.col(step_col), steps - 1)
    points_df = df.sparkSession.range(steps * steps)
    grid_df = points_df.selectExpr(
        f"int(id div {steps}) AS x_step", f"int(id % {steps}) AS y_step"
    )
    scored_df = model.transform(
        build_assembler(features).transform(grid_df.withColumns(values))
    )
    return scored_df.select("x_step", "y_step", x, y, PREDICTION)
