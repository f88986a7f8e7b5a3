"""Jobs that compare model families and feature sets."""

from __future__ import annotations

from functools import partial

from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.ml.boosting import DEFAULT_BOOSTING, BoostingSettings, fit_boosted
from meterwise.ml.encoders import CyclicalEncoder
from meterwise.ml.evaluation import get_feature_importances, regression_metrics
from meterwise.ml.forest import (
    DEFAULT_FOREST,
    SIX_FEATURE_FOREST,
    ForestSettings,
    fit_forest,
)
from meterwise.ml.network import build_deep_network
from meterwise.ml.training import (
    FEATURES,
    PREDICTION,
    fit_all,
    get_fit_parallelism,
    build_training_matrix,
)
from meterwise.operators.cleaning import TIGHT, WIDE
from meterwise.operators.features import AIRPORT_FEATURES, BASE_FEATURES, DISTANCE
from meterwise.operators.joins import union_with_label
from meterwise.operators.sampling import with_holdout
from meterwise.plans.steps import in_split, load_model_trips, report_predictions
from meterwise.runtime import run_concurrently
from meterwise.sources.schemas import FARE
from meterwise.sources.sinks import JobOutputs

CYCLES = ("hour", "day", "weekday", "month")


def feature_importances(
    spark: SparkSession,
    data_dir: str,
    forest: ForestSettings = SIX_FEATURE_FOREST,
    boosting: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Compute each base feature's importance (share of error reduction) for a random forest and boosted trees."""
    matrix = build_training_matrix(
        load_model_trips(spark, data_dir, WIDE), BASE_FEATURES
    )
    fit_fns = {
        "forest": partial(fit_forest, settings=forest),
        "boosted": partial(fit_boosted, settings=boosting),
    }
    models = fit_all(matrix, fit_fns)
    return union_with_label(
        {
            name: get_feature_importances(spark, model, BASE_FEATURES)
            for name, model in models.items()
        },
        "model",
    )


def model_family_comparison(
    spark: SparkSession,
    data_dir: str,
    forest: ForestSettings = DEFAULT_FOREST,
    boosting: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Evaluate a random forest, boosted trees, a neural network and a mean-fare baseline on the same split."""
    trips = with_holdout(load_model_trips(spark, data_dir, WIDE))
    matrix = build_training_matrix(trips, BASE_FEATURES, carry=["split"])
    train = matrix.filter(in_split("train"))
    fit_fns = {
        "forest": partial(fit_forest, settings=forest),
        "boosted": partial(fit_boosted, settings=boosting),
        "neural": build_deep_network().fit,
    }
    scored = {
        name: model.transform(matrix) for name, model in fit_all(train, fit_fns).items()
    }
    scored["mean"] = matrix.withColumn(
        PREDICTION, F.lit(train.agg(F.avg(FARE)).first()[0])
    )
    return regression_metrics(union_with_label(scored, "model"), ["model", "split"])


def feature_set_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Evaluate which engineered features reduce the error of boosted trees, using the same 20% holdout set.

    Compares the base features unchanged, without distance, with the rush-hour flag, with the airport flag, and with
    cyclically encoded calendar features. Writes each set's ``predictions``, ``metrics.csv`` and ``importances.csv``.
    """
    outputs = JobOutputs(spark, output_dir, "feature_set_comparison")
    trips = with_holdout(load_model_trips(spark, data_dir, TIGHT))
    encoder = CyclicalEncoder(inputCols=list(CYCLES)).fit(
        trips.filter(in_split("train"))
    )
    feature_sets = {
        "base": BASE_FEATURES,
        "no_distance": [name for name in BASE_FEATURES if name != DISTANCE],
        "rush_hour": [*BASE_FEATURES, "rush_time"],
        "airport": AIRPORT_FEATURES,
        "cyclical": [
            *(name for name in BASE_FEATURES if name not in CYCLES),
            *encoder.getOutputCols(),
        ],
    }
    all_features = [*AIRPORT_FEATURES, "rush_time", *encoder.getOutputCols()]
    matrix = build_training_matrix(
        encoder.transform(trips), all_features, carry=["split"]
    )

    def fit_and_score(features: list[str]) -> tuple[DataFrame, DataFrame]:
        slicer = VectorSlicer(
            inputCol="all",
            outputCol=FEATURES,
            indices=list(map(all_features.index, features)),
        )
        sliced = slicer.transform(matrix.withColumnRenamed(FEATURES, "all")).drop("all")
        model = fit_boosted(sliced.filter(in_split("train")), settings)
        return get_feature_importances(spark, model, features), model.transform(
            sliced.filter(in_split("test"))
        ).drop("split")

    results = zip(
        *run_concurrently(
            spark, fit_and_score, feature_sets.values(), get_fit_parallelism(matrix)
        ),
        strict=True,
    )
    importances, scored = (
        union_with_label(dict(zip(feature_sets, tables, strict=True)), "feature_set")
        for tables in results
    )
    outputs.csv("importances", importances)
    return report_predictions(scored, outputs, by="feature_set")
