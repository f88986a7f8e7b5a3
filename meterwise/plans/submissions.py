"""Jobs that train a final model and predict fares for the scoring trips.

Each job returns one row per scoring key, with ``scorable`` and a ``fare_amount`` that is null if the trip lacks
a pickup or dropoff location or a parseable timestamp. Each saves its ``model`` and writes the ``predictions``
table and ``submission.csv``, which is a directory of part files unless a single file is requested.
"""

from __future__ import annotations

import logging
from fractions import Fraction

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.geo import MIN_DISTANCE_KM
from meterwise.ml.boosting import (
    QUICK_BOOSTING,
    TUNED_BOOSTING,
    BoostingSettings,
    fit_boosted,
    fit_with_patience,
)
from meterwise.ml.forest import LARGE_FOREST, ForestSettings, fit_forest
from meterwise.ml.power import PowerModel
from meterwise.ml.scoring import (
    fare_model,
    is_scorable,
    load_model,
    save_model,
    score_trips,
)
from meterwise.ml.training import build_training_matrix
from meterwise.ml.tuning import (
    INITIAL_SETTINGS,
    get_final_settings,
    load_settings,
    tune_stepwise,
)
from meterwise.operators.cleaning import TIGHT
from meterwise.operators.features import BASE_FEATURES, with_features
from meterwise.operators.ranking import get_latest_records
from meterwise.operators.slicing import in_tail
from meterwise.plans.steps import (
    build_boosting_matrices,
    load_distinct_scoring_trips,
    load_model_trips,
    load_tuning_trips,
)
from meterwise.runtime import store
from meterwise.sources.csv_lines import (
    get_accepted_lines,
    parse_lines,
    read_lines,
    get_rejected_lines,
    keep_only_rejected_text,
)
from meterwise.sources.files import is_finished
from meterwise.sources.schemas import FARE, KEY, SCORING_TRIPS, TRIPS, Schema
from meterwise.sources.sinks import JobOutputs

logger = logging.getLogger(__name__)


def _write_submission(
    scored_df: DataFrame, outputs: JobOutputs, one_file: bool = False
) -> DataFrame:
    predictions = outputs.table("predictions", scored_df)
    outputs.submission(predictions, one_file)
    return predictions


def _fit_final_model(
    train_df: DataFrame,
    validation_df: DataFrame,
    box_cox: PowerModel,
    settings: BoostingSettings,
    outputs: JobOutputs,
) -> PipelineModel:
    """Train with early stopping, mark the best round in ``validation_curve.csv`` and save the model and transform."""
    fit_result = fit_with_patience(train_df, validation_df, settings)
    logger.info(
        "Best round %d, with validation RMSE %.4f",
        fit_result.best_round,
        fit_result.best_rmse,
    )
    outputs.csv("validation_curve", fit_result.curve())
    model = fare_model(fit_result.best_model(), box_cox=box_cox)
    save_model(model, outputs)
    return model


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_path: str,
    one_file: bool = False,
) -> DataFrame:
    """Predict fares for the scoring trips with a previously saved model. No labelled trips are needed."""
    scored_df = score_trips(
        load_model(spark, model_path), load_distinct_scoring_trips(spark, data_dir)
    )
    return _write_submission(
        scored_df, JobOutputs(spark, output_dir, "score_with_saved_model"), one_file
    )


def saved_forest_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = LARGE_FOREST,
) -> DataFrame:
    """Fit the large forest on all city trips, save it, and score with the reloaded model."""
    outputs = JobOutputs(spark, output_dir, "saved_forest_scoring")
    matrix = build_training_matrix(
        load_model_trips(spark, data_dir, TIGHT), BASE_FEATURES
    )
    save_model(fare_model(fit_forest(matrix, settings)), outputs)
    return score_with_saved_model(
        spark, data_dir, outputs.folder, model_path=outputs.path("model")
    )


def fare_submission_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = TUNED_BOOSTING,
    settings_path: str | None = None,
    one_file: bool = False,
) -> DataFrame:
    """Train the tuned boosted model with early stopping and predict a fare for every scoring key.

    The validation set is the last city trips in key order: one per scorable key, capped at half of the trips.
    ``validation_curve.csv`` marks the best round. ``settings_path`` points to settings saved by the tuning job.
    """
    outputs = JobOutputs(spark, output_dir, "fare_submission_job")
    scoring_df = load_distinct_scoring_trips(spark, data_dir)
    trips = load_model_trips(spark, data_dir, TIGHT, outputs, MIN_DISTANCE_KM)
    is_validation = in_tail(
        trips,
        scoring_df.filter(is_scorable()).count() or 1,
        KEY,
        at_most=Fraction(1, 2),
    )
    split = F.when(is_validation, "validation").otherwise("train")
    train_df, validation_df, box_cox = build_boosting_matrices(
        trips.withColumn("split", split)
    )
    if settings_path:
        settings = get_final_settings(load_settings(spark, settings_path))
    return _write_submission(
        score_trips(
            _fit_final_model(train_df, validation_df, box_cox, settings, outputs),
            scoring_df,
        ),
        outputs,
        one_file,
    )


def tuned_submission_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = INITIAL_SETTINGS,
) -> DataFrame:
    """Tune the boosting hyperparameters, fit the final model with the best ones and write a single submission file.

    The search starts from ``settings`` and is reported in ``trials.csv``. A random 20% of the city trips is held out
    to evaluate the trials and select the final model's best round. The returned rows are read back from
    ``submission.csv``. A rerun resumes from ``trial_log``.
    """
    outputs = JobOutputs(spark, output_dir, "tuned_submission_job")
    scoring_df = load_distinct_scoring_trips(spark, data_dir)
    train_df, validation_df, box_cox = build_boosting_matrices(
        load_tuning_trips(spark, data_dir, outputs)
    )
    search = tune_stepwise(train_df, validation_df, outputs.path("trial_log"), settings)
    outputs.csv("trials", search.log.entries().orderBy("stage", "trial"))
    model = _fit_final_model(
        train_df,
        validation_df,
        box_cox,
        get_final_settings(search.best.settings),
        outputs,
    )
    submission_df = outputs.submission(
        outputs.table("predictions", score_trips(model, scoring_df)), one_file=True
    )
    return submission_df.select(KEY, F.col(FARE).isNotNull().alias("scorable"), FARE)


def csv_to_submission_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = QUICK_BOOSTING,
) -> DataFrame:
    """Build the submission from the raw CSV files in resumable stages.

    The stages are ``training_table``, ``model`` and ``scoring_trips``, which is deduplicated to the last line per
    key. Malformed lines are quarantined. A rerun in the same output directory reuses completed stages, so use a
    new directory for new input.
    """
    outputs = JobOutputs(spark, output_dir, "csv_to_submission_restart")

    def ingest_lines(table_name: str, schema: Schema) -> DataFrame:
        parsed_df = store(
            keep_only_rejected_text(
                parse_lines(read_lines(spark, data_dir, table_name), schema)
            )
        )
        outputs.table(f"{table_name}_quarantine", get_rejected_lines(parsed_df))
        return get_accepted_lines(parsed_df).select("line_id", *schema)

    def build_training_table() -> DataFrame:
        trips = with_features(TIGHT.timed().keep(ingest_lines("trip_lines", TRIPS)))
        return trips.select("line_id", KEY, FARE, *BASE_FEATURES)

    def build_scoring_trips() -> DataFrame:
        return get_latest_records(
            ingest_lines("scoring_lines", SCORING_TRIPS), KEY, "line_id"
        ).drop("line_id")

    model_path = outputs.path("model")
    if not is_finished(spark, model_path):
        matrix = build_training_matrix(
            outputs.table_once("training_table", build_training_table),
            BASE_FEATURES,
            key="line_id",
        )
        save_model(fare_model(fit_boosted(matrix, settings)), outputs)
    scoring_df = outputs.table_once("scoring_trips", build_scoring_trips)
    return _write_submission(
        score_trips(load_model(spark, model_path), scoring_df), outputs
    )
