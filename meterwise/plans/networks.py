"""Jobs that train neural networks to predict fares.

Every job writes ``loss_curve.csv``. Jobs with a holdout set also write ``predictions`` and ``metrics.csv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterwise.ml.epochs import EpochStore, state_table
from meterwise.ml.network import (
    NeuralRegressor,
    build_deep_network,
    build_small_network,
    build_plateau_network,
)
from meterwise.ml.scoring import fare_model, save_model
from meterwise.ml.training import build_training_matrix
from meterwise.operators.cleaning import TIGHT, WIDE
from meterwise.operators.features import BASE_FEATURES
from meterwise.operators.sampling import with_holdout, with_three_way_split
from meterwise.plans.steps import in_split, load_model_trips, report_predictions
from meterwise.sources.schemas import FARE
from meterwise.sources.sinks import JobOutputs


def _train_and_report(
    trips: DataFrame, network: NeuralRegressor, outputs: JobOutputs
) -> DataFrame:
    matrix = build_training_matrix(trips, BASE_FEATURES, carry=["split"])
    model = network.fit(matrix.filter(in_split("train")))
    outputs.csv("loss_curve", model.loss_curve(trips.sparkSession))
    return report_predictions(model.transform(matrix), outputs)


def neural_fare_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a network with five hidden units on 60% of the cleaned trips and report validation and test loss."""
    outputs = JobOutputs(spark, output_dir, "neural_fare_job")
    trips = with_three_way_split(load_model_trips(spark, data_dir, WIDE, outputs))
    return _train_and_report(trips, build_small_network(), outputs)


def deep_neural_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a network with four hidden layers on 80% of the city trips and evaluate it on the rest."""
    trips = with_holdout(load_model_trips(spark, data_dir, TIGHT))
    return _train_and_report(
        trips, build_deep_network(), JobOutputs(spark, output_dir, "deep_neural_fit")
    )


def neural_checkpoint_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pause_after: int = 1,
    resume: bool = True,
) -> DataFrame:
    """Train the deep network on all city trips with checkpointing, and write its weights and Adam state to a table.

    The first fit stops after epoch ``pause_after``. A second fit resumes using only the checkpoints in ``epochs``. If
    ``resume`` is false, resuming is left to a later call, as with any other interruption. Checkpoints are reused only
    if the trips are unchanged. Returns ``network_state`` for the epochs just before and after the pause and for the
    final epoch. The weights apply to values standardised with the ``scaling`` table, while the saved ``model`` scores
    raw trips.
    """
    outputs = JobOutputs(spark, output_dir, "neural_checkpoint_job")
    matrix = build_training_matrix(
        load_model_trips(spark, data_dir, TIGHT), BASE_FEATURES
    )
    if matrix.isEmpty():
        return outputs.table("network_state", state_table(spark, []))
    model = build_plateau_network(outputs.path("epochs"), pause_after).fit(matrix)
    if resume:
        model = build_plateau_network(outputs.path("epochs")).fit(matrix)
    last_epoch = outputs.csv("loss_curve", model.loss_curve(spark)).count()
    outputs.table("scaling", model.scaling_table(spark, [*BASE_FEATURES, FARE]))
    save_model(fare_model(model), outputs)
    reported_epochs = sorted(
        epoch
        for epoch in {pause_after, pause_after + 1, last_epoch}
        if 1 <= epoch <= last_epoch
    )
    epoch_store = EpochStore(spark, model.getOrDefault(model.epochFolder))
    return outputs.table(
        "network_state", state_table(spark, map(epoch_store.read, reported_epochs))
    )
