"""A feed-forward neural network regressor, which Spark ML does not provide.

Training uses iterative parameter mixing (McDonald, Hall and Mann 2010): in each epoch, every partition runs mini-batch
gradient descent from the current state, and Spark averages the results, weighted by row count. The state consists of
the weights and Adam's two moments, which are averaged the same way and so carry over between epochs. Only this state
leaves the executors.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasSeed,
    HasStepSize,
    HasTol,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from meterwise.ml.epochs import Epoch, EpochStore
from meterwise.ml.network_kernels import (
    MiniBatchOptimizer,
    OptimizerState,
    forward_pass,
    merge_partial_sums,
    as_matrix,
    unpack_layers,
    share,
    iter_shuffled_batches,
)
from meterwise.ml.params import ParamsPersistable, param
from meterwise.ml.training import LABEL, require_non_empty
from meterwise.operators.fingerprints import digest, fingerprint
from meterwise.operators.profile import compute_column_moments
from meterwise.operators.sampling import SEED
from meterwise.runtime import materialize, create_small_table
from meterwise.sources.files import join_path

logger = logging.getLogger(__name__)

# Partition results are summed by tree aggregation. Each task, and the driver, merges at most this many.
_FAN_IN = 32
_PARTIAL_SUM_SCHEMA = "part bigint, values array<double>, updates bigint"


class _NetworkParams(ParamsPersistable, HasFeaturesCol, HasPredictionCol):
    hiddenLayers = param(
        "hiddenLayers", "the number of rectified linear units in each hidden layer"
    )

    def _widths(self, num_inputs: int) -> list[int]:
        return [num_inputs, *self.getOrDefault(self.hiddenLayers), 1]


class NeuralModel(_NetworkParams, Model):
    """A fitted network that takes unscaled features and predicts on the label's original scale."""

    weights = param("weights", "all matrices and biases as one list")
    means = param("means", "the training mean of each feature and, last, of the label")
    scales = param(
        "scales", "the training deviation of each feature and, last, of the label"
    )
    losses = param("losses", "the mean squared training error of each epoch")
    epochFolder = param("epochFolder", "the ``EpochStore`` of the fit, if it kept one")

    def scaling_table(
        self, spark: SparkSession, column_names: Sequence[str]
    ) -> DataFrame:
        """Return the ``mean`` and ``deviation`` of each feature, followed by the label's with a null ``input``."""
        scaling_stats = map(self.getOrDefault, (self.means, self.scales))
        rows = zip(
            [*range(1, len(column_names)), None],
            column_names,
            *scaling_stats,
            strict=True,
        )
        return create_small_table(
            spark, rows, "input int, column_name string, mean double, deviation double"
        )

    def loss_curve(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``epoch`` with its ``training_mse``."""
        return create_small_table(
            spark,
            enumerate(self.getOrDefault(self.losses), 1),
            "epoch int, training_mse double",
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights, means, scales = (
            np.array(self.getOrDefault(name)) for name in ("weights", "means", "scales")
        )
        network = unpack_layers(weights, self._widths(len(means) - 1))

        @F.arrow_udf(DoubleType())
        def predict(features: pa.Array) -> pa.Array:
            outputs = forward_pass(
                network, (as_matrix(features) - means[:-1]) / scales[:-1]
            )[-1]
            return pa.array(outputs[:, 0] * scales[-1] + means[-1], from_pandas=True)

        return dataset.withColumn(
            self.getPredictionCol(), predict(vector_to_array(self.getFeaturesCol()))
        )


class NeuralRegressor(
    _NetworkParams, HasLabelCol, HasMaxIter, HasStepSize, HasTol, HasSeed, Estimator
):
    """Minimizes squared error over all rows, standardizing the features and label with training set statistics.

    ``maxIter`` limits the number of epochs. An epoch counts as an improvement if the loss has fallen by more than the
    fraction ``tol`` since the last improvement. Rows should be in random order, as from ``build_training_matrix``.

    If ``checkpointFolder`` is set, every epoch is checkpointed. A later fit with the same data and parameters, except
    for ``maxIter``, resumes from the latest checkpoint and gives the same result as an uninterrupted fit.
    """

    solver = param("solver", "'sgd' or 'adam'")
    batchRows = param("batchRows", "the rows in one gradient step")
    patience = param(
        "patience",
        "after so many epochs in a row without progress, the loss has stalled",
    )
    halvings = param(
        "halvings", "how many stalls halve the rate before the next one ends the fit"
    )
    checkpointFolder = param(
        "checkpointFolder", "where to keep the state after each epoch"
    )
    defaults = {
        "labelCol": LABEL,
        "hiddenLayers": [40, 20, 10, 5],
        "solver": "adam",
        "stepSize": 0.003,
        "batchRows": 200,
        "maxIter": 1000,
        "tol": 0.01,
        "patience": 3,
        "halvings": 2,
        "checkpointFolder": None,
        "seed": SEED,
    }

    def _fit(self, dataset: DataFrame) -> NeuralModel:
        if self.getOrDefault(self.solver) not in ("sgd", "adam"):
            raise ValueError("The solver must be 'sgd' or 'adam'")
        require_non_empty(dataset)
        scaled_df, total_rows, means, scales = self._standardised(dataset)
        widths = self._widths(len(means) - 1)
        store = self._epoch_store(scaled_df)

        epoch = store and store.latest(self.getMaxIter())
        epoch = epoch or Epoch(
            widths, [], OptimizerState.initial(widths, self.getSeed())
        )
        while epoch.number < self.getMaxIter() and (
            plateaus := self._stalls(epoch)
        ) <= self.getOrDefault(self.halvings):
            epoch = self._run_epoch(
                scaled_df, total_rows, epoch, self.getStepSize() / 2**plateaus
            )
            logger.info(
                "Epoch %d: training MSE %.4f",
                epoch.number,
                epoch.losses[-1] * scales[-1] ** 2,
            )
            if store:
                store.write(epoch)

        fitted_params = {
            "weights": epoch.state.weights.tolist(),
            "losses": [loss * scales[-1] ** 2 for loss in epoch.losses],
        }
        return self._copyValues(
            NeuralModel(
                means=means,
                scales=scales,
                epochFolder=store and store.folder,
                **fitted_params,
            )
        )

    def _epoch_store(self, df: DataFrame) -> EpochStore | None:
        settings = {
            setting.name: value
            for setting, value in self.extractParamMap().items()
            if setting != self.maxIter
        }
        if folder := settings.pop(self.checkpointFolder.name):
            return EpochStore(
                df.sparkSession, join_path(folder, digest(fingerprint(df), settings))
            )
        return None

    def _stalls(self, epoch: Epoch) -> int:
        """Count the loss plateaus so far, each being ``patience`` consecutive epochs without improvement."""
        best_loss, bad_epochs, plateaus = math.inf, 0, 0
        for loss in epoch.losses:
            best_loss, bad_epochs = (
                (loss, 0)
                if loss < best_loss * (1 - self.getTol())
                else (best_loss, bad_epochs + 1)
            )
            if bad_epochs == self.getOrDefault(self.patience):
                bad_epochs, plateaus = 0, plateaus + 1
        return plateaus

    def _standardised(
        self, dataset: DataFrame
    ) -> tuple[DataFrame, int, list[float], list[float]]:
        """Standardize the features and label, returning the materialized arrays, row count, means and scales."""
        values = F.array_append(
            vector_to_array(self.getFeaturesCol()),
            F.col(self.getLabelCol()).cast("double"),
        )
        arrays_df = dataset.select(values.alias("values"))
        names = [f"value_{idx}" for idx in range(len(arrays_df.first()["values"]))]
        wide_df = arrays_df.select(
            *(F.col("values")[idx].alias(name) for idx, name in enumerate(names))
        )
        moments = compute_column_moments(wide_df, names).collect()
        # Round so that the results do not depend on Spark's floating-point summation order.
        means = [float(f"{row['mean']:.9g}") for row in moments]
        scales = [float(f"{row['sigma']:.6g}") or 1.0 for row in moments]
        scaled_cols = (
            (F.col(name) - mean) / scale
            for name, mean, scale in zip(names, means, scales, strict=True)
        )
        scaled_df = wide_df.select(
            F.array(*scaled_cols).cast("array<float>").alias("values")
        )
        return materialize(scaled_df), moments[0]["n"], means, scales

    def _run_epoch(
        self, df: DataFrame, total_rows: int, prev_epoch: Epoch, learning_rate: float
    ) -> Epoch:
        """Train for one epoch over all rows and average the partition results."""
        solver = self.getOrDefault(self.solver)
        batch_size = self.getOrDefault(self.batchRows)
        seed = self.getSeed()
        widths = prev_epoch.widths
        state = prev_epoch.state
        epoch_number = prev_epoch.number

        def train_partition(
            chunks: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            rng = np.random.default_rng([seed, epoch_number, partition_id])
            optimizer = MiniBatchOptimizer(state, widths, solver, learning_rate)
            loss_sum = 0.0
            row_count = 0
            for chunk in chunks:
                values = as_matrix(chunk["values"]).astype(np.float64)
                row_count += len(values)
                loss_sum += sum(
                    optimizer.step(*batch)
                    for batch in iter_shuffled_batches(values, batch_size, rng)
                )
            yield from share(
                partition_id,
                np.append(optimizer.vectors * row_count, loss_sum) / total_rows,
                optimizer.updates,
            ).to_batches()

        partial_sums = df.mapInArrow(train_partition, _PARTIAL_SUM_SCHEMA)
        num_partitions = df.rdd.getNumPartitions()
        group_size = _FAN_IN
        while group_size < num_partitions:
            partial_sums = partial_sums.groupBy(
                F.floor(F.col("part") / group_size)
            ).applyInArrow(lambda group: merge_partial_sums(group), _PARTIAL_SUM_SCHEMA)
            group_size *= _FAN_IN
        (merged,) = merge_partial_sums(partial_sums.toArrow()).to_pylist()
        *averages, loss = merged["values"]
        return Epoch(
            widths,
            [*prev_epoch.losses, loss],
            OptimizerState(*np.reshape(averages, (3, -1)), merged["updates"]),
        )


def build_small_network() -> NeuralRegressor:
    """Build a regressor with one hidden layer of five units, trained with plain stochastic gradient descent."""
    return NeuralRegressor(
        hiddenLayers=[5], solver="sgd", stepSize=0.1, batchRows=64, seed=0
    )


def build_deep_network() -> NeuralRegressor:
    """Build a regressor with hidden layers of 40, 20, 10 and 5 units, trained with Adam."""
    return NeuralRegressor(hiddenLayers=[40, 20, 10, 5], solver="adam")


def build_plateau_network(
    checkpoint_folder: str, max_epochs: int = 1000
) -> NeuralRegressor:
    """Build the deep network with Adam's standard learning rate, no decay, and early stopping with a patience of 10."""
    return NeuralRegressor(
        stepSize=0.001,
        maxIter=max_epochs,
        patience=10,
        halvings=0,
        checkpointFolder=checkpoint_folder,
    )
