"""Persistent trial log that lets an interrupted hyperparameter search resume without refitting.

Records are keyed by a fingerprint of the training and validation data, so they are never reused for other data. Each
record is a small file written atomically, after the trees it references have been saved. The log is append-only.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame

from meterwise.ml.boosting import BoostedFit, BoostingSettings
from meterwise.ml.trees import load_first_trees, save_trees, read_tree_nodes
from meterwise.operators.fingerprints import digest, fingerprint
from meterwise.runtime import run_concurrently
from meterwise.sources.files import join_path, list_names, read_text, write_text
from meterwise.sources.schemas import to_ddl

# Hyperparameters shown in reports, with their Spark SQL types.
TUNED_SETTINGS = {
    "feature_fraction": "double",
    "leaves": "int",
    "row_fraction": "double",
    "penalty": "double",
    "min_leaf_rows": "int",
}
_OUTCOME_SCHEMA = {
    "best_round": "int",
    "rounds_run": "int",
    "rounds_fitted": "int",
    "rounds_derived": "int",
    "split_trees": "int",
    "validation_rmse": "double",
}
_ENTRY_SCHEMA = {
    "stage": "int",
    "setting": "string",
    "trial": "int",
    "run": "int",
    **TUNED_SETTINGS,
    **_OUTCOME_SCHEMA,
}


@dataclass(frozen=True)
class Trial:
    """A completed fit, with the validation RMSE at its best round and the directory name of its saved ``trees``.

    Of the ``rounds_run`` before stopping, ``split_trees`` produced a tree with at least one split, and the last
    ``rounds_derived`` were not fitted because the trees had converged.
    """

    settings: BoostingSettings
    best_round: int
    validation_rmse: float
    rounds_run: int
    rounds_derived: int
    split_trees: int
    trees: str

    @property
    def rounds_fitted(self) -> int:
        return self.rounds_run - self.rounds_derived


@dataclass(frozen=True)
class Candidate:
    """The ``settings`` to evaluate in one ``trial`` of the ``stage`` tuning ``setting``. Both indices are 1-based."""

    stage: int
    setting: str
    trial: int
    settings: BoostingSettings

    @property
    def file_name(self) -> str:
        return f"{self.stage}-{self.trial}.json"


class TrialLog:
    """One run's view of the log in ``log_dir``, for the search identified by ``search_key`` (any plain value).

    Trials are keyed by their settings, so all searches on the same data share them. Entries record a trial's position
    in this search and the ``run`` (1-based) that reached it.
    """

    def __init__(
        self, log_dir: str, train: DataFrame, validation: DataFrame, search_key: object
    ):
        self.spark = train.sparkSession
        dataset_dir = join_path(
            log_dir,
            digest(*run_concurrently(self.spark, fingerprint, [train, validation])),
        )
        self._trees = join_path(dataset_dir, "trees")
        self._trials = join_path(dataset_dir, "trials")
        self._entries = join_path(dataset_dir, "searches", digest(search_key))
        entries = self._records(self._entries)
        self._entered = set(entries)
        self.run = 1 + max((entry["run"] for entry in entries.values()), default=0)

    def _records(self, directory: str) -> dict[str, dict]:
        file_names = (
            name for name in list_names(self.spark, directory) if name.endswith(".json")
        )
        return {
            name: json.loads(read_text(self.spark, join_path(directory, name)))
            for name in file_names
        }

    def trials(self) -> list[Trial]:
        records = self._records(self._trials).values()
        return [
            Trial(**record | {"settings": BoostingSettings(**record["settings"])})
            for record in records
        ]

    def keep(self, fit: BoostedFit) -> Trial:
        """Save a completed fit and its trees. This method is thread-safe."""
        name = uuid.uuid4().hex
        nodes_df = read_tree_nodes(
            self.spark, save_trees(self.spark, fit.grown, join_path(self._trees, name))
        )
        split_trees = nodes_df.filter(
            (nodes_df.id == 0)
            & nodes_df.left.isNotNull()
            & (nodes_df.tree < fit.rounds_run)
        ).count()
        trial = Trial(
            fit.settings,
            fit.best_round,
            fit.best_rmse,
            fit.rounds_run,
            fit.rounds_derived,
            split_trees,
            name,
        )
        write_text(
            self.spark,
            self._trials,
            f"{digest(asdict(fit.settings))}.json",
            json.dumps(asdict(trial)),
        )
        return trial

    def enter(self, results: Iterable[tuple[Candidate, Trial]]) -> None:
        """Write an entry for each candidate that has not been logged yet."""
        for candidate, trial in results:
            if candidate.file_name not in self._entered:
                entry = {
                    "stage": candidate.stage,
                    "setting": candidate.setting,
                    "trial": candidate.trial,
                    "run": self.run,
                }
                entry |= {
                    name: getattr(trial.settings, name) for name in TUNED_SETTINGS
                }
                entry |= {name: getattr(trial, name) for name in _OUTCOME_SCHEMA}
                write_text(
                    self.spark, self._entries, candidate.file_name, json.dumps(entry)
                )
                self._entered.add(candidate.file_name)

    def entries(self) -> DataFrame:
        """Return one row per logged ``stage`` and ``trial``, with its ``run``, settings and outcome."""
        return self.spark.read.schema(to_ddl(_ENTRY_SCHEMA)).json(self._entries)

    def best_model(self, trial: Trial) -> GBTRegressionModel:
        """Load the trial's model, truncated to its best round."""
        return load_first_trees(
            self.spark, join_path(self._trees, trial.trees), trial.best_round
        )
