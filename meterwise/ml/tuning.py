"""Stepwise hyperparameter tuning for boosted trees: one parameter per stage, starting from the best settings so far.

A trial spends most of its rounds past its best iteration, waiting for early stopping. The search therefore runs later
stages speculatively with the current best settings while monitoring each trial's lowest validation error. If another
trial becomes the best, the dependent fits are cancelled and restarted from the new settings. A stage is final only
once all its trials have completed, so the result matches a sequential search.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import groupby, takewhile

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from meterwise.ml.boosting import TUNED_BOOSTING, BoostingSettings
from meterwise.ml.trial_log import TUNED_SETTINGS, Candidate, Trial, TrialLog
from meterwise.ml.trial_runner import TrialRunner
from meterwise.runtime import create_small_table
from meterwise.sources.schemas import to_ddl
from meterwise.sources.sinks import JobOutputs

# Baseline settings for the search. The high learning rate reaches the best iteration early, and the penalty lets a
# trial on all rows converge well before its early-stopping patience is exhausted.
INITIAL_SETTINGS = BoostingSettings(
    rounds=10_000, patience=1000, rate=0.3, feature_fraction=0.6, penalty=0.005
)


@dataclass(frozen=True)
class Stage:
    """One tuning stage: its display name, the ``BoostingSettings`` field to tune and the candidate values."""

    name: str
    field: str
    candidates: Sequence[float]

    def rivals(self, baseline: BoostingSettings) -> list[BoostingSettings]:
        """Return the distinct settings to compare. The baseline is first, so validation error never increases."""
        return list(
            dict.fromkeys(
                [
                    baseline,
                    *(
                        replace(baseline, **{self.field: value})
                        for value in self.candidates
                    ),
                ]
            )
        )


STAGES = (
    Stage("feature_fraction", "feature_fraction", (0.6, 1.0)),
    Stage("leaves", "depth", (3, 8)),
    Stage("row_fraction", "row_fraction", (0.9, 1.0)),
    Stage("penalty", "penalty", (0.003, 0.005)),
    Stage("min_leaf_rows", "min_leaf_rows", (1, 20)),
)

# A deep first tree leaves little residual to fit. With shallow trees, every trial is an ensemble of dozens of trees.
SHALLOW_STAGES = tuple(
    replace(stage, candidates=(2, 3)) if stage.field == "depth" else stage
    for stage in STAGES
)


@dataclass(frozen=True)
class SearchResult:
    """The (candidate, trial) pairs in search order, and the log that stores them."""

    results: Sequence[tuple[Candidate, Trial]]
    log: TrialLog

    @property
    def winner(self) -> tuple[Candidate, Trial]:
        """The pair with the lowest validation RMSE. Ties go to the earliest."""
        return min(self.results, key=lambda result: result[1].validation_rmse)

    @property
    def best(self) -> Trial:
        return self.winner[1]

    def best_model(self) -> GBTRegressionModel:
        """Return the best trial's model, truncated to its best round, without refitting."""
        return self.log.best_model(self.best)

    def stage_table(self, validation_rows: int) -> DataFrame:
        """Return one row per stage with its trial count and the best settings so far."""
        rows = []
        for stage, results in groupby(
            self.results, lambda result: (result[0].stage, result[0].setting)
        ):
            trials = [trial for _, trial in results]
            best = min(trials, key=lambda trial: trial.validation_rmse)
            tuned_values = (getattr(best.settings, name) for name in TUNED_SETTINGS)
            rows.append(
                (
                    *stage,
                    len(trials),
                    *tuned_values,
                    best.best_round,
                    validation_rows,
                    best.validation_rmse,
                )
            )
        columns = f"{to_ddl(TUNED_SETTINGS)}, rounds int, validation_rows bigint, validation_rmse double"
        return create_small_table(
            self.log.spark, rows, f"stage int, setting string, trials int, {columns}"
        )


def _iter_candidates(
    initial_settings: BoostingSettings,
    stages: Sequence[Stage],
    errors: Mapping[BoostingSettings, float],
) -> Iterator[Candidate]:
    """Yield candidates in search order. A stage updates the best settings only once all its errors are known."""
    best_settings = initial_settings
    for stage_num, stage in enumerate(stages, start=1):
        grid = stage.rivals(best_settings)
        yield from (
            Candidate(stage_num, stage.name, trial, settings)
            for trial, settings in enumerate(grid, start=1)
        )
        if all(settings in errors for settings in grid):
            best_settings = min(grid, key=errors.__getitem__)


def tune_stepwise(
    train: DataFrame,
    validation: DataFrame,
    log_dir: str,
    initial_settings: BoostingSettings = INITIAL_SETTINGS,
    stages: Sequence[Stage] = STAGES,
    until: tuple[int, int] | None = None,
) -> SearchResult:
    """Run the stages in order, optionally stopping after the 1-based (stage, trial) pair ``until``.

    Each trial is logged to ``log_dir`` on completion. Trials already logged for the same data are not refitted.
    """
    if not stages or until and until < (1, 1):
        raise ValueError("A search needs at least one trial")
    log = TrialLog(
        log_dir, train, validation, [asdict(initial_settings), *map(asdict, stages)]
    )
    with TrialRunner(train, validation, log) as runner:
        while True:
            plan = _iter_candidates(initial_settings, stages, runner.errors)
            candidates = [
                candidate
                for candidate in plan
                if not until or (candidate.stage, candidate.trial) <= until
            ]
            runner.pursue([candidate.settings for candidate in candidates])
            completed = takewhile(
                lambda candidate: candidate.settings in runner.trials, candidates
            )
            results = [
                (candidate, runner.trials[candidate.settings])
                for candidate in completed
            ]
            log.enter(results)
            if len(results) == len(candidates):
                return SearchResult(results, log)
            runner.await_news()


def get_final_settings(best: BoostingSettings) -> BoostingSettings:
    """Apply the final model's round limit and early-stopping patience to the best settings."""
    return replace(
        best,
        rounds=min(best.rounds, TUNED_BOOSTING.rounds),
        patience=TUNED_BOOSTING.patience,
    )


def save_settings(settings: BoostingSettings, outputs: JobOutputs) -> None:
    """Write the settings to the job's ``best_settings`` output as a single JSON line."""
    settings_df = create_small_table(
        outputs.spark, [(json.dumps(asdict(settings)),)], "value string"
    )
    settings_df.write.mode("overwrite").text(outputs.path("best_settings"))


def load_settings(spark: SparkSession, path: str) -> BoostingSettings:
    """Load settings written by ``save_settings``."""
    return BoostingSettings(**json.loads(spark.read.text(path).first()[0]))
