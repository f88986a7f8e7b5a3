"""Run boosting trials concurrently, with intermediate results and support for cancellation."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection
from functools import partial
from queue import SimpleQueue
from threading import Event, Thread

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from meterwise.ml.binned import SharedBins, should_use_binning
from meterwise.ml.boosting import BoostingSettings, early_rmse, growing_fits
from meterwise.ml.trial_log import Trial, TrialLog
from meterwise.runtime import run_concurrently

logger = logging.getLogger(__name__)

# A fit is a long series of short Spark jobs and only running jobs can be cancelled, so cancellation is retried.
_SECONDS_BETWEEN_CANCELS = 0.01


class TrialRunner:
    """Runs trials in background threads and tracks their results, keyed by settings.

    ``trials`` holds the completed trials, while ``errors`` also includes the best RMSE so far of unfinished ones.
    State is initialised from the log, and each trial is logged as soon as it completes. Only the thread that created
    the runner reads or modifies its state. Exiting the context manager cancels any running trials.
    """

    def __init__(self, train: DataFrame, validation: DataFrame, trial_log: TrialLog):
        self._train = train
        self._validation = validation
        self._log = trial_log
        self._bins = SharedBins(train, validation)
        self._fits = (
            partial(growing_fits, shared=self._bins)
            if should_use_binning(train)
            else growing_fits
        )
        self._news: SimpleQueue[tuple[str, float | Trial | Exception]] = SimpleQueue()
        self._running: dict[BoostingSettings, tuple[Thread, Event]] = {}
        self.trials = {trial.settings: trial for trial in trial_log.trials()}
        self.errors = {
            settings: trial.validation_rmse for settings, trial in self.trials.items()
        }

    def _fit(self, settings: BoostingSettings, tag: str, cancel_event: Event) -> None:
        def run_full_fit() -> None:
            for fit in self._fits(self._train, self._validation, settings):
                self._news.put(
                    (tag, self._log.keep(fit) if fit.is_finished else fit.best_rmse)
                )
                if cancel_event.is_set():
                    return

        def report_early_rmse() -> None:
            if (
                rmse := early_rmse(self._train, self._validation, settings)
            ) is not None:
                self._news.put((tag, rmse))

        try:
            self._log.spark.sparkContext.addJobTag(tag)
            run_concurrently(
                self._log.spark, lambda task: task(), [run_full_fit, report_early_rmse]
            )
        except Exception as exc:
            self._news.put((tag, exc))

    def _start(self, settings: BoostingSettings) -> None:
        logger.info("Trying %s", settings)
        tag = f"trial-{uuid.uuid4().hex}"
        cancel_event = Event()
        fit = inheritable_thread_target(self._log.spark)(self._fit)
        thread = Thread(target=fit, args=(settings, tag, cancel_event), name=tag)
        thread.start()
        self._running[settings] = thread, cancel_event

    def _call_off(self, settings: BoostingSettings) -> None:
        logger.info("Calling off %s", settings)
        thread, cancel_event = self._running.pop(settings)
        cancel_event.set()
        while thread.is_alive():
            self._log.spark.sparkContext.cancelJobsWithTag(thread.name)
            thread.join(_SECONDS_BETWEEN_CANCELS)

    def pursue(self, requested_settings: Collection[BoostingSettings]) -> None:
        """Start the requested trials that are not yet running or complete, and cancel any that were not requested."""
        for settings in self._running.keys() - requested_settings:
            self._call_off(settings)
        for settings in requested_settings:
            if settings not in self.trials and settings not in self._running:
                self._start(settings)

    def await_news(self) -> None:
        """Block until a running trial reports a new RMSE or completes. Re-raise the exception if it failed."""
        settings_by_tag = {
            thread.name: settings for settings, (thread, _) in self._running.items()
        }
        tag = None
        while tag not in settings_by_tag:
            tag, result = self._news.get()
        if isinstance(result, Exception):
            raise result
        if isinstance(result, Trial):
            self._running.pop(result.settings)[0].join()
            self.trials[result.settings] = result
        self.errors[settings_by_tag[tag]] = (
            result.validation_rmse if isinstance(result, Trial) else result
        )

    def __enter__(self) -> TrialRunner:
        return self

    def __exit__(self, *_) -> None:
        with self._bins:
            self.pursue(())
