"""Estimate labeller accuracies from labeller agreement, without ground-truth labels (Dawid and Skene 1979).

Each text belongs to the good class or one of a few junk classes, and each labeller has a per-class accuracy. Votes
are assumed to be conditionally independent given the class, and abstentions carry no information. With a single junk
class, the many labellers that miss a given type of junk would outvote the few that target it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from meterwise.llm.quality_signals import ABSTAIN, GOOD, JUNK
from meterwise.runtime import register_module_by_value

register_module_by_value(__name__)

# Priors for class shares and accuracies, and their weight as a pseudo-count of texts.
_PRIOR_TEXTS, _PRIOR_GOOD_SHARE = 10, 0.85
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_OWN_JUNK = 0.7
_PRIOR_ON_OTHER_JUNK = 0.2

# Accuracy floor on good texts. Without it, part of an all-junk corpus would be classified as good.
_MIN_GOOD_ACCURACY = 0.95
# Accuracy floor on a labeller's target junk class. Without it, part of a clean corpus would be classified as junk.
_MIN_TARGET_JUNK_ACCURACY = 0.3

_MAX_STEPS, _TOLERANCE = 500, 1e-9


class LabelModel(NamedTuple):
    """Class proportions (``share``) and each labeller's per-class ``accuracy``. Class 0 is the good class."""

    share: np.ndarray
    accuracy: np.ndarray

    def classes(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior class probabilities for each row of votes."""
        p_good = np.vstack((self.accuracy[:1], 1 - self.accuracy[1:]))
        log_joint = (
            np.log(self.share)
            + (votes == GOOD) @ np.log(p_good).T
            + (votes == JUNK) @ np.log(1 - p_good).T
        )
        weights = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        return weights / weights.sum(axis=1, keepdims=True)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        return self.classes(votes)[:, 0]


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    return (successes + _PRIOR_TEXTS * prior) / (trials + _PRIOR_TEXTS)


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, target_classes: Sequence[str]
) -> LabelModel:
    """Fit the model by expectation-maximisation over distinct vote ``patterns``, weighted by their text ``counts``.

    ``target_classes`` names the junk type each labeller targets. Its distinct values, sorted, are the junk classes.
    """
    is_target = np.unique(target_classes)[:, None] == np.array(target_classes)
    ones = np.ones((1, len(target_classes)))
    floor = np.vstack(
        (_MIN_GOOD_ACCURACY * ones, _MIN_TARGET_JUNK_ACCURACY * is_target)
    )
    model = prior = LabelModel(
        np.append(
            _PRIOR_GOOD_SHARE,
            np.full(len(is_target), (1 - _PRIOR_GOOD_SHARE) / len(is_target)),
        ),
        np.vstack(
            (
                _PRIOR_ON_GOOD * ones,
                np.where(is_target, _PRIOR_ON_OWN_JUNK, _PRIOR_ON_OTHER_JUNK),
            )
        ),
    )
    for _ in range(_MAX_STEPS):
        posteriors = model.classes(patterns)
        weights = posteriors.T * counts
        correct_votes = np.vstack(
            (weights[:1] @ (patterns == GOOD), weights[1:] @ (patterns == JUNK))
        )
        accuracy = _smoothed_rate(
            correct_votes, weights @ (patterns != ABSTAIN), prior.accuracy
        )
        model = LabelModel(
            _smoothed_rate(weights.sum(axis=1), counts.sum(), prior.share),
            np.maximum(accuracy, floor),
        )
        if np.abs(model.classes(patterns) - posteriors).max(initial=0) < _TOLERANCE:
            break
    return model
