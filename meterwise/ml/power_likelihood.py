"""Maximum likelihood estimation of a power transform's exponent from a bounded-size summary of the data.

Both transforms can be written as ``expm1(p * u) / p``, where ``u`` is the log-transformed value. The summary has one
row per narrow bin of ``u``, holding the power sums of the offsets from the bin centre. The Taylor series of the
exponential then gives the variance of the transformed values for any exponent, accurate to rounding error, without
rescanning the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from meterwise.runtime import register_module_by_value

register_module_by_value(__name__)

BOX_COX = "box-cox"
YEO_JOHNSON = "yeo-johnson"

# Absolute bound and decimal precision of the exponent search.
EXPONENT_BOUND = 5
EXPONENT_DECIMALS = 4

# These keep the first truncated term of the series below 1e-15 of its sum for every allowed exponent.
BINS_PER_UNIT = 32
HIGHEST_POWER = 12


def _box_cox_from_log(exponent: np.ndarray, log_value: np.ndarray) -> np.ndarray:
    return np.where(exponent == 0, log_value, np.expm1(exponent * log_value) / exponent)


def _log_likelihood(
    exponents: np.ndarray, centres: np.ndarray, power_sums: np.ndarray, method: str
) -> np.ndarray:
    """Compute the profile log-likelihood per observation for each exponent, up to a constant."""
    counts = power_sums[:, 0]
    mean_log = (counts @ centres + power_sums[:, 1].sum()) / counts.sum()
    exponent_shifts = np.where((centres < 0) & (method == YEO_JOHNSON), 2, 0)
    if np.ptp(exponent_shifts) == 0:
        # When all values use the same formula, centring the log values affects only the rounding error.
        centres, mean_log = centres - mean_log, 0.0
    bin_exponents = exponents[:, None] - exponent_shifts

    powers = np.arange(1, power_sums.shape[1])
    coeffs = power_sums[:, 1:] / np.cumprod(powers)
    bin_sum = np.polynomial.polynomial.polyval(bin_exponents, coeffs.T, tensor=False)
    bin_sum_sq = np.polynomial.polynomial.polyval(
        bin_exponents, (coeffs * (2.0**powers - 2)).T[1:], tensor=False
    )

    scale = np.exp(bin_exponents * centres)
    means = _box_cox_from_log(bin_exponents, centres) + scale * bin_sum / counts
    ss_within = scale**2 * np.maximum(bin_sum_sq - bin_sum**2 / counts, 0)
    ss_between = (
        counts * (means - np.average(means, axis=1, weights=counts, keepdims=True)) ** 2
    )
    return exponents * mean_log - np.log((ss_within + ss_between).sum(axis=1)) / 2


def find_best_exponent(summary: pa.Table, method: str) -> float | None:
    """Return the maximum likelihood exponent, or None if the summary covers fewer than two distinct values.

    Uses a coarse-to-fine grid search. The log-likelihood is concave, so each grid only needs to cover the
    neighbourhood of the previous optimum.
    """
    summary = summary.sort_by("centre")
    if not len(summary) or summary["least"][0] == summary["greatest"][-1]:
        return None
    centres = summary["centre"].to_numpy()
    power_sums = np.array(summary["sums"].to_pylist())
    best_exponent = 0.0
    with np.errstate(all="ignore"):
        for decimals in range(EXPONENT_DECIMALS + 1):
            grid = np.round(best_exponent + np.arange(-10, 11) / 10**decimals, decimals)
            grid = grid[np.abs(grid) <= EXPONENT_BOUND]
            log_likelihood = _log_likelihood(grid, centres, power_sums, method)
            best_exponent = grid[
                np.where(np.isfinite(log_likelihood), log_likelihood, -np.inf).argmax()
            ]
    return float(best_exponent) + 0.0
