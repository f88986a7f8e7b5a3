"""Brute-force reference implementations of statistics that SQL cannot express, written from their definitions."""

from __future__ import annotations

import math
from functools import cache
from statistics import NormalDist

import numpy as np


def power_transform(values: np.ndarray, exponent: float, method: str) -> np.ndarray:
    def box_cox(base, power):
        return np.log(base) if power == 0 else (base**power - 1) / power

    if method == "box-cox":
        return box_cox(values, exponent)
    return np.where(
        values >= 0,
        box_cox(np.abs(values) + 1, exponent),
        -box_cox(np.abs(values) + 1, 2 - exponent),
    )


def find_power_exponent(values, method: str = "box-cox") -> float:
    """Find the maximum-likelihood exponent in [-5, 5] to four decimals, by ternary search in extended precision."""
    values = np.asarray(values, np.longdouble)
    if values.min() == values.max():
        return math.nan
    logs = (
        np.log(values)
        if method == "box-cox"
        else np.sign(values) * np.log1p(np.abs(values))
    )

    def log_likelihood(exponent):
        return (exponent - 1) * logs.mean() - np.log(
            power_transform(values, exponent, method).var()
        ) / 2

    low, high = -5.0, 5.0
    while high - low > 1e-7:
        left = low + (high - low) / 3
        right = high - (high - low) / 3
        low, high = (
            (left, high)
            if log_likelihood(left) < log_likelihood(right)
            else (low, right)
        )
    return round(low, 4)


@cache
def student_critical_value(dof: int, level: float = 0.95) -> float:
    """Compute the two-sided Student's t critical value by Newton's method, integrating the PDF with Simpson's rule."""
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        dof * math.pi
    )
    t = NormalDist().inv_cdf((1 + level) / 2)
    for _ in range(20):
        y = scale * (1 + np.linspace(0, t, 4001) ** 2 / dof) ** (-(dof + 1) / 2)
        area = t / 12000 * (y[0] + 4 * y[1::2].sum() + 2 * y[2:-1:2].sum() + y[-1])
        t += (level / 2 - area) / y[-1]
    return t


def mean_confidence_interval(values, sample_size: int) -> tuple[float, float]:
    margin = (
        student_critical_value(sample_size - 1)
        * np.std(values, ddof=1)
        / math.sqrt(sample_size)
    )
    return np.mean(values) - margin, np.mean(values) + margin


def normal_scores(n: int) -> np.ndarray:
    probabilities = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
    probabilities[-1] = 0.5 ** (1 / n)
    probabilities[0] = 1 - probabilities[-1]
    return np.array([NormalDist().inv_cdf(p) for p in probabilities])


def shapiro_w(values) -> float:
    """Compute Shapiro-Wilk W as the squared correlation of the sorted values with Royston's full weight vector."""
    values, n = np.sort(values), len(values)
    if values[0] == values[-1]:
        return math.nan
    weights = np.array(
        [NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    )
    corrections = [
        [-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0],
        [-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0],
    ][: (n > 3) + (n > 5)]
    if corrections:
        n_tail = len(corrections)
        outer = weights[::-1][:n_tail] / np.linalg.norm(weights) + [
            np.polyval(c, n**-0.5) for c in corrections
        ]
        inner = (
            weights[n_tail:-n_tail]
            / np.linalg.norm(weights[n_tail:-n_tail])
            * math.sqrt(1 - 2 * outer @ outer)
        )
        weights = np.concatenate([-outer, inner, outer[::-1]])
    return np.corrcoef(weights, values)[0, 1] ** 2


def nearest_neighbours(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's k nearest other points, breaking ties by lowest index."""
    k = min(k, len(points) - 1)
    neighbours = np.empty((len(points), k), int)
    distances = np.empty((len(points), k))
    axes = np.ascontiguousarray(points.T)
    for row, point in enumerate(points):
        row_distances = np.sqrt(sum((axes - point[:, None]) ** 2))
        row_distances[row] = np.inf
        candidates = np.flatnonzero(
            row_distances <= np.partition(row_distances, k - 1)[k - 1]
        )
        neighbours[row] = candidates[
            np.argsort(row_distances[candidates], kind="stable")[:k]
        ]
        distances[row] = row_distances[neighbours[row]]
    return neighbours, distances


def local_outlier_factors(points: np.ndarray, k: int = 20) -> np.ndarray:
    neighbours, distances = nearest_neighbours(points, k)
    density = 1 / (
        np.maximum(distances, distances[neighbours, -1]).mean(axis=1) + 1e-10
    )
    return density[neighbours].mean(axis=1) / density


def novelty_factors(
    history: np.ndarray, new_points: np.ndarray, k: int = 20
) -> np.ndarray:
    """Compute each new point's local outlier factor against ``history``. Distances equal to nine decimals are ties."""

    def find_neighbours(
        points: np.ndarray, exclude_self: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        distances = np.sqrt(
            sum(
                (points[:, None, axis] - history[:, axis]) ** 2
                for axis in range(history.shape[1])
            )
        )
        if exclude_self:
            np.fill_diagonal(distances, np.inf)
        neighbours = np.argsort(distances.round(9), axis=1, kind="stable")[
            :, : min(k, len(history) - exclude_self)
        ]
        return neighbours, np.take_along_axis(distances, neighbours, axis=1)

    def reachability_density(
        neighbours: np.ndarray, distances: np.ndarray
    ) -> np.ndarray:
        return 1 / (
            np.maximum(distances, history_knn[1].max(axis=1)[neighbours]).mean(axis=1)
            + 1e-10
        )

    history_knn = find_neighbours(history, True)
    new_knn = find_neighbours(new_points, False)
    return reachability_density(*history_knn)[new_knn[0]].mean(
        axis=1
    ) / reachability_density(*new_knn)
