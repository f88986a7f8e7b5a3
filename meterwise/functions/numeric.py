"""Column expressions for missing values, rounding and polynomials."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions, F.lit(False))


def holds(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false so that it is safe to negate."""
    return F.coalesce(condition, F.lit(False))


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite, propagating null. Uses a range for Parquet predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: Column) -> Column:
    """Check that ``value`` is finite and positive. Spark orders NaN above all numbers, so ``value > 0`` is not enough."""
    return (value > 0) & (value < math.inf)


def is_finite_derived(value: Column) -> Column:
    """Like ``is_finite``, for derived columns. References ``value`` once because filters recompute each reference."""
    return F.abs(value.cast("double")) < math.inf


def clamp(value: Column, limit: float) -> Column:
    """Clamp ``value`` to ``[-limit, limit]``. Nulls are not preserved, so check for them first."""
    return F.least(F.greatest(value, F.lit(-limit)), F.lit(limit))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null."""
    return F.when(is_finite(value), value)


def to_scaled_integer(value: Column, digits: int) -> Column:
    """Round the decimal representation of ``value`` to a count of ``10 ** -digits`` units, with ties away from zero.

    Decimal arithmetic is slow, so it is used only for values close to a rounding tie.
    """
    scaled = value * 10**digits
    nearest = F.rint(scaled)
    decimal_rounded = F.rint(F.round(value, digits) * 10**digits)
    return F.when(F.abs(scaled - nearest) < 0.49, nearest).otherwise(decimal_rounded)


def to_cents(amount: Column) -> Column:
    """Convert an amount to bigint cents, rounding half up. Out-of-range amounts saturate at the bigint limits."""
    return F.when(is_finite(amount), F.floor(to_scaled_integer(amount, 2)))


def round_half_up(value: Column, digits: int = 1) -> Column:
    """Cast ``value`` to a decimal, rounding ties away from zero. Return null if it needs more than 18 digits."""
    return value.try_cast(f"decimal(18,{digits})")


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an array literal of finite doubles. This is much faster than ``lit`` for long lists."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def evaluate_polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    """Evaluate a polynomial at ``x`` using Horner's method. Coefficients are ordered constant term first."""
    *lower_order, leading = coefficients
    return reduce(
        lambda acc, coefficient: acc * x + coefficient,
        reversed(lower_order),
        F.lit(leading),
    )


def linspace_point(low: Column, high: Column, step: Column, num_steps: int) -> Column:
    """Interpolate from ``low`` to ``high`` at ``step`` of ``num_steps`` equal steps. Both endpoints are exact."""
    return F.when(step == num_steps, high).otherwise(
        low + (high - low) / num_steps * step
    )
