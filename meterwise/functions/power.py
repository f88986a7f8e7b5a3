"""Power transforms with a known exponent (Box and Cox 1964; Yeo and Johnson 2000)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _box_cox_from_log(log_value: Column, exponent: float | Column) -> Column:
    power = F.lit(exponent)
    return F.when(power == 0, log_value).otherwise(
        F.try_divide(F.expm1(log_value * power), power)
    )


def box_cox(value: Column, exponent: float | Column) -> Column:
    """Compute ``(value ** exponent - 1) / exponent``, or ``log(value)`` at exponent 0. Return null unless ``value > 0``."""
    return _box_cox_from_log(F.log(value), exponent)


def yeo_johnson(value: Column, exponent: float | Column) -> Column:
    """Apply the Yeo-Johnson transform, which extends Box-Cox to zero and negative values and maps 0 to 0."""
    nonnegative_case = _box_cox_from_log(F.log1p(value), exponent)
    negative_case = -_box_cox_from_log(F.log1p(-value), 2 - exponent)
    return F.when(value >= 0, nonnegative_case).otherwise(negative_case)
