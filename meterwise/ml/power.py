"""Box-Cox and Yeo-Johnson transforms, fitted by maximum likelihood in a single pass over the data."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.functions.numeric import is_finite_derived
from meterwise.functions.power import box_cox, yeo_johnson
from meterwise.ml.params import StatePersistable, ParamsPersistable, param
from meterwise.ml.power_likelihood import (
    BINS_PER_UNIT,
    BOX_COX,
    HIGHEST_POWER,
    YEO_JOHNSON,
    find_best_exponent,
)
from meterwise.operators.joins import join_group_values
from meterwise.runtime import store

_TRANSFORMS = {BOX_COX: box_cox, YEO_JOHNSON: yeo_johnson}


def _log_transform(value: Column, method: str) -> Column:
    if method == BOX_COX:
        return F.when(value > 0, F.log(value)).otherwise(
            F.raise_error("Box-Cox needs positive values")
        )
    if method == YEO_JOHNSON:
        return F.signum(value) * F.log1p(F.abs(value))
    raise ValueError(
        f"Unknown power transform {method!r}; expected one of {list(_TRANSFORMS)}"
    )


def _summarise(
    df: DataFrame, value_col: str, method: str, by: Sequence[str]
) -> DataFrame:
    """Aggregate per-bin statistics for ``find_best_exponent``.

    Each group typically yields a few hundred rows, and fewer than 50,000 over the full range of doubles.
    """
    log_value = F.col("_logarithm")
    offset = F.col("_offset")
    powers = [F.lit(1.0), offset]
    while len(powers) <= HIGHEST_POWER:
        powers.append(powers[-1] * offset)
    return (
        df.select(*by, F.col(value_col).cast("double").alias("_value"))
        .filter(is_finite_derived(F.col("_value")))
        .withColumn("_logarithm", _log_transform(F.col("_value"), method))
        .withColumn(
            "centre", (F.floor(log_value * BINS_PER_UNIT) + 0.5) / BINS_PER_UNIT
        )
        .withColumn("_offset", log_value - F.col("centre"))
        .groupBy(*by, "centre")
        .agg(
            F.array(*map(F.sum, powers)).alias("sums"),
            F.count("*").alias("n"),
            F.min("_value").alias("least"),
            F.max("_value").alias("greatest"),
        )
    )


def fit_group_exponents(
    df: DataFrame, value_col: str, by: Sequence[str], method: str = BOX_COX
) -> DataFrame:
    """Return one row per group with its count ``n`` and fitted ``exponent`` (null if all values are equal)."""
    by = list(by)

    def fit_group(summary: pa.Table) -> pa.Table:
        count = pa.array([summary["n"].to_numpy().sum()], pa.int64())
        exponent = pa.array([find_best_exponent(summary, method)], pa.float64())
        return (
            summary.select(by)
            .slice(0, 1)
            .append_column("n", count)
            .append_column("exponent", exponent)
        )

    schema = f"{df.select(*by).schema.toNullable().toDDL()}, n bigint, exponent double"
    return (
        _summarise(df, value_col, method, by)
        .groupBy(*by)
        .applyInArrow(fit_group, schema)
    )


class _PowerParams(ParamsPersistable, HasInputCol, HasOutputCol):
    method = param("method", "'box-cox' or 'yeo-johnson'")
    defaults = {"method": BOX_COX}


class PowerModel(_PowerParams, Model):
    """Applies a fitted power transform. The result is not standardised."""

    exponent = param(
        "exponent", "the fitted exponent; without one, every result is null"
    )

    def getExponent(self) -> float | None:
        return self.getOrDefault(self.exponent)

    def exponent_column(self) -> Column:
        """Return the exponent as a literal column for reporting."""
        return F.lit(self.getExponent()).cast("double")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        exponent = self.getExponent()
        transform = _TRANSFORMS[self.getOrDefault(self.method)]
        result = (
            F.lit(None)
            if exponent is None
            else transform(F.col(self.getInputCol()), exponent)
        )
        return dataset.withColumn(self.getOutputCol(), result.cast("double"))


class PowerTransformer(_PowerParams, Estimator):
    """Estimates the exponent in [-5, 5], to four decimals, that brings a column closest to a normal distribution.

    Missing values are ignored. Box-Cox raises an error on non-positive values.
    """

    fallback = param(
        "fallback", "the exponent to use if there are fewer than two different values"
    )
    defaults = {**_PowerParams.defaults, "fallback": None}

    def _fit(self, dataset: DataFrame) -> PowerModel:
        method = self.getOrDefault(self.method)
        exponent = find_best_exponent(
            _summarise(dataset, self.getInputCol(), method, by=()).toArrow(), method
        )
        return PowerModel(
            inputCol=self.getInputCol(),
            outputCol=self.getOutputCol(),
            method=method,
            exponent=self.getOrDefault(self.fallback) if exponent is None else exponent,
        )


def fit_feature_transform(
    df: DataFrame, feature_col: str, method: str = BOX_COX
) -> PowerModel:
    """Fit a power transform that overwrites the feature column. Constant features fall back to exponent 1."""
    return PowerTransformer(
        inputCol=feature_col, outputCol=feature_col, method=method, fallback=1.0
    ).fit(df)


class _GroupPowerParams(_PowerParams):
    groupCols = param(
        "groupCols",
        "the columns whose values make a group; null is a value like any other",
    )
    exponentCol = param("exponentCol", "the column that is to tell each row's exponent")
    defaults = {
        **_PowerParams.defaults,
        "exponentCol": "exponent",
        "outputCol": "transformed",
    }


class GroupPowerModel(_GroupPowerParams, StatePersistable, Model):
    """Adds the group's exponent and the transformed value to each row. Both are null for groups with no exponent.

    There can be as many groups as rows, so the exponents are kept in a DataFrame and broadcast only if its measured
    size is small enough.
    """

    table_names = ("exponents",)

    @property
    def exponents(self) -> DataFrame:
        """One row per fitted group, with its ``exponent`` and sample size ``n``."""
        return self.tables["exponents"]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        by = self.getOrDefault(self.groupCols)
        exponent_col = self.getOrDefault(self.exponentCol)
        exponents_df = self.exponents.select(*by, F.col("exponent").alias(exponent_col))
        joined_df = join_group_values(
            dataset.drop(exponent_col), exponents_df, by, "left"
        )
        transform = _TRANSFORMS[self.getOrDefault(self.method)]
        return joined_df.withColumn(
            self.getOutputCol(),
            transform(F.col(self.getInputCol()), F.col(exponent_col)),
        )


class GroupPowerTransformer(_GroupPowerParams, Estimator):
    """Fits a power transform per group in one pass, skipping constant groups and those under ``minRows`` values."""

    minRows = param("minRows", "the fewest values to which an exponent is fitted")
    defaults = {**_GroupPowerParams.defaults, "minRows": 2}

    def _fit(self, dataset: DataFrame) -> GroupPowerModel:
        by, method, min_rows = map(
            self.getOrDefault, (self.groupCols, self.method, self.minRows)
        )
        exponents_df = fit_group_exponents(dataset, self.getInputCol(), by, method)
        fitted_df = store(
            exponents_df.filter(
                (F.col("n") >= min_rows) & F.col("exponent").isNotNull()
            )
        )
        return self._copyValues(GroupPowerModel({"exponents": fitted_df}))
