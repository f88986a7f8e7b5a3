"""Data profiling: summary statistics, missing values, modes and filter audits."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.functions.numeric import finite_or_null
from meterwise.operators.cleaning import is_missing
from meterwise.operators.moments import finalize_moments, moment_sums
from meterwise.operators.quantiles import (
    QUARTILES,
    band_sample,
    group_summary,
    sketched_percentiles,
)

# Maps each summary row label to its statistic, in output order.
SUMMARY_ROWS = {
    "count": "n",
    "mean": "mean",
    "std": "std",
    "min": "minimum",
    "25%": "q1",
    "50%": "median",
    "75%": "q3",
    "max": "maximum",
}


def aggregate_rows(
    df: DataFrame, label_col: str, row_aggs: Mapping[str, Iterable[Column]]
) -> DataFrame:
    """Compute one row per named list of aggregates in a single pass. Rows are returned even if ``df`` is empty."""
    structs = (
        F.struct(F.lit(name).alias(label_col), *aggregates)
        for name, aggregates in row_aggs.items()
    )
    return df.agg(F.array(*structs).alias("_rows")).select(F.inline("_rows"))


def _cast_to_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(
        *(finite_or_null(F.col(name).cast("double")).alias(name) for name in columns)
    )


def compute_column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``column_name`` with the count, moments, min and max of its finite values."""
    row_aggs = {name: moment_sums(F.col(name)) for name in columns}
    return finalize_moments(
        aggregate_rows(_cast_to_double(df, columns), "column_name", row_aggs)
    )


def compute_exact_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``statistic``: count, mean, sample standard deviation, min, exact quartiles and max."""
    numeric_dfs = _cast_to_double(df, columns), _cast_to_double(
        band_sample(df), columns
    )
    long_df, sample_df = (
        wide_df.unpivot([], list(columns), "column_name", "_value")
        for wide_df in numeric_dfs
    )

    def pivot_stat(statistic: str, name: str) -> Column:
        value = F.max(
            F.when(F.col("column_name") == name, F.col(statistic).cast("double"))
        )
        return (F.coalesce(value, F.lit(0.0)) if statistic == "n" else value).alias(
            name
        )

    row_aggs = {
        label: [pivot_stat(statistic, name) for name in columns]
        for label, statistic in SUMMARY_ROWS.items()
    }
    return aggregate_rows(
        group_summary(long_df, "_value", ["column_name"], sample_df),
        "statistic",
        row_aggs,
    )


def compute_approx_summary(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0002
) -> DataFrame:
    """Compute the exact count, min and max and approximate quartiles per ``column_name`` in a single pass."""

    def build_aggs(name: str) -> list[Column]:
        percentiles = sketched_percentiles(
            F.col(name), list(QUARTILES.values()), rank_error
        )
        quartiles = (
            percentiles[i].alias(quartile) for i, quartile in enumerate(QUARTILES)
        )
        return [
            F.count(name).alias("non_null"),
            F.min(name).alias("minimum"),
            *quartiles,
            F.max(name).alias("maximum"),
        ]

    return aggregate_rows(
        _cast_to_double(df, columns),
        "column_name",
        {name: build_aggs(name) for name in columns},
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count missing values per column. ``position`` is the 1-based rank by descending count, then by name."""
    entries = (
        F.struct(
            (-F.count_if(is_missing(df, name))).alias("deficit"),
            F.lit(name).alias("column_name"),
        )
        for name in df.columns
    )
    ranked_df = df.agg(F.sort_array(F.array(*entries)).alias("entries")).select(
        F.posexplode("entries")
    )
    return ranked_df.select(
        "col.column_name",
        (-F.col("col.deficit")).alias("missing"),
        (F.col("pos") + 1).alias("position"),
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's name, 0-based position, data type and non-missing count, plus the total row count."""
    row_aggs = {
        name: [
            F.lit(position).alias("position"),
            F.lit(dtype).alias("data_type"),
            F.count_if(~is_missing(df, name)).alias("non_null"),
            F.count("*").alias("total_rows"),
        ]
        for position, (name, dtype) in enumerate(df.dtypes)
    }
    return aggregate_rows(df, "column_name", row_aggs)


def compute_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``mode`` of each numeric column and its count ``n``. Ties go to the smallest value."""
    long_df = _cast_to_double(df, columns).unpivot(
        [], list(columns), "column_name", "mode"
    )
    counts = (
        long_df.groupBy("column_name", "mode")
        .agg(F.count("mode").alias("n"))
        .filter(F.col("n") > 0)
    )
    mode = F.min_by("mode", F.struct(-F.col("n"), "mode"))
    return counts.groupBy("column_name").agg(mode.alias("mode"), F.max("n").alias("n"))


def audit_filters(
    df: DataFrame, filters: Mapping[str, Column], chained: bool = False
) -> DataFrame:
    """Count rows before and after each named ``filter``, applied independently or, if ``chained``, cumulatively."""
    row_aggs, prior_filters = {}, F.lit(True)
    for name, condition in filters.items():
        before = F.count_if(prior_filters)
        after = F.count_if(prior_filters & condition)
        row_aggs[name] = [
            before.alias("rows_before"),
            after.alias("rows_after"),
            (before - after).alias("rows_removed"),
        ]
        if chained:
            prior_filters &= condition
    return aggregate_rows(df, "filter", row_aggs)
