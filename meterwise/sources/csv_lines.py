"""Parse trips from CSV text, assigning a status to every line.

Spark's CSV reader tolerates unclosed quotes, parses ``Inf`` and ``1d`` as numbers and silently drops blank lines.
To report exactly which lines were dropped and why, the files are read as text and validated with column
expressions. There is no shuffle, so skewed file sizes need no special handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.numeric import finite_or_null
from meterwise.sources.files import join_path, exists
from meterwise.sources.schemas import CSV_KEY, KEY, LINES, Schema
from meterwise.sources.tables import read_table, table_path

ACCEPTED = "accepted"
SKIPPED = "skipped"
WRONG_FIELD_COUNT = "wrong_width"
BAD_VALUE = "bad_value"

# Possessive quantifiers keep matching time linear on long malformed lines.
_BLANK_OR_HEADER = rf'\A(?:\z|(?:{CSV_KEY}|"{CSV_KEY}")(?:,|\z))'
_FIELD_AND_COMMA = r'\G("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'
_NUMBER_PATTERNS = {
    "double": r"\A[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?\z",
    "bigint": r"\A[+-]?\d++\z",
}
_NULL_TOKENS = {"double": ("", "NaN"), "bigint": ("",)}


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file, directory or glob as ``line_id``, ``file_name`` and ``line_text``.

    ``line_id`` is a struct that sorts by file, then by position in the file. Consecutive line numbers would
    require a shuffle, because large files are read in multiple splits.
    """
    return spark.read.text(path, lineSep="\n").select(
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("piece"),
            F.monotonically_increasing_id().alias("line"),
        ).alias("line_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line_text"),
    )


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw lines from ``<name>.parquet`` in ``data_dir`` if it exists, otherwise from the files in ``<name>``."""
    if exists(spark, table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    return read_text_lines(spark, join_path(data_dir, name))


def _split_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes. The array is truncated at an unclosed quote."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def _extract_field_text(field: Column, data_type: str) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    text = F.when(field.startswith('"'), unquoted).otherwise(field)
    return F.trim(text) if data_type in _NUMBER_PATTERNS else text


def _parse_field_value(text: Column, data_type: str) -> Column:
    if data_type not in _NUMBER_PATTERNS:
        return F.when(text != "", text)
    number = F.when(text.rlike(_NUMBER_PATTERNS[data_type]), text.try_cast(data_type))
    return finite_or_null(number) if data_type == "double" else number


def _classify_line(schema: Schema) -> Column:
    def build_status(status: str, reason: str | None) -> Column:
        return F.struct(
            F.lit(status).alias("status"), F.lit(reason).cast("string").alias("reason")
        )

    line, fields = F.col("_line"), F.col("_fields")
    status_expr = (
        F.when(line.rlike(_BLANK_OR_HEADER), build_status(SKIPPED, None))
        .when(
            line.contains('"') & (F.array_join(fields, ",") != line),
            build_status(WRONG_FIELD_COUNT, "unclosed quote"),
        )
        .when(
            F.size(fields) != len(schema),
            build_status(WRONG_FIELD_COUNT, f"not {len(schema)} fields"),
        )
        .when(F.col(KEY).isNull(), build_status(BAD_VALUE, "empty key"))
    )
    for name, data_type in schema.items():
        if data_type in _NUMBER_PATTERNS:
            is_unparseable = F.col(name).isNull() & ~F.col(f"_{name}").isin(
                *_NULL_TOKENS[data_type]
            )
            status_expr = status_expr.when(
                is_unparseable, build_status(BAD_VALUE, f"unreadable {name}")
            )
    return status_expr.otherwise(build_status(ACCEPTED, None))


def parse_lines(lines: DataFrame, schema: Schema) -> DataFrame:
    """Add the typed fields of ``schema``, a ``status`` and, for rejected lines, a ``reason``.

    Blank lines and headers are ``skipped`` wherever they appear. Lines with an unclosed quote or the wrong
    number of fields are ``wrong_width``; those with an empty key or an unparseable number are ``bad_value``.
    The rest are ``accepted``, with empty fields and ``NaN`` parsed as null.
    """
    field_texts = {
        f"_{name}": _extract_field_text(F.get("_fields", index), schema[name])
        for index, name in enumerate(schema)
    }
    field_values = {
        name: _parse_field_value(F.col(f"_{name}"), data_type)
        for name, data_type in schema.items()
    }
    return (
        lines.withColumn("_line", F.regexp_replace("line_text", r"\r\z", ""))
        .withColumn("_fields", _split_fields(F.col("_line")))
        .withColumns(field_texts)
        .withColumns(field_values)
        # The generator blocks predicate pushdown, which would reparse the line for each downstream filter condition.
        .select(
            *lines.columns,
            F.inline(
                F.array(F.struct(*schema, _classify_line(schema).alias("_verdict")))
            ),
        )
        .select(*lines.columns, *schema, "_verdict.*")
    )


def keep_only_rejected_text(parsed_df: DataFrame) -> DataFrame:
    """Set ``line_text`` to null for all but rejected lines, to reduce storage size."""
    return parsed_df.withColumn(
        "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
    )


def get_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted lines with their typed fields."""
    return parsed_df.filter(F.col("status") == ACCEPTED).drop("status", "reason")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their source location, raw text and rejection reason."""
    return parsed_df.filter(F.col("status").isin(WRONG_FIELD_COUNT, BAD_VALUE)).select(
        *LINES, "status", "reason"
    )


def read_csv_trips(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the well-formed trips from CSV files with headers. Use ``parse_lines`` to inspect the other lines too."""
    return get_accepted_lines(parse_lines(read_text_lines(spark, path), schema)).select(
        *schema
    )
