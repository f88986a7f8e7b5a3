"""Jobs that ingest raw CSV lines into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.numeric import holds
from meterwise.operators.cleaning import WIDE
from meterwise.runtime import store
from meterwise.sources.csv_lines import (
    ACCEPTED,
    BAD_VALUE,
    SKIPPED,
    WRONG_FIELD_COUNT,
    get_accepted_lines,
    parse_lines,
    read_lines,
    get_rejected_lines,
    keep_only_rejected_text,
)
from meterwise.sources.schemas import TABLES, TRIPS
from meterwise.sources.sinks import JobOutputs


def _ingest(lines: DataFrame, table: str, outputs: JobOutputs) -> DataFrame:
    parsed = store(keep_only_rejected_text(parse_lines(lines, TABLES[table])))
    outputs.table(f"{table}_quarantine", get_rejected_lines(parsed))
    return outputs.table(table, get_accepted_lines(parsed).select(*TABLES[table]))


def ingest_labelled_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the CSV files in ``trip_lines`` into the typed table ``trips``.

    Malformed lines are written to ``trips_quarantine`` with their raw text and a rejection reason. Duplicates are
    kept and values are not range-checked; that is left to the cleaning jobs, which can use the output directory as
    their ``data_dir``.
    """
    outputs = JobOutputs(spark, output_dir, "ingest_labelled_csv")
    return _ingest(read_lines(spark, data_dir, "trip_lines"), "trips", outputs)


def ingest_scoring_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the unlabelled CSV files in ``scoring_lines`` into the typed table ``scoring_trips``.

    Malformed lines are written to ``scoring_trips_quarantine`` with their raw text and a rejection reason.
    """
    outputs = JobOutputs(spark, output_dir, "ingest_scoring_csv")
    return _ingest(
        read_lines(spark, data_dir, "scoring_lines"), "scoring_trips", outputs
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped by parsing and by cleaning in each labelled file, to detect bad exports.

    A parsed line is ``usable`` if it passes the wide preset and has a valid pickup time, otherwise ``implausible``.
    """
    status = F.col("status")
    is_plausible = F.col("plausible")
    return (
        parse_lines(read_lines(spark, data_dir, "trip_lines"), TRIPS)
        .withColumn(
            "plausible", F.when(status == ACCEPTED, holds(WIDE.timed().passes()))
        )
        .groupBy("file_name")
        .agg(
            F.count("*").alias("total_lines"),
            *(
                F.count_if(status == name).alias(name)
                for name in (SKIPPED, WRONG_FIELD_COUNT, BAD_VALUE)
            ),
            F.count_if(is_plausible).alias("usable"),
            F.count_if(~is_plausible).alias("implausible"),
        )
    )
