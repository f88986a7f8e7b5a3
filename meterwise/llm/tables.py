"""Helpers for the corpus tables in a data directory and the id and text columns that every operator reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.id_sets import semi_join_ids, anti_join_ids
from meterwise.operators.ranking import get_latest_records
from meterwise.runtime import store
from meterwise.sources.tables import table_path

DOC_ID = "doc_id"
TEXT = "text"
ROW = "row"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``pages`` or ``labels`` table, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def sanitize_text(column: str = TEXT) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, so other columns are pruned and cannot collide with temporary ones."""
    return docs.select(
        F.col(DOC_ID).cast("long").alias(DOC_ID), sanitize_text().alias(TEXT)
    )


def with_row_struct(docs: DataFrame) -> DataFrame:
    """Like ``select_id_and_text``, but also keep the original ``row`` as a struct so that a filter can return it."""
    return docs.select(
        F.col(DOC_ID).cast("long").alias(DOC_ID),
        sanitize_text().alias(TEXT),
        F.struct("*").alias(ROW),
    )


def select_identified_texts(docs: DataFrame) -> DataFrame:
    """Like ``select_id_and_text``, but drop rows with a null id, for operators that match documents by id."""
    return select_id_and_text(docs).filter(F.col(DOC_ID).isNotNull())


def hash_sample(df: DataFrame, sample_size: int, row_count: int) -> DataFrame:
    """Sample about ``sample_size`` of ``row_count`` rows by hashing their values, or keep all if there are fewer.

    Duplicate rows have the same hash, so they count only once.
    """
    return df.filter(
        F.pmod(F.xxhash64(*df.columns), F.lit(max(row_count, 1))) < sample_size
    ).distinct()


def _has_duplicate_ids(df: DataFrame) -> bool:
    """Check whether any ``doc_id`` occurs more than once, reading only the id column."""
    return not df.groupBy(DOC_ID).count().filter(F.col("count") > 1).isEmpty()


def deduplicate_texts_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate the output of ``select_identified_texts``, keeping the maximum text for each id."""
    texts = select_identified_texts(docs)
    return (
        texts.groupBy(DOC_ID).agg(F.max(TEXT).alias(TEXT))
        if _has_duplicate_ids(texts)
        else texts
    )


def select_rows_by_id(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` per ``doc_id`` in ``selected_ids``, resolving duplicates by maximum text.

    Only the ids are shuffled, to find those that are unselected or duplicated. Each task shuffles just one row per
    duplicated id, however many it holds. All other rows stay in their partitions.
    """
    rows = docs.select(
        F.col(DOC_ID).cast("long").alias(DOC_ID), F.struct("*").alias(ROW)
    ).dropna(subset=DOC_ID)
    id_flags = rows.select(DOC_ID, F.lit(False).alias("stays")).union(
        selected_ids.select(DOC_ID, F.lit(True))
    )
    id_stats = id_flags.groupBy(DOC_ID).agg(
        F.max("stays").alias("stays"), F.count_if(~F.col("stays")).alias("rows")
    )
    excluded_ids = store(id_stats.filter(~F.col("stays") | (F.col("rows") > 1)))
    result = anti_join_ids(rows, excluded_ids, DOC_ID)
    duplicate_ids = excluded_ids.filter("stays")
    if not duplicate_ids.isEmpty():
        result = result.union(
            get_latest_records(
                semi_join_ids(rows, duplicate_ids, DOC_ID), DOC_ID, f"{ROW}.{TEXT}"
            )
        )
    return result.select(f"{ROW}.*")
