"""Find exact duplicate documents by merging sorted runs of their digests along binomial trees.

Each partition starts with a run of its own documents' digests. In each shuffle round it splits its run among a few
partner partitions, whose ids differ from its own in one digit, and merges the runs it receives: a sort by digest,
then one pass that keeps the top-ranked id of each text. After one round per digit of the partition id, every digest
has reached the partition it hashes to. Digests are spread evenly over these root partitions, so no single task
becomes a bottleneck as the corpus grows, and later merges see a text at most once per partner, however many
duplicates it has.

Entries are merged only if their length and an independent checksum match as well as their SHA-256. Finally, every
dropped document is compared character by character with the retained one. Everything runs in the JVM.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.groups import join_salted, store_and_release
from meterwise.llm.id_sets import semi_join_ids
from meterwise.llm.tables import (
    DOC_ID,
    TEXT,
    select_identified_texts,
    select_rows_by_id,
)
from meterwise.runtime import release, get_shuffle_partitions, store

_DEDUP_KEYS = ["digest", "n_bytes", "checksum"]


class DigestCollision(RuntimeError):
    """Raised when different texts have the same digest, length and checksum."""


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but is equivalent only for ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def _identity(text: Column) -> dict[str, Column]:
    return {
        "digest": F.unhex(F.sha2(text, 256)),
        "n_bytes": F.octet_length(text),
        "checksum": F.xxhash64(text),
    }


def merge_runs(entries: DataFrame, partitions: int, partners: int) -> DataFrame:
    """Return one row per distinct text in ``entries``, with its minimum ``rank`` and its row count as ``group_size``.

    ``partitions`` and ``partners`` are rounded up to powers of two. Two partners give a standard binomial tree.
    """
    bits = max((partitions - 1).bit_length(), 1)
    digit_bits = max((partners - 1).bit_length(), 1)
    partition_id = (F.spark_partition_id() % (1 << bits)).alias("holder")
    runs = entries.select(
        partition_id,
        *_DEDUP_KEYS,
        F.struct("rank").alias("least"),
        F.lit(1).alias("group_size"),
    )
    for shift in range(0, bits, digit_bits):
        digit_mask = (((1 << digit_bits) - 1) << shift) % (1 << bits)
        target_partition = (
            F.col("holder")
            .bitwiseAND(~digit_mask)
            .bitwiseOR(F.hash("digest").bitwiseAND(digit_mask))
        )
        shuffled = runs.withColumn("holder", target_partition).repartitionById(
            1 << bits, "holder"
        )
        # The minimum of a struct uses sort-based aggregation, which spills where a hash table would not fit in memory.
        grouped = shuffled.groupBy("holder", *_DEDUP_KEYS)
        runs = grouped.agg(
            F.min("least").alias("least"), F.sum("group_size").alias("group_size")
        )
    return runs.select(*_DEDUP_KEYS, "least.rank", "group_size")


def _verify_duplicates(texts: DataFrame, results: DataFrame) -> None:
    """Compare each duplicate with the retained document. Only texts in duplicate groups are shuffled.

    ``spelling``, a hash of the raw text, distinguishes rows that share an id.
    """
    row_keys = [DOC_ID, "spelling"]
    duplicates = results.filter(F.col("group_size") > 1).select(
        *row_keys, "checksum", "keep_id"
    )
    duplicate_texts = semi_join_ids(texts, duplicates, DOC_ID).withColumn(
        "spelling", F.xxhash64(TEXT)
    )
    group_members = store_and_release(
        duplicate_texts.join(duplicates.distinct(), row_keys)
    )
    group_keys = ["keep_id", "checksum"]
    is_retained = F.col(DOC_ID) == F.col("keep_id")
    retained_texts = (
        group_members.filter(is_retained)
        .groupBy(*group_keys)
        .agg(F.min(TEXT).alias("staying"))
    )
    pairs = join_salted(
        group_members.filter(~is_retained), retained_texts, group_keys, DOC_ID
    )
    is_mismatch = (F.col(TEXT) != F.col("staying")) & (
        ascii_lower(F.col(TEXT)) != ascii_lower(F.col("staying"))
    )
    collision_id = pairs.agg(F.min(F.when(is_mismatch, F.col(DOC_ID)))).first()[0]
    release(group_members)
    if collision_id is not None:
        raise DigestCollision(
            f"Document {collision_id} has the digest of a different text"
        )


def find_exact_duplicates(
    docs: DataFrame,
    keep_largest: bool = False,
    partners: int = 4,
    compare_texts: bool = True,
) -> DataFrame:
    """Return each row's ``doc_id``, its group's retained ``keep_id``, ``group_size``, ``kept`` and SHA-256 ``digest``.

    Texts are compared after lowercasing A-Z. The smallest id is retained, or the largest with ``keep_largest``.
    Each merge reads runs from ``partners`` partitions. Disabling ``compare_texts`` skips the final comparison, which
    raises ``DigestCollision`` on a mismatch, so no text is shuffled at all.

    Null texts are treated as empty and so are duplicates of one another; long texts are hashed in full. Repeated
    rows are each counted and returned with the same result. Rows with a null id are dropped, and other columns are
    ignored. Empty input returns no rows.
    """
    texts = select_identified_texts(docs)
    lowercased = texts.select(
        DOC_ID, F.xxhash64(TEXT).alias("spelling"), ascii_lower(F.col(TEXT)).alias(TEXT)
    )
    entries = store(lowercased.withColumns(_identity(F.col(TEXT))).drop(TEXT))

    # Bitwise NOT reverses the id order and is its own inverse, so it also converts a rank back to an id.
    order_key = F.bitwise_not if keep_largest else F.col
    merged = merge_runs(
        entries.withColumn("rank", order_key(DOC_ID)),
        get_shuffle_partitions(docs),
        partners,
    )
    joined = join_salted(
        entries, merged.filter(F.col("group_size") > 1), _DEDUP_KEYS, DOC_ID, "left"
    )
    keep_id = F.coalesce(order_key("rank"), F.col(DOC_ID))
    columns = {
        "keep_id": keep_id,
        "group_size": F.coalesce("group_size", F.lit(1)),
        "kept": keep_id == F.col(DOC_ID),
    }
    results = joined.withColumns(columns)
    if compare_texts:
        results = store(results)
        _verify_duplicates(texts, results)
    return results.select(DOC_ID, *columns, "digest")


def drop_exact_duplicates(docs: DataFrame, keep_largest: bool = False) -> DataFrame:
    """Keep one row per distinct text, as defined by ``find_exact_duplicates``, preserving all columns."""
    return select_rows_by_id(
        docs, find_exact_duplicates(docs, keep_largest).filter("kept")
    )
