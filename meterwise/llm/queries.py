"""Queries that run each corpus operator on a data directory, reducing large outputs to digests for auditing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.alignment import align_tokens, count_links, score_alignments
from meterwise.llm.best_fit import pack_best_fit
from meterwise.llm.collocations import mine_collocations, get_top_collocations
from meterwise.llm.decontamination import find_contamination
from meterwise.llm.exact_dedup import find_exact_duplicates
from meterwise.llm.licenses import BASE_NOTICES, scan_licenses
from meterwise.llm.packing import pack_documents
from meterwise.llm.quality import fit_quality_model, score_quality
from meterwise.llm.repeats import remove_repeats
from meterwise.llm.sharding import assign_shards
from meterwise.llm.simhash import find_near_duplicates
from meterwise.llm.tables import DOC_ID, read_corpus_table, sanitize_text
from meterwise.llm.tokenization import ID_TYPE
from meterwise.llm.warc import PAGE_ID, read_warc, write_warc
from meterwise.runtime import new_scratch_path, store

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
COLLOCATIONS_PER_LANG = 2000

# Reference DuckDB SQL for three of the queries.
EXACT_DUPLICATE_GROUPS_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY text)
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM split, widths
    WHERE NOT is_item OR width = least(len(words), 10)
), hit_words AS (
    SELECT doc.id, CAST(item.id AS VARCHAR) AS item_id, unnest(range(doc.start, doc.start + doc.width)) AS word
    FROM windows AS doc JOIN windows AS item USING (phrase)
    WHERE item.is_item AND NOT doc.is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
"""

STRONGEST_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), split AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), grams AS (
    SELECT lang, unnest(flatten([[words[i : i + w] FOR i IN range(1, len(words) - w + 1)] FOR w IN range(3)])) AS words
    FROM split
), counts AS (
    SELECT lang, words, count(*) AS f FROM grams GROUP BY ALL
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k FROM counts WHERE f >= 10
), scored AS (
    SELECT cuts.*, head.f AS l, tail.f AS r, CAST(1000000::HUGEINT * a * a // (l::HUGEINT * r) AS BIGINT) AS score
    FROM cuts
    JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts AS tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
), inside AS (
    SELECT lang, a, unnest([words[:2], words[2:]]) AS words FROM scored WHERE len(words) = 3
), totals AS (
    SELECT lang, CAST(sum(f) AS BIGINT) AS n FROM counts WHERE len(words) = 1 GROUP BY lang
), kept AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM scored
    WHERE NOT EXISTS (FROM inside WHERE lang = scored.lang AND words = scored.words AND 100 * a >= 50 * scored.a)
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM kept JOIN totals USING (lang)
QUALIFY rank <= 2000
"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _array_sum(column: str) -> Column:
    return F.aggregate(column, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _array_size(values: Column | str) -> Column:
    return F.size(values).cast("long")


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def _piece_ids() -> Column:
    """Slice a piece's token ids out of its packed sequence."""
    return F.substring(
        "ids",
        F.col("offset") * ID_TYPE.itemsize + 1,
        F.col("length") * ID_TYPE.itemsize,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences to one row per piece, with its source, placement, token ``ids`` and their CRC-32."""
    pieces = sequences.select("sequence_id", "size_class", "ids", F.inline("pieces"))
    ids = _piece_ids()
    placement_cols = ["doc_tokens", "sequence_id", "offset", "size_class"]
    return pieces.select(
        DOC_ID,
        "start",
        "length",
        F.crc32(ids).alias("ids_crc32"),
        *placement_cols,
        ids.alias("ids"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the placement of each piece."""
    return explode_pieces(pack_documents(_read_documents(spark, data_dir))).drop("ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 100 or more bytes and return each document's removal counts and remaining-text digest."""
    return remove_repeats(_read_documents(spark, data_dir)).select(
        DOC_ID,
        "n_bytes",
        _array_sum("removed.length").alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, the positions of the four most common notices, and its permissiveness score."""
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_NOTICES)
    )
    scanned = scan_licenses(_read_documents(spark, data_dir)).withColumn(
        "base", base_findings
    )
    return scanned.select(
        DOC_ID,
        "n_words",
        _array_size("base").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        _join_sorted_distinct(F.col("base.label")).alias("base_labels"),
        _join_sorted_distinct(F.col("findings.label")).alias("labels"),
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words covered by a 10-gram from a benchmark item and the items matched."""
    matches = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return matches.select(
        DOC_ID,
        "n_words",
        _array_sum("spans.words").alias("n_hit"),
        _array_size("items").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on the documents, then score and classify those same documents."""
    docs = _read_documents(spark, data_dir)
    return score_quality(docs, fit_quality_model(docs))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in a new directory, read them back, and return each page's record metadata.

    Payload length and digest are computed during decompression, so any size is supported. A revisit record has no
    payload, so its length comes from the HTTP headers. ``problem`` is null if the record passes verification.
    """
    archives = write_warc(
        read_corpus_table(spark, data_dir, "pages"),
        output_dir or new_scratch_path(spark, "warc"),
    )
    content_length = F.col("http_headers")["content-length"].cast("long")
    return read_warc(archives).select(
        PAGE_ID,
        F.coalesce("payload_bytes", content_length).alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
        "problem",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its cluster, linking within Hamming distance 3."""
    groups = find_near_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards, and return it with the record size and text CRC-32.

    Shards are balanced by row count, as reported in ``law``. No assignment needs to stay stable as shards are added,
    so ``grown_shard`` is null.
    """
    text = sanitize_text().cast("binary")
    size = F.length(text).cast("long") + RECORD_OVERHEAD_BYTES
    records = _read_documents(spark, data_dir).select(
        DOC_ID, size.alias("size"), F.crc32(text).alias("text_crc32")
    )
    # Materialize so that the texts are read only once; sorting scans its input twice.
    return assign_shards(store(records), SHARDS).select(
        *records.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group size and the id to keep, which is the largest in the group."""
    groups = find_exact_duplicates(_read_documents(spark, data_dir), keep_largest=True)
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score its links by corpus frequency."""
    # Materialize because links are first counted and then scored, and tokenizing costs far more than reading.
    aligned = store(
        align_tokens(_read_documents(spark, data_dir)).drop("byte_sizes"),
        compression="zstd",
    )
    return score_alignments(aligned, count_links(aligned))


def best_fit_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-fit pack documents into 2,048-token sequences, splitting only longer ones, and return piece placements."""
    pieces = pack_best_fit(_read_documents(spark, data_dir)).select(
        "sequence_id", "ids", F.inline("pieces")
    )
    checksum = F.crc32(_piece_ids()).alias("ids_crc32")
    return pieces.select(
        DOC_ID, "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def strongest_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each language's 2,000 most cohesive bigrams and trigrams that occur at least ten times.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the two parts of its lowest-scoring split, and ``n``
    is the language's total word count.
    """
    top_phrases = get_top_collocations(
        mine_collocations(_read_documents(spark, data_dir)), COLLOCATIONS_PER_LANG
    )
    counts = top_phrases.withColumnsRenamed(
        {"count": "a", "left": "l", "right": "r", "lang_words": "n"}
    )
    return counts.select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )
