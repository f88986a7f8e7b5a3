"""Write web pages to WARC archives with payload deduplication, and read archives back with digest verification.

Archives are streamed, so readers and writers buffer only a few records. Each task attempt writes uniquely named files
and reports them, and Spark commits those reports as a manifest. Files left by failed attempts are therefore never
read. Reading uses one task per archive, and the writer limits archive size.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterwise.llm.arrays import SLICE_BYTES, text_slices
from meterwise.llm.groups import join_salted
from meterwise.llm.tables import sanitize_text
from meterwise.llm.task_files import resolve_filesystem
from meterwise.llm.warc_format import (
    MAX_BUFFERED_PAYLOAD_BYTES,
    head,
    labelled_digest,
    read_records,
    encode_record_member,
)
from meterwise.operators.joins import broadcast_if_small
from meterwise.runtime import register_module_by_value, store
from meterwise.sources.files import join_path, exists, qualify_path

register_module_by_value(__name__)

PAGE_ID = "page_id"
ARCHIVE_BYTES = 1 << 30

_MANIFEST = "_archives/manifest"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = "<urn:meterwise:page:{}>"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_ROWS_PER_BATCH = 1000

# Columns copied verbatim from WARC headers.
_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_record": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "problem": pa.string(),
        **dict.fromkeys(_HEADERS, pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def _with_original_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``: the largest page id with the same payload, or null if the page is not a revisit."""
    pages = pages.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    digests = store(
        pages.where(F.length("payload") >= min_revisit_bytes).select(PAGE_ID, "digest")
    )
    groups = digests.groupBy("digest").agg(
        F.max(PAGE_ID).alias("original"), F.min(PAGE_ID).alias("earliest")
    )
    duplicates = groups.where(F.col("earliest") < F.col("original")).drop("earliest")
    revisits = join_salted(digests, duplicates, ["digest"], PAGE_ID).where(
        F.col(PAGE_ID) != F.col("original")
    )
    # Broadcast the revisits when they are small enough, to avoid shuffling the payloads.
    return pages.join(
        broadcast_if_small(store(revisits.distinct())), [PAGE_ID, "digest"], "left"
    ).drop("digest")


def _encode_page_member(page: dict, date: str, level: int) -> bytes:
    payload = page["payload"]
    is_revisit = page["original"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _RECORD_ID.format(page[PAGE_ID]),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), page["url"]
        )
        or "about:blank",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _RECORD_ID.format(page["original"]) if is_revisit else None,
        "WARC-Payload-Digest": labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = head("HTTP/1.1 200 OK", http_headers) + (b"" if is_revisit else payload)
    return encode_record_member(headers, block, level)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to ``output_dir``, which must not exist.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets the
    response record and the others get revisit records. Records are timestamped with ``captured_at`` (default: now)
    and compressed at gzip ``level``. The writer rolls over to a new archive once the current one reaches
    ``archive_bytes``. Returns the manifest: each archive's ``path``, ``records`` and ``bytes``.

    Null html becomes an empty payload, and long payloads are not truncated. A null or empty url becomes
    ``about:blank``, and spaces and control characters in urls are percent-encoded. Duplicate rows each get a record of
    the same type. Rows with a null id are dropped, and other columns are ignored. Empty input produces no archives.
    """
    spark = pages.sparkSession
    if exists(spark, output_dir):
        raise FileExistsError(
            f"{output_dir} exists; archives are written to a new folder"
        )
    output_dir = qualify_path(spark, output_dir)
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[rows].to_pylist()
            for batch in batches
            for rows in text_slices(batch["payload"])
        )
        members = (
            _encode_page_member(page, date, level)
            for page in chain.from_iterable(slices)
        )
        fs, fs_path = resolve_filesystem(output_dir)
        for first_member in members:
            name = f"{uuid.uuid4().hex}.warc.gz"
            record_count = 0
            fs.create_dir(fs_path)
            with fs.open_output_stream(
                f"{fs_path}/{name}", compression=None, buffer_size=SLICE_BYTES
            ) as archive:
                for member in chain([first_member], members):
                    archive.write(member)
                    record_count, bytes_written = record_count + 1, archive.tell()
                    if bytes_written >= archive_bytes:
                        break
            yield pa.record_batch(
                {"name": [name], "records": [record_count], "bytes": [bytes_written]}
            )

    payload = sanitize_text("html").cast("binary").alias("payload")
    sanitized = pages.select(
        F.col(PAGE_ID).cast("long").alias(PAGE_ID),
        sanitize_text("url").alias("url"),
        payload,
    )
    records = _with_original_ids(
        sanitized.where(F.col(PAGE_ID).isNotNull()), min_revisit_bytes
    )
    records.mapInArrow(
        write_partition, "name string, records long, bytes long"
    ).write.parquet(join_path(output_dir, _MANIFEST))
    return list_archives(spark, output_dir)


def list_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List each archive's ``path`` from the directory's manifest, or all ``*.warc.gz`` files if it has no manifest."""
    archive_dir = qualify_path(spark, archive_dir)
    if exists(spark, join_path(archive_dir, _MANIFEST)):
        manifest = spark.read.parquet(join_path(archive_dir, _MANIFEST))
        return manifest.select(
            F.concat(F.lit(f"{archive_dir}/"), "name").alias("path"), "records", "bytes"
        )
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return reader.load(archive_dir).select("path", F.col("length").alias("bytes"))


def _read_archive_batches(path: str, largest_payload: int) -> Iterator[pa.RecordBatch]:
    fs, fs_path = resolve_filesystem(path)
    rows, buffered_bytes = [], 0
    with fs.open_input_file(fs_path) as stream:
        for record in read_records(stream, largest_payload=largest_payload):
            header_values = {
                column: record.headers.get(header)
                for column, header in _HEADERS.items()
            }
            rows.append({"path": path, **record._asdict(), **header_values})
            buffered_bytes += len(record.payload or b"")
            if buffered_bytes >= SLICE_BYTES or len(rows) >= _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_warc(
    archives: DataFrame, largest_payload: int = MAX_BUFFERED_PAYLOAD_BYTES
) -> DataFrame:
    """Read the archives listed in ``path`` into one row per record. Each record must be a separate gzip member.

    Each row has the record's ``path``, ``offset``, main WARC headers and ``http_headers``, plus ``payload_bytes`` and
    ``payload`` unless it is a revisit. Records from ``write_warc`` also have a ``page_id``, and their revisits have the
    original page's id in ``refers_to``. Records of any size are verified and their metadata returned, but payloads
    larger than ``largest_payload`` are not loaded. A record that is truncated, corrupt, badly framed or fails a digest
    check has no payload and reports the error in ``problem``; later records are still read. An empty archive produces
    no rows.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from _read_archive_batches(path, largest_payload)

    paths = archives.select("path").dropna()
    records = paths.repartition(max(paths.count(), 1)).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
    pattern = _RECORD_ID.format(r"(-?\d+)")
    ids = {PAGE_ID: "record_id", "refers_to": "refers_to_record"}
    return records.withColumns(
        {
            name: F.regexp_extract(src, pattern, 1).try_cast("long")
            for name, src in ids.items()
        }
    )
