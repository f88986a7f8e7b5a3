"""Detect training documents that overlap a benchmark, so that a model is not evaluated on its training data.

Documents and benchmark items are fingerprinted by winnowing, joined on fingerprint, and the hits are extended (see
``winnowing``). A small benchmark is broadcast, so the corpus is scanned once with no shuffle. For a larger one, Spark
joins the fingerprints, extends the hits to full windows, and joins the windows that also occur in an item back to
each document. Both strategies return the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterwise.llm.arrays import as_binary, plain_words, text_slices
from meterwise.llm.groups import join_salted
from meterwise.llm.tables import (
    DOC_ID,
    ROW,
    TEXT,
    select_id_and_text,
    sanitize_text,
    with_row_struct,
)
from meterwise.llm.winnowing import ItemIndex, WinnowingConfig, Words
from meterwise.operators.joins import join_null_safe
from meterwise.runtime import register_module_by_value, store

register_module_by_value(__name__)

ITEM_ID = "item_id"
BROADCAST_BYTES = 8 << 20

_ITEM_OVERHEAD_BYTES = 64
_WINDOWS_PER_BATCH = 10_000
_ITEM_WINDOW_SCHEMA = pa.schema(
    {ITEM_ID: pa.string(), "window": pa.int32(), "print": pa.int64(), TEXT: pa.string()}
)
_HIT_WINDOW_SCHEMA = pa.schema(
    {DOC_ID: pa.int64(), "key": pa.int64(), TEXT: pa.string()}
)
_FINDING_FIELDS = {
    "n_words": pa.int64(),
    "items": pa.list_(pa.string()),
    "spans": pa.list_(pa.struct({"word": pa.int64(), "words": pa.int64()})),
}


def _flat_map(
    df: DataFrame, func: Callable[[dict], Iterator[tuple]], schema: pa.Schema
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch[TEXT])
        )
        records = (
            record
            for batch_slice in slices
            for row in batch_slice.to_pylist()
            for record in func(row)
        )
        while chunk := list(islice(records, _WINDOWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema)

    return df.mapInArrow(map_partition, from_arrow_schema(schema))


def _find_matching_windows(
    texts: DataFrame, items: DataFrame, config: WinnowingConfig
) -> DataFrame:
    """Return one row per text, item and shared window. Hits are extended to full windows before the join to items,
    so a short phrase common to much of the benchmark does not produce any text-item pairs.
    """

    def extract_item_windows(item: dict) -> Iterator[tuple]:
        if words := plain_words(item[TEXT].encode()):
            item_config = config._replace(window=min(len(words), config.window))
            yield from (
                (item[ITEM_ID], item_config.window, *entry)
                for entry in item_config.spelt_windows(words)
            )

    def fingerprint_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch[TEXT]):
                words = Words.of(as_binary(batch[TEXT][rows]).to_pylist())
                for item_config in item_configs:
                    hashes, positions = item_config.fingerprints(words)
                    yield pa.record_batch(
                        {
                            "print": hashes,
                            "key": batch["key"][rows].take(words.text_at(positions)),
                        }
                    )

    def extend_hits(doc: dict) -> Iterator[tuple]:
        words = plain_words(doc[TEXT].encode())
        hits = np.array(doc["hits"])
        for item_config in item_configs:
            yield from (
                (doc[DOC_ID], doc["key"], window)
                for _, window in item_config.spelt_windows(words, hits)
            )

    item_windows = store(
        _flat_map(items, extract_item_windows, _ITEM_WINDOW_SCHEMA).distinct()
    )
    item_configs = [
        config._replace(window=row.window)
        for row in item_windows.select("window").distinct().collect()
    ]
    text_fingerprints = texts.select("key", TEXT).mapInArrow(
        fingerprint_texts, "print long, key long"
    )
    matched = join_salted(
        text_fingerprints, item_windows.select("print").distinct(), ["print"], "key"
    )
    with_hits = texts.join(
        matched.groupBy("key").agg(F.collect_set("print").alias("hits")), "key"
    )
    hit_windows = store(
        _flat_map(with_hits, extend_hits, _HIT_WINDOW_SCHEMA).distinct()
    )
    return join_salted(hit_windows, item_windows.select(ITEM_ID, TEXT), [TEXT], "key")


def _with_benchmark_matches(
    texts: DataFrame, items: DataFrame, config: WinnowingConfig
) -> DataFrame:
    """Add ``quotes``, a reduced benchmark for each text that gives the same findings as the full benchmark.

    It needs only one entry per matching window and one per matching item.
    """
    texts = texts.withColumn("key", F.xxhash64(DOC_ID, TEXT))
    keys = [DOC_ID, "key"]
    matches = _find_matching_windows(texts.select(*keys, TEXT), items, config)
    exploded = matches.select(
        *keys,
        F.struct(ITEM_ID, TEXT).alias("quote"),
        F.posexplode(F.array(ITEM_ID, TEXT)),
    )
    deduped = exploded.groupBy(*keys, "pos", "col").agg(F.min("quote").alias("quote"))
    return join_null_safe(
        texts,
        deduped.groupBy(*keys).agg(F.collect_set("quote").alias("quotes")),
        keys,
        "left",
    )


def _build_item_index(
    items: list[dict], config: WinnowingConfig
) -> tuple[list[str], ItemIndex]:
    unique_items = {(item[ITEM_ID], item[TEXT]) for item in items}
    return [item_id for item_id, _ in unique_items], ItemIndex(
        [text.encode() for _, text in unique_items], config
    )


def _compute_findings(texts: pa.Array, item_ids: list[str], index: ItemIndex) -> list:
    words = index.read(as_binary(texts).to_pylist())
    overlaps = index.overlaps(words)
    items = [sorted({item_ids[item] for item in overlap.items}) for overlap in overlaps]
    spans = [
        list(zip(starts.tolist(), (stops - starts).tolist(), strict=True))
        for _, starts, stops in overlaps
    ]
    return [np.diff(words.bounds), items, spans]


def _search_benchmark(
    texts: DataFrame,
    keep_col: str,
    benchmark: DataFrame,
    config: WinnowingConfig,
    broadcast_bytes: int,
) -> DataFrame:
    """Return the pass-through column ``keep_col`` and the contamination findings for each row."""
    items = benchmark.select(
        sanitize_text(ITEM_ID).alias(ITEM_ID), sanitize_text().alias(TEXT)
    )
    size_bytes = (
        items.agg(
            F.sum(F.octet_length(ITEM_ID) + F.octet_length(TEXT) + _ITEM_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    if size_bytes <= broadcast_bytes:
        items_bc = texts.sparkSession.sparkContext.broadcast(
            items.toArrow().to_pylist()
        )
    else:
        items_bc, texts = None, _with_benchmark_matches(texts, items, config)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full_index = _build_item_index(items_bc.value, config) if items_bc else None
        for batch in batches:
            schema = pa.schema({keep_col: batch[keep_col].type, **_FINDING_FIELDS})
            for rows in text_slices(batch[TEXT]):
                index = full_index or _build_item_index(
                    batch["quotes"][rows].flatten().to_pylist(), config
                )
                yield pa.record_batch(
                    [
                        batch[keep_col][rows],
                        *_compute_findings(batch[TEXT][rows], *index),
                    ],
                    schema,
                )

    output_schema = texts.select(keep_col).schema
    for field in from_arrow_schema(pa.schema(_FINDING_FIELDS)):
        output_schema = output_schema.add(field)
    return texts.mapInArrow(search_partition, output_schema)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, matching benchmark ``items`` and matching word ``spans``.

    ``benchmark`` has columns ``item_id`` and ``text``. A document matches an item if it contains any ``config.window``
    consecutive words of it, or the whole of a shorter item. Words are runs of letters, digits and non-ASCII
    characters, compared exactly after lowercasing A-Z. ``items`` are distinct ids, sorted as strings. ``spans`` are
    the maximal runs of matching words, each with a 0-based start ``word`` and a length in ``words``.

    Null and empty texts have no words and never match on either side; long texts are not truncated. Every input row
    produces one result, including duplicates and rows with a null id. A null item id is treated as empty, and items
    that share an id count once. Other columns are ignored. An empty benchmark matches no documents.
    """
    return _search_benchmark(
        select_id_and_text(docs), DOC_ID, benchmark, config, broadcast_bytes
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows for which ``find_contamination`` reports no matches, preserving all columns."""
    findings = _search_benchmark(
        with_row_struct(docs), ROW, benchmark, config, broadcast_bytes
    )
    return findings.where(F.size("items") == 0).select(f"{ROW}.*")
