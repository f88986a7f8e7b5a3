"""Cluster near-duplicates by SimHash fingerprint (Charikar 2002), exactly and without enumerating all pairs.

1. Documents with the same fingerprint are collapsed into one node, identified by their minimum id.
2. Nodes are assigned to buckets. Fingerprints within Hamming distance r match on at least one of r + 1 bit blocks, so
   each block value is a bucket key. Oversized buckets are split recursively on the bits not yet in their key.
3. Within each bucket, candidate pairs are pruned using a pivot distance table and the rest are verified (``pivots``).
   Each task emits one edge per node, to the smallest node reachable from it.
4. The edges are merged into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.arrays import as_binary, rebatch_by_key
from meterwise.llm.groups import connected_components, join_salted
from meterwise.llm.pivots import choose_pivots, find_close_pairs, find_component_roots
from meterwise.llm.tables import (
    DOC_ID,
    TEXT,
    select_identified_texts,
    select_rows_by_id,
)
from meterwise.runtime import register_module_by_value, create_small_table, store

register_module_by_value(__name__)

BITS = 64
HASH_SEED = 42

_SHINGLES_PER_BATCH = (1 << 16) - 1
_NODES_PER_BATCH = 50_000

# A path is an integer encoding of the sequence of block choices that led to a bucket.
_ROOT_PATH = 1


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: ``shingle_words`` words per shingle, matching up to Hamming distance ``max_distance``.

    ``pivots`` and ``bucket_nodes``, the size above which a bucket is split, affect only performance.
    """

    shingle_words: int = 3
    max_distance: int = 3
    pivots: int = 32
    bucket_nodes: int = 2048

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.pivots < 1
            or not 1 <= 2**self.max_distance <= self.bucket_nodes
        ):
            raise ValueError(
                "SimHash needs a shingle, a pivot, and buckets of at least 2 ** max_distance nodes"
            )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of a text: the bits set in over half of its XXH64 shingle hashes, counting duplicates."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    votes = np.zeros(BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        ones = (
            np.unpackbits(batch.view(np.uint8), bitorder="little")
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * ones.astype(np.int64) - len(batch)
    return int.from_bytes(
        np.packbits(votes > 0, bitorder="little").tobytes(), "little", signed=True
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_py(), shingle_words)
                for text in as_binary(batch[TEXT])
            ]
            yield pa.record_batch(
                {
                    DOC_ID: batch[DOC_ID],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    return select_identified_texts(docs).mapInArrow(
        hash_texts, f"{DOC_ID} long, fingerprint long"
    )


def _expand_mask(mask: int, num_blocks: int) -> list[int]:
    """Split the unset bits of the signed 64-bit ``mask`` evenly into blocks and return one extended mask per block."""
    free_bits = [
        1 << bit if bit < BITS - 1 else -(1 << bit)
        for bit in range(BITS)
        if not mask >> bit & 1
    ]
    return [mask + sum(free_bits[block::num_blocks]) for block in range(num_blocks)]


def _assign_bounded_buckets(nodes: DataFrame, config: SimHash) -> DataFrame:
    """Replicate nodes into buckets of at most ``config.bucket_nodes`` so that every matching pair shares a bucket.

    Each level adds a fraction of the free bits to the mask, and a bucket with few free bits cannot be large. The
    default config allows seven levels, and so at most 4 ** 7 masks regardless of corpus size.
    """
    num_blocks = config.max_distance + 1
    pending, masks, bounded_dfs = nodes, {_ROOT_PATH: 0}, []
    while masks:
        splits = [
            (path, path * num_blocks + block, child_mask)
            for path, mask in masks.items()
            for block, child_mask in enumerate(_expand_mask(mask, num_blocks))
        ]
        splits_df = F.broadcast(
            create_small_table(
                nodes.sparkSession, splits, "path long, next long, mask long"
            )
        )
        bucket = F.xxhash64(
            "next", F.col("fingerprint").bitwiseAND(F.col("mask"))
        ).alias("bucket")
        bucketed = pending.join(splits_df, "path").select(
            bucket, F.col("next").alias("path"), "node", "fingerprint"
        )
        oversized = store(
            bucketed.groupBy("bucket", "path")
            .count()
            .filter(F.col("count") > config.bucket_nodes)
        )
        oversized_paths = {
            row.path for row in oversized.select("path").distinct().collect()
        }
        masks = {path: mask for _, path, mask in splits if path in oversized_paths}
        if masks:
            flagged = store(
                join_salted(bucketed, oversized, ["bucket", "path"], "node", "left")
            )
            bucketed = flagged.filter(F.col("count").isNull())
            pending = flagged.filter(F.col("count").isNotNull())
        bounded_dfs.append(bucketed.select("bucket", "node", "fingerprint"))
    return reduce(lambda acc, df: acc.union(df), bounded_dfs)


def _find_edges(nodes: DataFrame, config: SimHash) -> DataFrame:
    pivots = choose_pivots(config.pivots)

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket", _NODES_PER_BATCH):
            ids, indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
            fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
            pairs = find_close_pairs(
                batch["bucket"].to_numpy(), fingerprints, pivots, config.max_distance
            )
            roots = ids[
                find_component_roots(
                    len(ids), ((indices[left], indices[right]) for left, right in pairs)
                )
            ]
            yield pa.record_batch({"high": ids[roots < ids], "low": roots[roots < ids]})

    by_bucket = (
        _assign_bounded_buckets(nodes, config)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return by_bucket.mapInArrow(emit_edges, "high long, low long")


def group_fingerprints(df: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Add ``component_id``, the minimum reachable id, to materialized rows of ``doc_id`` and ``fingerprint``."""
    nodes = store(
        df.groupBy("fingerprint").agg(
            F.min(DOC_ID).alias("node"), F.lit(_ROOT_PATH).alias("path")
        )
    )
    roots = connected_components(store(_find_edges(nodes, config)))
    components = nodes.join(roots, "node", "left").withColumn(
        "component_id", F.coalesce("root", "node")
    )
    return join_salted(df, components, ["fingerprint"], DOC_ID).select(
        DOC_ID, "fingerprint", "component_id"
    )


def find_near_duplicates(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``, the minimum id in its cluster.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than one shingle is treated as a single
    shingle. Null or empty text has fingerprint 0 and is matched like any other; long text is not truncated. A bit
    whose vote is tied is 0. Duplicate rows each get a result; different texts sharing an id can merge their clusters,
    since clusters are keyed by id. Rows with a null id are dropped, and other columns are ignored. Empty input
    produces empty output.
    """
    return group_fingerprints(
        store(_compute_fingerprints(docs, config.shingle_words)), config
    )


def drop_near_duplicates(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Keep one row with the minimum id from each ``find_near_duplicates`` cluster, preserving all columns."""
    return select_rows_by_id(
        docs,
        find_near_duplicates(docs, config).filter(
            F.col(DOC_ID) == F.col("component_id")
        ),
    )
