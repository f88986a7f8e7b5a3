"""Test that the Feistel permutation is invertible and mixes well, and shards are balanced, gapless and reproducible."""

import math
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from meterwise.llm.queries import shuffled_shards
from meterwise.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.made_up import create_corpus_df, sorted_rows, make_edge_case_rows
from tests.support import physical_plan


def places(rows, num_shards: int) -> list[int]:
    return sorted(row.slot * num_shards + row.shard for row in rows)


def reference_permuted_index(index: int, size: int, seed: int) -> int:
    """Apply eight Feistel rounds over a near-square domain, cycle walking until the index is back in range."""
    height = math.ceil(math.sqrt(size))
    width = math.ceil(size / height)
    while True:
        for round_index in range(8):
            (left, right), hashed = divmod(index, width), 42
            for value, length in ((seed, 8), (round_index, 4), (right, 8)):
                hashed = xxhash.xxh64_intdigest(
                    value.to_bytes(length, "little"), hashed
                )
            index = right * height + (left + hashed - (hashed >> 63 << 64)) % height
        if index < size:
            return index


@pytest.mark.parametrize("seed", [0, 9])
def test_edge_case_assignments_match_reference_permutation(odd_docs, seed):
    ids = sorted(
        (doc_id for doc_id, _ in make_edge_case_rows()),
        key=lambda doc_id: -math.inf if doc_id is None else doc_id,
    )
    expected = [
        (doc_id, *divmod(reference_permuted_index(index, len(ids), seed), 5))
        for index, doc_id in enumerate(ids)
    ]
    assert sorted_rows(
        assign_shards(odd_docs, 5, seed=seed).select("doc_id", "slot", "shard")
    ) == sorted_rows(expected)


@pytest.mark.parametrize("size", [1, 2, 3, 5, 16, 17, 1001, 10_001])
def test_permutation_is_bijective_and_round_trips(spark, size):
    feistel = FeistelPermutation(size, seed=size)
    permuted_df = spark.range(size).withColumn("place", feistel.place_of(F.col("id")))
    rows = permuted_df.withColumn(
        "back", feistel.row_number_at(F.col("place"))
    ).collect()
    assert (
        sorted(row.place for row in rows)
        == [row.back for row in rows]
        == list(range(size))
    )


def test_permutation_decorrelates_adjacent_rows(spark):
    order = np.array(
        spark.range(10_001)
        .select(FeistelPermutation(10_001).place_of(F.col("id")))
        .collect()
    )[:, 0]
    assert abs(np.corrcoef(order, np.arange(len(order)))[0, 1]) < 0.04
    assert abs(np.corrcoef(order[1:], order[:-1])[0, 1]) < 0.04
    assert np.mean(np.diff(order) % 40 == 0) == pytest.approx(1 / 40, rel=0.25)


def test_trillion_row_permutation_does_not_overflow(spark):
    feistel = FeistelPermutation(10**12 + 1)
    permuted_df = spark.range(10**12 - 50, 10**12 + 1).withColumn(
        "place", feistel.place_of(F.col("id"))
    )
    assert permuted_df.filter(
        (feistel.row_number_at(F.col("place")) != F.col("id"))
        | (F.col("place") > 10**12)
    ).isEmpty()


def test_assignment_depends_on_seed_not_row_order_or_partitioning(
    spark, many_partitions
):
    rows = [(doc_id * 3, None) for doc_id in range(200)]
    baseline = sorted_rows(assign_shards(create_corpus_df(spark, rows, 2), 7))
    assert baseline == sorted_rows(
        assign_shards(create_corpus_df(spark, rows[::-1], 9), 7)
    )
    assert baseline != sorted_rows(
        assign_shards(create_corpus_df(spark, rows, 2), 7, seed=1)
    )


@pytest.mark.parametrize("shards", [1, 7, 100])
def test_assigns_shards_to_edge_case_rows(odd_docs, shards):
    sharded_df = assign_shards(
        odd_docs.withColumns({"shard": F.lit("old"), "Slot": F.lit("old")}), shards
    )
    assert sharded_df.columns == [*odd_docs.columns, "shard", "slot"]
    assert "Python" not in physical_plan(sharded_df)
    rows = sharded_df.collect()
    assert places(rows, shards) == list(range(len(make_edge_case_rows())))
    assert sorted_rows(row[:-2] for row in rows) == sorted_rows(odd_docs)


def test_empty_corpus(no_docs):
    assert assign_shards(no_docs, 4).collect() == []


def test_shards_are_written_in_slot_order(spark, tmp_path, many_partitions):
    write_shards(
        assign_shards(spark.range(100), 3, order=["id"]), str(tmp_path / "out")
    )
    files = sorted((tmp_path / "out" / "shard=0").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(34))


def test_assigns_shards_to_supplied_documents(spark, small_dir, supplied_rows):
    rows = shuffled_shards(spark, small_dir).collect()
    assert places(rows, 40) == list(range(len(supplied_rows)))
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows")
        for doc_id, text in supplied_rows
    ]
    assert sorted_rows(row[:4] for row in rows) == sorted_rows(expected)
