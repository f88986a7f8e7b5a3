"""Test that best-fit packing is lossless, splits only oversized documents and uses a near-minimal sequence count."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterwise.llm import best_fit as packer
from meterwise.llm.best_fit import BestFitConfig, best_fit_decreasing, pack_best_fit
from meterwise.llm.queries import best_fit_pieces
from tests.llm import brute_force
from tests.llm.made_up import create_corpus_df, make_edge_case_rows
from tests.support import as_pandas


@pytest.fixture(scope="module")
def tokenizer():
    return brute_force.load_tokenizer()


def reference_best_fit(sizes, capacity) -> list[int]:
    """Return the sorted bin loads produced by best-fit decreasing."""
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max(
            (load for load in loads if load + size <= capacity), default=None
        )
        if best_load is None:
            loads.append(size)
        else:
            loads[loads.index(best_load)] += size
    return sorted(loads)


def expected_pieces(tokenizer, rows, capacity):
    """Yield (document ID, piece index, start offset, token IDs) for each piece."""
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        start = 0
        for piece_index in range(math.ceil(len(ids) / capacity)):
            length = capacity if piece_index else len(ids) % capacity or capacity
            yield doc_id, piece_index, start, tuple(ids[start : start + length])
            start += length


def create_corpus_with_lengths(spark, lengths, num_partitions):
    """Create synthetic documents with exactly the given token counts, including the EOS token."""
    return create_corpus_df(
        spark,
        [(i, " a" * (length - 1)) for i, length in enumerate(lengths)],
        num_partitions,
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)))
def test_best_fit_decreasing_matches_reference(sizes):
    bins = best_fit_decreasing(sizes, 20)
    assert sorted(item for members in bins for item in members) == list(
        range(len(sizes))
    )
    assert sorted(
        sum(sizes[item] for item in members) for members in bins
    ) == reference_best_fit(sizes, 20)


@pytest.mark.parametrize(
    "rule",
    [
        BestFitConfig(),
        BestFitConfig(128, 0.1, window_tokens=1000, fan_in=2, carried_bins=2),
    ],
)
def test_edge_cases_round_trip(odd_docs, tokenizer, rule):
    sequences = pack_best_fit(odd_docs.repartition(5), rule=rule).collect()
    actual = Counter()
    for sequence in sequences:
        ids, lengths = np.frombuffer(sequence.ids, "<u4").tolist(), [
            piece.length for piece in sequence.pieces
        ]
        assert [piece.offset for piece in sequence.pieces] == np.cumsum(
            [0, *lengths[:-1]]
        ).tolist()
        assert sum(lengths) == len(ids) <= rule.capacity
        actual.update(
            (*source, tuple(ids[offset : offset + length]))
            for *source, length, offset in sequence.pieces
        )
    assert actual == Counter(
        expected_pieces(tokenizer, make_edge_case_rows(), rule.capacity)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_splits_only_documents_over_capacity(spark):
    sequences_df = pack_best_fit(
        create_corpus_with_lengths(spark, [10, 11, 20], 1), rule=BestFitConfig(10)
    )
    pieces = sorted(
        piece[:4] for sequence in sequences_df.collect() for piece in sequence.pieces
    )
    assert pieces == [
        (0, 0, 0, 10),
        (1, 0, 0, 1),
        (1, 1, 1, 10),
        (2, 0, 0, 10),
        (2, 1, 10, 10),
    ]


def test_tree_merge_combines_underfull_bins_across_partitions(spark):
    (sequence,) = pack_best_fit(
        create_corpus_with_lengths(spark, [10] * 9, 9),
        rule=BestFitConfig(100, fan_in=2),
    ).collect()
    assert [piece.offset for piece in sequence.pieces] == list(range(0, 90, 10))


def test_task_size_is_bounded_when_all_bins_are_underfull(spark, monkeypatch):
    merge_level = packer._merge_level
    carried_counts = []

    def spy_merge_level(underfull_df, rule):
        carried_counts.extend(
            row["count"] for row in underfull_df.groupBy("node").count().collect()
        )
        return merge_level(underfull_df, rule)

    monkeypatch.setattr(packer, "_merge_level", spy_merge_level)
    docs_df = create_corpus_with_lengths(spark, [60] * 400, 4).union(
        create_corpus_with_lengths(spark, [40], 1)
    )
    assert (
        pack_best_fit(
            docs_df, rule=BestFitConfig(100, fan_in=2, carried_bins=3)
        ).count()
        == 400
    )
    assert max(carried_counts) == 3


def test_sequence_count_is_near_optimal_across_partitions_and_windows(spark):
    rng = random.Random(5)
    lengths = [min(math.ceil(rng.lognormvariate(3.5, 1)), 256) for _ in range(6000)]
    config = BestFitConfig(256, window_tokens=50_000, fan_in=3)
    assert (
        pack_best_fit(
            create_corpus_with_lengths(spark, lengths, 8), rule=config
        ).count()
        <= 1.005 * sum(lengths) / 256
    )


def test_empty_corpus(no_docs):
    assert pack_best_fit(no_docs).collect() == []


def test_sample_dataset_matches_reference(spark, small_dir, supplied_rows, tokenizer):
    pieces = as_pandas(best_fit_pieces(spark, small_dir))
    expected = expected_pieces(tokenizer, supplied_rows, 2048)
    digests = [
        (*source, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for *source, ids in expected
    ]
    assert sorted(row[:5] for row in pieces.itertuples(index=False)) == sorted(digests)
    assert sorted(pieces.groupby("sequence_id").length.sum()) == reference_best_fit(
        pieces.length, 2048
    )
