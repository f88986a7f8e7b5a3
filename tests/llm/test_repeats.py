"""Test suffix sorting and duplicate span removal against brute-force reference implementations."""

import hashlib
import os
import random

import pyarrow as pa
import pytest

from meterwise.llm import repeats
from meterwise.llm.bwt import sort_suffixes
from meterwise.llm.queries import repeated_passages
from meterwise.llm.repeats import remove_repeats
from meterwise.llm.task_files import private_folder
from tests.llm import brute_force
from tests.llm.made_up import (
    create_corpus_df,
    sorted_rows,
    make_edge_case_rows,
    generate_text,
)


def collect_results_by_doc(df) -> dict:
    rows = df.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {
        row.doc_id: (
            row.n_bytes,
            [tuple(span) for span in row.removed],
            bytes(row.kept),
        )
        for row in rows
    }


@pytest.mark.parametrize("block_rows", [1, 5, 1000])
@pytest.mark.parametrize("seed", range(8))
def test_suffix_and_lcp_arrays_match_brute_force(tmp_path, seed, block_rows):
    rng = random.Random(seed)
    alphabet = b"a\0\xf4b"[: 1 + seed % 4]
    min_length = rng.choice([0, 3])
    strings = [
        bytes(rng.choices(alphabet, k=rng.randint(0, 14)))
        for _ in range(rng.randint(1, 10))
    ]
    with private_folder(str(tmp_path)) as temp_dir:
        actual = sort_suffixes(pa.array(strings), min_length, temp_dir, block_rows)

    suffixes = sorted(
        string[start:] for string in strings for start in range(len(string) + 1)
    )
    lcp_array = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *suffixes], suffixes, strict=False)
    ]
    expected = [
        pair
        for pair in zip(suffixes, lcp_array, strict=True)
        if len(pair[0]) >= min_length
    ]
    assert [
        (strings[i][start:], lcp) for i, start, lcp in zip(*actual, strict=True)
    ] == expected


def test_lcp_lengths_above_255_do_not_overflow(tmp_path):
    with private_folder(str(tmp_path)) as temp_dir:
        actual = sort_suffixes(pa.array([b"x" * 300, b"x" * 299 + b"y"]), 300, temp_dir)
    assert actual.common.tolist() == [299, 299]


def test_removes_known_duplicate_spans(spark):
    rows = [
        (2, "--abcde--"),
        (1, "abcdX bcde"),
        (3, "ababababab"),
        (4, "ab"),
        (5, "cd"),
        (6, "ééé"),
    ]
    assert collect_results_by_doc(
        remove_repeats(create_corpus_df(spark, rows), window=4)
    ) == {
        1: (10, [], b"abcdX bcde"),
        2: (9, [(2, 5)], b"----"),
        3: (10, [(2, 8)], b"ab"),
        4: (2, [], b"ab"),
        5: (2, [], b"cd"),
        6: (6, [(2, 4)], "é".encode()),
    }


@pytest.mark.parametrize("window, crowd", [(100, 1000), (100, 3), (12, 20), (1, 50)])
def test_overlapping_passages_and_skewed_anchors(
    spark, tmp_path, many_partitions, window, crowd
):
    rng = random.Random(window)
    source = generate_text(150, 1)
    passages = [
        source[slice(*sorted(rng.sample(range(len(source)), 2)))] for _ in range(60)
    ]
    rows = [
        (i * 7 % 60, generate_text(5, i) + passage + "ha " * (i % 50))
        for i, passage in enumerate(passages)
    ]
    (tmp_path / "not ours").write_text("stays")
    result_df = remove_repeats(
        create_corpus_df(spark, rows), window, crowd, str(tmp_path)
    )
    assert collect_results_by_doc(result_df) == brute_force.remove_duplicate_spans(
        rows, window
    )
    assert os.listdir(tmp_path) == ["not ours"]


def test_memory_budget_controls_number_of_on_disk_collections(spark, monkeypatch):
    source = generate_text(3000, 2)
    collection_count = spark.sparkContext.accumulator(0)
    rows = [(i, source[37 * i : 37 * i + 200]) for i in range(400)]
    monkeypatch.setattr(
        repeats,
        "private_folder",
        lambda parent: collection_count.add(1) or private_folder(parent),
    )
    counts = []
    for budget in (1 << 20, 1):
        collection_count.value = 0
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
        try:
            actual = collect_results_by_doc(
                remove_repeats(
                    create_corpus_df(spark, rows), 20, crowd=12, collection_bytes=budget
                )
            )
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        assert actual == brute_force.remove_duplicate_spans(rows, 20)
        counts.append(collection_count.value)
    assert 0 < counts[0] <= 8 < counts[1]


def test_edge_case_rows_match_brute_force(odd_docs):
    assert collect_results_by_doc(
        remove_repeats(odd_docs)
    ) == brute_force.remove_duplicate_spans(make_edge_case_rows(), 100)


def test_empty_corpus(no_docs):
    assert remove_repeats(no_docs).collect() == []


def test_supplied_documents_match_brute_force(spark, small_dir, supplied_rows):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (size, spans, deduplicated) in brute_force.remove_duplicate_spans(
            supplied_rows, 100
        ).items()
    ]
    assert sorted_rows(repeated_passages(spark, small_dir)) == sorted_rows(expected)
