"""Test that winnowing flags the same words as exhaustive n-gram matching, with both broadcast and shuffle joins."""

import random

import numpy as np
import pytest

from meterwise.llm import decontamination, winnowing
from meterwise.llm.decontamination import (
    BROADCAST_BYTES,
    drop_contaminated,
    find_contamination,
)
from meterwise.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination
from meterwise.llm.winnowing import ItemIndex, WinnowingConfig, Words
from tests.llm import brute_force
from tests.llm.made_up import (
    create_corpus_df,
    sorted_rows,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support import table

BENCHMARK_ITEMS = [
    (9, generate_text(43, 3)),
    (10, " ".join(words(43, 3)[5:20]).upper()),
    (10, " ".join(words(40_000, 36)[-10:])),
    (11, "two, words!"),
    (None, "one"),
    (12, None),
    (13, "..."),
    (14, " ".join(words(50, 99)[:9] + ["differs"])),
]
PARAMETRIZE_JOIN_STRATEGY = pytest.mark.parametrize(
    "limit", [BROADCAST_BYTES, -1], ids=["broadcast", "shuffle"]
)


def create_benchmark_df(spark, items):
    return with_clashing_columns(table(spark, items, "item_id long, text string"))


@pytest.mark.parametrize(
    "rule",
    [
        WinnowingConfig(),
        WinnowingConfig(6, 2),
        WinnowingConfig(4, 4),
        WinnowingConfig(5, 1),
    ],
)
def test_small_vocabulary_matches_reference(monkeypatch, rule):
    monkeypatch.setattr(winnowing, "_HITS_AT_ONCE", 40)
    rng = random.Random(5)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(60)]
    items = [
        " ".join(rng.choices("ab", k=length)) for length in (0, 7, 9, 10, 11, 25, 40)
    ]
    index = ItemIndex([item.encode() for item in items], rule)
    for text, overlap in zip(
        texts,
        index.overlaps(index.read([text.encode() for text in texts])),
        strict=True,
    ):
        positions = {
            i
            for start, stop in zip(overlap.starts, overlap.stops, strict=True)
            for i in range(start, stop)
        }
        assert (sorted(map(str, overlap.items)), positions) == brute_force.quotes(
            text, enumerate(items), rule.window
        )


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        winnowing,
        "gram_hashes",
        lambda codes, width: np.zeros(len(codes) - width + 1, np.uint64),
    )
    index = ItemIndex([b"a b c d"], WinnowingConfig(4, 2))
    overlaps = index.overlaps(index.read([b"a b x d", b"x a b c d", b"x y z x"]))
    assert [
        (overlap.starts.tolist(), overlap.stops.tolist()) for overlap in overlaps
    ] == [([], []), ([1], [5]), ([], [])]


@pytest.mark.parametrize("items", [10, 5000])
def test_comparison_count_is_constant_when_items_share_a_template(monkeypatch, items):
    template = "a b c d e f g h i"
    index = ItemIndex(
        [f"{template} own{i}".encode() for i in range(items)], WinnowingConfig()
    )
    comparisons, original_agree = [], winnowing._agree
    monkeypatch.setattr(
        winnowing,
        "_agree",
        lambda *args: comparisons.extend(args[1]) or original_agree(*args),
    )
    overlaps = index.overlaps(
        index.read(
            [f"x {template} y z".encode()] * 100 + [f"x {template} own7".encode()]
        )
    )
    assert [overlap.items.tolist() for overlap in overlaps] == [[]] * 100 + [
        [7]
    ] and len(comparisons) == 1


def test_fingerprint_density_is_about_one_third():
    fingerprints, _ = WinnowingConfig().fingerprints(
        Words.of([generate_text(9000, 1).encode()])
    )
    assert len(fingerprints) == pytest.approx(3000, rel=0.05)


def test_match_requires_ten_consecutive_words(spark):
    item = [f"w{i}" for i in range(30)]
    rows = [
        (1, "x " + "-".join(item[3:13]) + " y"),
        (2, " ".join(item[:9] + ["x"] + item[10:19])),
        (3, item[19]),
    ]
    result_df = find_contamination(
        create_corpus_df(spark, rows, 1),
        create_benchmark_df(spark, [(7, " ".join(item))]),
    )
    assert sorted_rows(result_df) == [
        (1, 12, ["7"], [(1, 10)]),
        (2, 19, [], []),
        (3, 1, [], []),
    ]


@PARAMETRIZE_JOIN_STRATEGY
def test_edge_cases_match_reference(spark, odd_docs, limit):
    rows = find_contamination(
        odd_docs, create_benchmark_df(spark, BENCHMARK_ITEMS), broadcast_bytes=limit
    ).collect()
    actual = [
        (*row[:3], [start + i for start, length in row.spans for i in range(length)])
        for row in rows
    ]
    expected = []
    for doc_id, text in make_edge_case_rows():
        item_ids, positions = brute_force.quotes(text, BENCHMARK_ITEMS)
        expected.append(
            (doc_id, len(brute_force.words(text)), item_ids, sorted(positions))
        )
    assert sorted_rows(actual) == sorted_rows(expected)


def test_shared_template_does_not_cause_join_explosion(spark):
    template = [f"t{i}" for i in range(30)]
    items = [(str(i), " ".join([*template, f"own{i}"])) for i in range(200)]
    docs_df = create_corpus_df(
        spark,
        [
            (1, " ".join([*template[:9], "x", *template[9:18]])),
            (2, " ".join(["x", *template])),
        ],
    )
    benchmark_df = table(spark, items, "item_id string, text string")
    matches = {
        row.doc_id: row.quotes
        for row in decontamination._with_benchmark_matches(
            docs_df, benchmark_df, WinnowingConfig()
        ).collect()
    }
    assert matches[1] is None and len(matches[2]) <= 200 + 21
    expected = [(1, 19, [], []), (2, 31, sorted(dict(items)), [(1, 30)])]
    assert (
        sorted_rows(find_contamination(docs_df, benchmark_df, broadcast_bytes=-1))
        == expected
    )


@PARAMETRIZE_JOIN_STRATEGY
def test_preserves_uncontaminated_rows(spark, odd_docs, limit):
    clean_df = drop_contaminated(
        odd_docs, create_benchmark_df(spark, BENCHMARK_ITEMS), broadcast_bytes=limit
    )
    assert clean_df.dtypes == odd_docs.dtypes
    assert sorted_rows(clean_df) == sorted_rows(
        row for row in odd_docs.collect() if row.doc_id not in (3, 34, 35, 36, 38, 39)
    )


@PARAMETRIZE_JOIN_STRATEGY
def test_empty_tables(spark, odd_docs, no_docs, limit):
    assert (
        find_contamination(
            no_docs, create_benchmark_df(spark, BENCHMARK_ITEMS), broadcast_bytes=limit
        ).collect()
        == []
    )
    assert drop_contaminated(
        odd_docs, create_benchmark_df(spark, []), broadcast_bytes=limit
    ).count() == len(make_edge_case_rows())


def test_sample_dataset_matches_sql(spark, medium_dir):
    actual = benchmark_contamination(spark, medium_dir).collect()
    assert any(row.contaminated for row in actual)
    assert sorted_rows(actual) == sorted_rows(
        brute_force.run_sql(medium_dir, BENCHMARK_CONTAMINATION_SQL)
    )
