"""Test collocation mining against in-memory and SQL reference implementations."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterwise.llm import phrase_counts
from meterwise.llm.collocations import (
    mine_collocations,
    score_phrases,
    get_top_collocations,
    with_neighbour_counts,
)
from meterwise.llm.phrase_counts import count_phrases
from meterwise.llm.queries import STRONGEST_COLLOCATIONS_SQL, strongest_collocations
from tests.llm import brute_force
from tests.llm.made_up import (
    create_corpus_df,
    sorted_rows,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import physical_plan, table

COUNTS_SCHEMA = "lang string, phrase string, count long"


def reference_ngram_counts(rows, max_words: int) -> Counter:
    """Count occurrences of each (language, n-gram) pair. The empty n-gram holds the language's total word count."""
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", brute_force.ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                stops = range(start, min(start + max_words, len(words)) + 1)
                counts.update(
                    ("und" if lang is None else lang, tuple(words[start:stop]))
                    for stop in stops
                )
    return counts


def reference_collocations(rows, max_words: int, min_count: int):
    counts = reference_ngram_counts(rows, max_words)
    max_extension_counts = Counter()
    candidates = [
        (lang, words, count)
        for (lang, words), count in counts.items()
        if words[1:] and count >= min_count
    ]
    for lang, words, count in candidates:
        for subphrase in {
            words[start:stop] for stop in range(len(words) + 1) for start in range(stop)
        } - {words}:
            max_extension_counts[lang, subphrase] = max(
                max_extension_counts[lang, subphrase], count
            )
    for lang, words, count in candidates:
        splits = [
            (i, counts[lang, words[:i]], counts[lang, words[i:]])
            for i in range(1, len(words))
        ]
        weakest_split = min(
            (1_000_000 * count**2 // (left * right), i, left, right)
            for i, left, right in splits
        )
        extension_count = max_extension_counts[lang, words]
        yield lang, " ".join(words), len(words), count, counts[
            lang, ()
        ], *weakest_split, extension_count, 2 * extension_count >= count


@pytest.fixture
def tiny_pieces_of_work(spark, many_partitions, monkeypatch):
    """Lower size limits so a small corpus needs multiple passes, blocks per text, and ranges and batches per word."""
    monkeypatch.setattr(phrase_counts, "BLOCK_WORDS", 7000)
    monkeypatch.setattr(phrase_counts, "BUCKET_TEXT_BYTES", 10_000)
    monkeypatch.setattr(phrase_counts, "FAN_OUT", 4)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("max_words, min_count", [(3, 3), (4, 2)])
def test_edge_cases_match_reference(spark, tiny_pieces_of_work, max_words, min_count):
    # Synthetic words that are prefixes or suffixes of one another, some with characters that sort before a space.
    rng = random.Random(3)
    tokens = [
        "a",
        "A",
        "a\x01",
        "\x01a",
        "\0",
        "ab",
        "é",
        "É",
        "\U0001f600",
        ".",
        "\t",
        "\v",
    ]
    texts = [text for _, text in make_edge_case_rows()] + [
        " ".join(rng.choices(tokens, k=400)) for _ in range(12)
    ]
    rows = [
        (["en", None, "und", "", "a b\n"][i % 5], text) for i, text in enumerate(texts)
    ]
    docs_df = with_clashing_columns(
        table(spark, rows, "lang string, text string")
    ).withColumn("phrase", F.lit(1))
    expected = sorted_rows(reference_collocations(rows, max_words, min_count))
    assert sorted_rows(mine_collocations(docs_df, max_words, min_count)) == expected
    assert {row[-1] for row in expected} == {True, False}


def test_counts_overlapping_phrases_within_punctuation_and_document_boundaries(spark):
    counts_df = count_phrases(
        create_corpus_df(spark, [(1, "Go go\tGO, go"), (1, "go")], 1), min_count=1
    )
    assert sorted_rows(counts_df) == sorted_rows(
        ("und", " ".join(["go"] * i), n) for i, n in enumerate([5, 5, 2, 1])
    )


def test_skewed_first_word_spans_range_partitions(spark, tiny_pieces_of_work):
    rows = [("en", f"hot pair w{i % 300} " * (1 + i % 3)) for i in range(900)]
    result_df = mine_collocations(
        table(spark, rows, "lang string, text string"), min_count=2
    )
    assert sorted_rows(result_df) == sorted_rows(reference_collocations(rows, 3, 2))


def test_later_passes_run_in_balanced_batches(spark, monkeypatch):
    rows = [("en", generate_text(400, seed)) for seed in range(10)]
    monkeypatch.setattr(phrase_counts, "FAN_OUT", 3)
    monkeypatch.setattr(
        phrase_counts, "BUCKET_TEXT_BYTES", sum(len(text) for _, text in rows) // 20
    )
    batches = []
    original_store = phrase_counts.store_and_release
    monkeypatch.setattr(
        phrase_counts,
        "store_and_release",
        lambda df: batches.append(original_store(df)) or batches[-1],
    )
    counts_df = count_phrases(
        table(spark, rows, "lang string, text string"), min_count=1
    )
    expected = [
        (lang, " ".join(words), count)
        for (lang, words), count in reference_ngram_counts(rows, 3).items()
    ]
    assert sorted_rows(counts_df) == sorted_rows(expected)
    assert [df.count() for df in batches] == pytest.approx(
        [len(expected) / 3] * 3, rel=0.1
    )


def test_scores_are_exact_beyond_64_bits(spark):
    large_count = 10**15
    rows = [
        ("en", "", 3 * large_count),
        ("en", "a", large_count),
        ("en", "b", large_count + 1),
        ("en", "a b", large_count),
    ]
    assert score_phrases(table(spark, rows, COUNTS_SCHEMA)).first().score == 999_999


def test_ranks_by_score_then_count_then_byte_order(spark):
    texts = ["z y"] * 3 + ["～ x", "\U0001f600 w", "b c", "one two three"] * 2 + ["b"]
    ranked_df = get_top_collocations(
        mine_collocations(create_corpus_df(spark, enumerate(texts)), min_count=2), 4
    ).orderBy("rank")
    assert [row.phrase for row in ranked_df.collect()] == [
        "z y",
        "one two three",
        "～ x",
        "\U0001f600 w",
    ]


def test_neighbour_counts_use_range_partitioning_without_hashing(spark):
    plan = physical_plan(
        with_neighbour_counts(
            table(spark, [("en", "", 1), ("en", "a", 1)], COUNTS_SCHEMA)
        )
    )
    assert "rangepartitioning" in plan and "hash" not in plan.lower()


def test_empty_corpus(no_docs):
    assert get_top_collocations(mine_collocations(no_docs), 10).collect() == []


def test_sample_dataset_matches_sql(spark, medium_dir):
    expected = sorted_rows(brute_force.run_sql(medium_dir, STRONGEST_COLLOCATIONS_SQL))
    assert (
        len(expected) > 100
        and sorted_rows(strongest_collocations(spark, medium_dir)) == expected
    )
