"""Test token alignment against a reference that runs both tokenizers on each full text."""

import hashlib
import re
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from meterwise.llm.alignment import (
    align_tokens,
    count_links,
    explode_groups,
    score_alignments,
    find_group_terminals,
)
from meterwise.llm.queries import token_alignments
from meterwise.llm.sentence_pieces import PieceEncoder
from meterwise.llm.tokenization import default_vocabulary_path
from meterwise.runtime import store
from tests.llm import brute_force
from tests.llm.made_up import (
    create_corpus_df,
    sorted_rows,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import physical_plan

# Synthetic texts for which the two tokenizers are likely to produce different bytes.
EDGE_CASE_TEXTS = [
    " ",
    "a ",
    "  two  spaces  ",
    "<s> </s> <unk> <0x41>",
    "own ▁ mark",
    "▁",
    "日本語 текст",
    "�",
]


@pytest.fixture(scope="module")
def model_path():
    return default_vocabulary_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def piece_encoder(model_path):
    return PieceEncoder(Path(model_path).read_bytes())


@pytest.fixture(scope="module")
def groups_of(model_path):
    """Return a function that computes a text's alignment groups as (A token IDs, B token IDs, start, stop)."""
    a_tokenizer = brute_force.load_tokenizer()
    b_tokenizer = SentencePieceProcessor(model_file=model_path)
    a_tokenizer.encode_special_tokens = True

    def piece_to_bytes(piece: str) -> bytes:
        byte_match = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return (
            bytes.fromhex(byte_match[1])
            if byte_match
            else piece.replace("▁", " ").encode()
        )

    def compute_groups(text):
        b_ids = b_tokenizer.encode(text or "")
        b_bytes = [
            piece_to_bytes(b_tokenizer.id_to_piece(token_id)) for token_id in b_ids
        ]
        if not text or b"".join(b_bytes) != f" {text}".encode():
            return []
        encoded = a_tokenizer.encode(f" {text}", add_special_tokens=False)
        a_ids = encoded.ids
        # Byte-level tokens have one character per byte.
        a_index, b_index = (
            {end: i for i, end in enumerate(accumulate(map(len, tokens), initial=0))}
            for tokens in (encoded.tokens, b_bytes)
        )
        spans = pairwise(sorted(a_index.keys() & b_index.keys()))
        return [
            (
                a_ids[a_index[start] : a_index[stop]],
                b_ids[b_index[start] : b_index[stop]],
                start,
                stop,
            )
            for start, stop in spans
        ]

    return compute_groups


def expected_scores(compute_groups, rows):
    aligned = [(doc_id, compute_groups(text)) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b, *_ in groups)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_id, groups in aligned:
        links = [(a[-1], b[-1]) for a, b, *_ in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group[:2]) for group in groups
        )
        yield (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(counts[link] for link in links),
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        )


@settings(deadline=None, database=None)
@given(st.sets(st.integers(1, 40)), st.sets(st.integers(1, 40)))
def test_each_token_maps_to_next_shared_boundary(a_boundaries, b_boundaries):
    a_ends = sorted(a_boundaries | {41})
    b_ends = sorted(b_boundaries | {41})
    for ends, labels in zip(
        (a_ends, b_ends),
        find_group_terminals(np.array(a_ends), np.array(b_ends)),
        strict=True,
    ):
        expected = [
            min(boundary for boundary in {*a_ends} & {*b_ends} if boundary >= end)
            for end in ends
        ]
        assert [a_ends[label] for label in labels] == expected


def test_million_staggered_tokens_form_one_group():
    a_ends = np.arange(2, 1_000_001, 2)
    assert set(
        np.concatenate(find_group_terminals(a_ends, np.append(a_ends - 1, 1_000_000)))
    ) == {len(a_ends) - 1}


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*" \t\n▁.é", "  ", "word"]) | st.text(max_size=3)
        ).map("".join)
    )
)
def test_per_word_encoding_matches_sentencepiece(piece_encoder, texts):
    ids, offsets = piece_encoder.encode_flat(
        pa.array([text and f" {text}" for text in texts], pa.string())
    )
    actual = [ids[start:stop].tolist() for start, stop in pairwise(offsets)]
    assert actual == [piece_encoder.processor.encode(text) for text in texts]


def test_edge_cases_match_reference(spark, groups_of):
    rows = [*make_edge_case_rows(), *enumerate(EDGE_CASE_TEXTS, 100)]
    aligned_df = store(
        align_tokens(with_clashing_columns(create_corpus_df(spark, rows)))
    )
    assert sorted_rows(
        score_alignments(aligned_df, count_links(aligned_df))
    ) == sorted_rows(expected_scores(groups_of, rows))
    expected_groups = [
        (doc_id, i, *group)
        for doc_id, text in rows
        for i, group in enumerate(groups_of(text))
    ]
    assert sorted_rows(explode_groups(aligned_df)) == sorted_rows(expected_groups)


def test_texts_that_do_not_round_trip_have_no_tokens(spark):
    aligned_df = align_tokens(
        create_corpus_df(spark, [(1, None), (2, ""), (3, "own ▁ mark")])
    )
    expected = [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in (1, 2, 3)]
    assert (
        sorted_rows(score_alignments(aligned_df, count_links(aligned_df))) == expected
    )
    assert explode_groups(aligned_df).collect() == []


def test_scores_with_link_counts_from_another_corpus(spark):
    counts_df = count_links(align_tokens(create_corpus_df(spark, [(1, "the the the")])))
    score = score_alignments(
        align_tokens(create_corpus_df(spark, [(2, "the cat")])), counts_df
    ).first()
    assert (score.n_links, score.n_best, score.count_sum) == (2, 1, 3)


def test_plan_has_no_shuffle(odd_docs):
    assert "Exchange" not in physical_plan(align_tokens(odd_docs))


def test_empty_corpus(no_docs):
    aligned_df = align_tokens(no_docs)
    assert score_alignments(aligned_df, count_links(aligned_df)).collect() == []


def test_sample_dataset_matches_reference(spark, small_dir, supplied_rows, groups_of):
    assert sorted_rows(token_alignments(spark, small_dir)) == sorted_rows(
        expected_scores(groups_of, supplied_rows)
    )
