"""Test that sequence packing preserves all tokens, respects the Harmonic size classes and needs little padding."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterwise.llm.packing import HarmonicConfig, pack_documents
from meterwise.llm.queries import packed_pieces
from meterwise.llm.tokenization import Encoder, default_vocabulary_path
from tests.llm import brute_force
from tests.llm.made_up import create_corpus_df, make_edge_case_rows
from tests.support import as_pandas, physical_plan


@pytest.fixture(scope="module")
def tokenizer():
    return brute_force.load_tokenizer()


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(default_vocabulary_path()).read_text(encoding="utf-8"))


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([" ", "  ", "\n", " ", "'s", "12", "<|endoftext|>"]) | st.text()
    ).map("".join)
)
def test_fast_encoder_matches_reference(encoder, tokenizer, text):
    assert encoder.fast
    assert [*encoder.encode(text.encode()), 1] == encode_with_eos(tokenizer, text)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from([*" \t\r\n\v\f\xa0\u2003'.1é", "'s", "word"])).map(
            "".join
        )
    )
)
def test_batched_per_word_encoding_matches_reference(encoder, tokenizer, texts):
    encoded = encoder.encode_all(pa.array(texts, pa.string()))
    assert [[*ids, 1] for ids in encoded] == [
        encode_with_eos(tokenizer, text) for text in texts
    ]


def test_special_tokens_are_recognized_unless_encoded_as_plain_text(encoder):
    assert encoder.encode(b"a <|endoftext|> b").tolist() == [64, 220, 50256, 275]
    plain_text_tokenizer = brute_force.load_tokenizer()
    plain_text_tokenizer.encode_special_tokens = True
    ids = Encoder(encoder.vocabulary_json, spell_out_specials=True).encode(
        b"a <|endoftext|> b"
    )
    assert 50256 not in ids and [*ids, 1] == encode_with_eos(
        plain_text_tokenizer, "a <|endoftext|> b"
    )


def test_encodes_very_long_character_runs(encoder, tokenizer):
    text = " " * 1_200_000 + "x" * 50_000
    assert [*encoder.encode(text.encode()), 1] == encode_with_eos(tokenizer, text)


def test_other_vocabulary_type_matches_reference():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = Encoder(Path(path).read_text(encoding="utf-8")).encode(b"Hello  World")
    assert [*encoded, 1] == encode_with_eos(
        brute_force.load_tokenizer(path), "Hello  World"
    )


@pytest.mark.parametrize(
    "tokens, piece",
    [
        (5000, (2048, 1)),
        (2010, (2010, 1)),
        (2000, (1024, 2)),
        (1024, (1024, 2)),
        (700, (682, 3)),
        (60, (60, 32)),
    ],
)
def test_next_piece_returns_expected_length_and_size_class(tokens, piece):
    assert HarmonicConfig().next_piece(tokens) == piece


@pytest.mark.parametrize(
    "rule",
    [
        HarmonicConfig(),
        HarmonicConfig(128, 6, 0.05),
        HarmonicConfig(512, 8, 1.0),
        HarmonicConfig(100, 1),
    ],
)
def test_edge_cases_round_trip_and_respect_size_classes(odd_docs, tokenizer, rule):
    sequences = pack_documents(odd_docs, rule=rule).collect()
    actual = Counter()
    for sequence in sequences:
        ids, lengths = np.frombuffer(sequence.ids, "<u4").tolist(), [
            piece.length for piece in sequence.pieces
        ]
        assert [piece.offset for piece in sequence.pieces] == np.cumsum(
            [0, *lengths[:-1]]
        ).tolist()
        assert 0 < min(lengths) and sum(lengths) == len(ids) <= rule.capacity
        if sequence.size_class < rule.classes:
            assert [rule.capacity // length for length in lengths] == [
                sequence.size_class
            ] * sequence.size_class
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            actual.update(
                (doc_id, doc_tokens, *indexed_token)
                for indexed_token in enumerate(ids[offset : offset + length], start)
            )
    documents = [
        (doc_id, encode_with_eos(tokenizer, text))
        for doc_id, text in make_edge_case_rows()
    ]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in documents
        for indexed_token in enumerate(ids)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_output_is_independent_of_row_order(spark):
    rows = make_edge_case_rows()[:30]
    assert (
        pack_documents(create_corpus_df(spark, rows, 1)).collect()
        == pack_documents(create_corpus_df(spark, rows[::-1], 1)).collect()
    )


def test_plan_has_no_shuffle(odd_docs):
    assert "Exchange" not in physical_plan(pack_documents(odd_docs))


def test_empty_corpus(no_docs):
    assert pack_documents(no_docs).collect() == []


def test_sample_dataset_round_trips_with_little_padding(
    spark, small_dir, supplied_rows, tokenizer
):
    pieces = as_pandas(packed_pieces(spark, small_dir))
    ids_by_doc = {
        doc_id: np.array(encode_with_eos(tokenizer, text), "<u4")
        for doc_id, text in supplied_rows
    }
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
    assert pieces.length.sum() > 0.98 * 2048 * pieces.sequence_id.nunique()
