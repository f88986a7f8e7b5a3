"""Encode text to token ids using a ``tokenizers`` vocabulary file.

For a plain byte-level BPE vocabulary, ``tiktoken`` produces the same ids over three times as fast, so it is loaded with
the file's tokens and used instead. Tokens in such a vocabulary never extend past the end of a word, so texts are split
at word boundaries and each distinct word is encoded once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from meterwise.llm.arrays import sizes_to_bounds, flatten, text_slices, unflatten
from meterwise.llm.tables import DOC_ID, TEXT
from meterwise.runtime import register_module_by_value

register_module_by_value(__name__)

ID_TYPE = np.dtype("<u4")

# The pattern that byte-level tokenizers use to split text before applying BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that a byte-level vocabulary maps to the same code point. The rest map to code points starting at U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# tiktoken uses excessive time or stack space on very long words or whitespace runs.
_MAX_RUN_LENGTH = 1000

# Bytes of text per encoding batch. Words repeated within a batch are encoded only once.
ENCODE_BATCH_BYTES = 1 << 22


def default_vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a vocabulary file in the ``TOKENIZER_DIR`` directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {name}, or pass a vocabulary file"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the ids between each pair of consecutive offsets into a byte string of ``ID_TYPE`` values."""
    return unflatten(
        ids.astype(ID_TYPE, copy=False).view(np.uint8), offsets * ID_TYPE.itemsize
    )


def unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``pack_ids`` into flat ids and offsets."""
    data, offsets = flatten(packed)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def _merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless the vocabulary is a plain byte-level BPE with ids in merge order."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(not token["special"] or token["rstrip"] for token in spec["added_tokens"]),
        *(
            token["content"].split() != [token["content"]]
            for token in spec["added_tokens"]
        ),
    ]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or "merges" not in model
        or any(unsupported_options)
    ):
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    remapped = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    char_to_byte = {chr(b): b for b in _VISIBLE_BYTES} | {
        chr(0x100 + i): b for i, b in enumerate(remapped)
    }
    vocab = model["vocab"]
    if not char_to_byte.keys() <= vocab.keys() or np.any(
        np.diff([vocab[token] for token in merged_tokens]) <= 0
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged_tokens]
    }


def _has_long_run(text: bytes) -> bool:
    is_space = np.frombuffer(text, np.uint8) <= 0x20
    run_ends = np.flatnonzero(is_space[1:] != is_space[:-1])
    return np.diff(run_ends, prepend=-1, append=len(text) - 1).max() > _MAX_RUN_LENGTH


def _is_visible(data: np.ndarray) -> np.ndarray:
    return (data > 0x20) & (data < 0x7F)


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data >= 0x09) & (data <= 0x0D)


class Encoder:
    """Encodes text to the same ids as ``tokenizers``, without adding special tokens.

    A special token's string in the input is encoded as that token, or as ordinary text if ``spell_out_specials``.
    """

    def __init__(self, vocabulary_json: str, spell_out_specials: bool = False):
        self.vocabulary_json = vocabulary_json
        self.spell_out_specials = spell_out_specials
        spec = json.loads(vocabulary_json)
        self.specials = (
            []
            if spell_out_specials
            else [token["content"] for token in spec["added_tokens"]]
        )
        ranks = _merge_ranks(spec)
        self.fast = ranks and tiktoken.Encoding(
            "own",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self.general: Tokenizer | None = None
        if ranks:
            self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
            self.token_bytes[list(ranks.values())] = list(map(len, ranks))

    def _general_ids(self, text: str) -> list[int]:
        if self.general is None:
            self.general = Tokenizer.from_str(self.vocabulary_json)
            self.general.encode_special_tokens = self.spell_out_specials
            self.general.no_truncation()
            self.general.no_padding()
        return self.general.encode(text, add_special_tokens=False).ids

    def _encode_apart(self, piece: bytes) -> bytes:
        has_special = any(special.encode() in piece for special in self.specials)
        use_fast_path = (
            self.fast
            and not has_special
            and not (len(piece) > _MAX_RUN_LENGTH and _has_long_run(piece))
        )
        encode = self.fast.encode_ordinary if use_fast_path else self._general_ids
        return np.array(encode(piece.decode()), ID_TYPE).tobytes()

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode the concatenated words in one call and return the packed ids of each.

        Each word must start with whitespace and end with a visible character, so that pre-tokenization separates them.
        """
        data, offsets = flatten(words)
        ids = np.array(self.fast.encode_ordinary(data.tobytes().decode()), ID_TYPE)
        return pack_ids(
            ids, np.searchsorted(sizes_to_bounds(self.token_bytes[ids]), offsets)
        )

    def _encode_parts(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece, packed as bytes."""
        data, offsets = flatten(pieces)
        is_word = (
            _is_space(data[offsets[:-1]])
            & _is_visible(data[offsets[1:] - 1])
            & (np.diff(offsets) <= _MAX_RUN_LENGTH)
        )
        is_word &= bool(self.fast)
        for special in self.specials:
            is_word &= ~pc.match_substring(pieces, special).to_numpy(
                zero_copy_only=False
            )
        words = pieces.filter(is_word)
        non_words = pieces.filter(~is_word).to_pylist()
        encoded_words = [
            self._encode_joined(words[rows]) for rows in text_slices(words)
        ]
        encoded = pa.concat_arrays(
            [
                *encoded_words,
                pa.array(map(self._encode_apart, non_words), pa.large_binary()),
            ]
        )
        return encoded.take(
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )

    def encode_flat(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text. Nulls are treated as empty."""
        data, offsets = flatten(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.fast:
            # The pattern always splits between a visible ASCII character and whitespace, and it has no lookbehind.
            is_boundary[1:-1] = _is_visible(data[:-1]) & _is_space(data[1:])
        is_boundary[offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = unflatten(data, piece_offsets).dictionary_encode()
        ids, token_offsets = unpack_ids(
            self._encode_parts(pieces.dictionary).take(pieces.indices)
        )
        return ids, token_offsets[np.searchsorted(piece_offsets, offsets)]

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. Larger batches benefit more from word deduplication."""
        ids, offsets = self.encode_flat(texts)
        return [ids[start:stop] for start, stop in pairwise(offsets)]

    def encode(self, text: bytes) -> np.ndarray:
        return self.encode_all(pa.array([text]))[0]

    def spellings(self) -> pa.Array:
        """Return the decoded bytes of each non-special token, indexed by token id."""
        if not self.fast:
            raise ValueError(
                "Only the tokens of a plain byte-level BPE vocabulary stand for known bytes"
            )
        decoded = (
            size and self.fast.decode_single_token_bytes(i)
            for i, size in enumerate(self.token_bytes)
        )
        return pa.array([token or b"" for token in decoded], pa.large_binary())


def tokenize_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield each document's id and its token ids, with ``eos_id`` appended."""
    for batch in batches:
        for rows in text_slices(batch[TEXT], ENCODE_BATCH_BYTES):
            for doc_id, ids in zip(
                batch[DOC_ID][rows].to_pylist(),
                encoder.encode_all(batch[TEXT][rows]),
                strict=True,
            ):
                yield doc_id, np.append(ids, ID_TYPE.type(eos_id))
