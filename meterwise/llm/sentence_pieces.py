"""Encode texts as token ids with a SentencePiece model that prepends a space (the dummy prefix) to every text.

If no piece in the vocabulary crosses a word boundary, texts are split into words and each distinct word is encoded
once.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from meterwise.llm.arrays import sizes_to_bounds, flatten, text_slices, unflatten
from meterwise.llm.tokenization import ID_TYPE, pack_ids, unpack_ids
from meterwise.runtime import register_module_by_value

register_module_by_value(__name__)

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"


class PieceEncoder:
    """Encoder that produces the same ids as ``sentencepiece``, for texts that already include the dummy prefix."""

    def __init__(self, model_proto: bytes):
        self.processor = SentencePieceProcessor(model_proto=model_proto)
        self.spelt = [
            self._spelling(token_id)
            for token_id in range(self.processor.get_piece_size())
        ]
        self.keeps_words_apart = not any(
            b" " in token_bytes.lstrip(b" ") for token_bytes in self.spelt
        )

    def _spelling(self, token_id: int) -> bytes:
        piece = self.processor.id_to_piece(token_id)
        if self.processor.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(_SPACE_MARK, " ").encode()

    def spellings(self) -> pa.Array:
        """Return the bytes of each token, indexed by token id."""
        return pa.array(self.spelt, pa.large_binary())

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        unprefixed = pc.utf8_slice_codeunits(
            parts.cast(pa.large_string()), 1
        ).to_pylist()
        encoded = self.processor.encode(unprefixed, num_threads=1)
        return pack_ids(
            np.fromiter(chain.from_iterable(encoded), ID_TYPE),
            sizes_to_bounds(list(map(len, encoded))),
        )

    def encode_flat(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text's ids.

        Each text must be empty, or a space followed by at least one more character.
        """
        data, bounds = flatten(texts)
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[bounds] = True
        is_split_point = is_text_boundary.copy()
        if self.keeps_words_apart:
            ends_word = (data[:-1] != 0x20) & (data[:-1] != _SPACE_MARK.encode()[-1])
            # Keep a text's trailing space with the preceding word, since the model adds no prefix to empty input.
            is_split_point[1:-1] |= (
                ends_word & (data[1:] == 0x20) & ~is_text_boundary[2:]
            )
        split_points = np.flatnonzero(is_split_point)
        parts = unflatten(data, split_points).dictionary_encode()
        encoded = [
            self._encode_parts(parts.dictionary[rows])
            for rows in text_slices(parts.dictionary, 1 << 18)
        ]
        ids, starts = unpack_ids(
            pa.chunked_array(encoded, pa.large_binary())
            .combine_chunks()
            .take(parts.indices)
        )
        return ids, starts[np.searchsorted(split_points, bounds)]
