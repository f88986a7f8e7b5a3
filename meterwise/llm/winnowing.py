"""Find passages shared between texts and reference items using winnowing (Schleimer, Wilkerson and Aiken 2003).

The minimum k-gram hash in each window of words is kept as its fingerprint. The choice depends only on the window, so
a window shared by a text and an item yields the same fingerprint at the same offset in both. Texts and items are
joined on fingerprint, and each hit is expanded to the windows that selected it. These candidates are compared word by
word with the deduplicated item windows, and items are looked up only for confirmed matches. Matching a template shared
by thousands of items therefore costs no more than matching a passage from a single item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from meterwise.llm.arrays import (
    sizes_to_bounds,
    gram_hashes,
    hash_words,
    merge_spans,
    plain_words,
    slice_by_size,
    concat_ranges,
)
from meterwise.runtime import register_module_by_value

register_module_by_value(__name__)

_HITS_AT_ONCE = 1 << 19


class Words(NamedTuple):
    """The concatenated words of several texts as 64-bit codes, with the boundary offsets of each text."""

    codes: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(
        texts: Sequence[bytes], encode: Callable[[list[bytes]], np.ndarray] = hash_words
    ) -> Words:
        encoded = [encode(plain_words(text)) for text in texts]
        return Words(
            np.concatenate([np.empty(0, np.uint64), *encoded]),
            sizes_to_bounds([len(text) for text in encoded]),
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def window_starts(self, window: int) -> np.ndarray:
        """Return the start position of every span of ``window`` words that fits within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - window + 1, 0)
        )


class WinnowingConfig(NamedTuple):
    """Winnowing settings: fingerprints hash ``gram`` words, and matches of ``window`` words are always detected."""

    window: int = 10
    gram: int = 6

    def _minima(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum k-gram hash and that k-gram's start position for each window within a text."""
        gram = min(self.gram, self.window)
        starts = words.window_starts(self.window)
        if not len(starts):
            return starts, starts
        hashes = gram_hashes(words.codes, gram).view(np.int64)
        positions = (
            starts
            + sliding_window_view(hashes, self.window - gram + 1).argmin(axis=1)[starts]
        )
        return hashes[positions], positions

    def window_fingerprints(self, words: Words) -> np.ndarray:
        """Return one fingerprint per window, aligned with ``window_starts``."""
        return self._minima(words)[0]

    def fingerprints(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints of all windows and their start positions, deduplicated by position."""
        hashes, positions = self._minima(words)
        is_new = np.diff(positions, prepend=-1) > 0
        return hashes[is_new], positions[is_new]

    def spelt_windows(
        self, words: list[bytes], hits: np.ndarray | None = None
    ) -> Iterator[tuple[int, bytes]]:
        """Yield the fingerprint and words of each window in a text, optionally only for fingerprints in ``hits``."""
        fingerprints = self.window_fingerprints(
            Words(hash_words(words), sizes_to_bounds([len(words)]))
        )
        for start in (
            range(len(fingerprints))
            if hits is None
            else np.flatnonzero(np.isin(fingerprints, hits))
        ):
            yield fingerprints[start], b" ".join(words[start : start + self.window])


class Overlap(NamedTuple):
    """A text's overlap with the items: the indices of the matched items and the matching word spans in the text."""

    items: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def joined(self, other: Overlap) -> Overlap:
        items, starts, stops = map(np.concatenate, zip(self, other, strict=True))
        return Overlap(np.unique(items), *merge_spans(starts, stops))


NO_OVERLAP = Overlap(*np.empty((3, 0), np.int64))


def _agree(
    words: Words, here: np.ndarray, other_words: Words, there: np.ndarray, window: int
) -> np.ndarray:
    """Return whether the windows at each pair of start positions contain identical words."""
    return np.all(
        [
            words.codes[here + offset] == other_words.codes[there + offset]
            for offset in range(window)
        ],
        axis=0,
    )


class _WindowIndex:
    """An inverted index from the selected items' distinct windows, sorted by hash, to the items containing them."""

    def __init__(self, items: Words, item_mask: np.ndarray, rule: WinnowingConfig):
        self.words, self.rule = items, rule
        starts = items.window_starts(rule.window)
        window_mask = item_mask[items.text_at(starts)]
        self.prints = np.unique(rule.window_fingerprints(items)[window_mask])
        hashes = gram_hashes(items.codes, rule.window)
        starts = starts[window_mask][np.argsort(hashes[starts[window_mask]])]
        first_indices = np.flatnonzero(
            np.append(True, ~_agree(items, starts[1:], items, starts[:-1], rule.window))
        )
        self.places = starts[first_indices]
        self.hashes = hashes[starts[first_indices]]
        self.items = items.text_at(starts)
        self.item_bounds = np.append(first_indices, len(starts))

    def occurrences(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ascending match positions and the corresponding window IDs, in batches of bounded size."""
        fingerprints = self.rule.window_fingerprints(words)
        window = self.rule.window
        is_hit = (
            self.prints.take(np.searchsorted(self.prints, fingerprints), mode="clip")
            == fingerprints
        )
        if not is_hit.any():
            return
        starts = words.window_starts(window)[is_hit]
        hashes = gram_hashes(words.codes, window)[starts]
        first = np.searchsorted(self.hashes, hashes)
        counts = np.searchsorted(self.hashes, hashes, "right") - first
        for batch in slice_by_size(sizes_to_bounds(counts), _HITS_AT_ONCE):
            positions = np.repeat(starts[batch], counts[batch])
            window_ids = concat_ranges(first[batch], counts[batch])
            is_equal = _agree(
                words, positions, self.words, self.places[window_ids], window
            )
            yield positions[is_equal], window_ids[is_equal]

    def items_with(self, numbers: np.ndarray) -> np.ndarray:
        numbers = np.unique(numbers)
        return self.items[
            concat_ranges(
                self.item_bounds[numbers],
                self.item_bounds[numbers + 1] - self.item_bounds[numbers],
            )
        ]


class ItemIndex:
    """An index of item fingerprints and windows. Words are encoded as vocabulary IDs, so their codes cannot collide.

    An item shorter than the window size is treated as a single window, with a separate table for each such length.
    """

    def __init__(self, texts: Sequence[bytes], rule: WinnowingConfig):
        vocabulary = dict.fromkeys(chain.from_iterable(map(plain_words, texts)))
        self.numbers = {
            word: word_id for word_id, word in enumerate(vocabulary, start=1)
        }
        items = self.read(texts)
        widths = np.minimum(np.diff(items.bounds), rule.window)
        distinct_widths = np.unique(widths[widths > 0]).tolist()
        self.tables = [
            _WindowIndex(items, widths == width, rule._replace(window=width))
            for width in distinct_widths
        ]

    def read(self, texts: Sequence[bytes]) -> Words:
        """Encode texts for ``overlaps``. Out-of-vocabulary words map to 0."""
        return Words.of(
            texts,
            lambda words: np.fromiter(
                map(self.numbers.get, words, repeat(0)), np.uint64
            ),
        )

    def overlaps(self, words: Words) -> list[Overlap]:
        """Return the union of all item window matches for each text."""
        results = [NO_OVERLAP] * (len(words.bounds) - 1)
        for table in self.tables:
            for positions, window_ids in table.occurrences(words):
                text_ids, first_indices = np.unique(
                    words.text_at(positions), return_index=True
                )
                for text_id, matches in zip(
                    text_ids.tolist(),
                    np.split(np.arange(len(positions)), first_indices)[1:],
                    strict=True,
                ):
                    starts = positions[matches] - words.bounds[text_id]
                    overlap = Overlap(
                        table.items_with(window_ids[matches]),
                        starts,
                        starts + table.rule.window,
                    )
                    results[text_id] = results[text_id].joined(overlap)
        return results
