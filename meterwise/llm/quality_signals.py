"""Compute the quality model's inputs: heuristic labeller votes and hashed word features."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterwise.llm.arrays import flatten, gram_hashes, hash_words
from meterwise.runtime import register_module_by_value

register_module_by_value(__name__)

GOOD, ABSTAIN, JUNK = 1, 0, -1

# Character class bit flags. Non-ASCII bytes count as lower-case letters.
_LOWER, _UPPER, _DIGIT, _STOP, _MARK, _SYMBOL = (1 << bit for bit in range(6))
_CHAR_CLASSES = np.full(256, _SYMBOL, np.uint8)
_CHAR_CLASSES[0x80:] = _CHAR_CLASSES[ord("a") : ord("z") + 1] = _LOWER
_CHAR_CLASSES[ord("A") : ord("Z") + 1] = _UPPER
_CHAR_CLASSES[ord("0") : ord("9") + 1] = _DIGIT
_CHAR_CLASSES[list(b".!?")] = _STOP
_CHAR_CLASSES[list(b",;:'\"()-")] = _MARK


class Tokens:
    """The whitespace-separated words of a batch of texts. Attributes other than ``counts`` have one value per word.

    ``signs`` counts a word's punctuation and symbols. ``gap`` is the distance in words to its previous occurrence in
    the same text, or 0 if there is none.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        non_empty = pc.not_equal(word_lists.flatten(), "")
        words = word_lists.flatten().filter(non_empty).dictionary_encode()
        word_ids = words.indices.to_numpy().astype(np.int64)
        vocabulary = words.dictionary.cast(pa.large_binary())
        self.row = word_lists.value_parent_indices().filter(non_empty).to_numpy()
        self.counts = np.bincount(self.row, minlength=len(texts))

        data, bounds = flatten(vocabulary)
        char_classes = _CHAR_CLASSES[data]
        sizes = np.diff(bounds)
        is_punct_or_symbol = (char_classes >= _STOP).astype(np.int64)
        self.size = sizes[word_ids]
        self.kinds = np.bitwise_or.reduceat(char_classes, bounds[:-1])[word_ids]
        self.last_kind = char_classes[bounds[1:] - 1][word_ids]
        self.signs = np.add.reduceat(is_punct_or_symbol, bounds[:-1])[word_ids]
        self.hash = hash_words(vocabulary.to_numpy(False))[word_ids]

        # A stable sort on the (text, word) key places each occurrence directly after the previous one.
        keys = self.row * len(vocabulary) + word_ids
        order = np.argsort(keys, kind="stable")
        is_repeat = np.diff(keys[order], prepend=-1) == 0
        group_ids = np.cumsum(~is_repeat) - 1
        term_counts, self.gap = np.zeros((2, len(keys)), np.int64)
        term_counts[order] = np.bincount(group_ids)[group_ids]
        self.gap[order] = np.diff(order, prepend=0) * is_repeat
        self.dominant = term_counts > np.maximum(self.counts[self.row] / 5, 5)
        self.echo = self._echoes(keys)

    @staticmethod
    def _echoes(keys: np.ndarray) -> np.ndarray:
        """Flag each word that starts a trigram occurring more than once in its text."""
        _, trigram_ids, counts = np.unique(
            gram_hashes(keys, 3), return_inverse=True, return_counts=True
        )
        return np.concatenate(
            (counts[trigram_ids] > 1, np.zeros(len(keys) - len(trigram_ids), bool))
        )

    def share(self, flags: np.ndarray) -> np.ndarray:
        """Return the fraction of flagged words in each text."""
        return np.bincount(self.row[flags], minlength=len(self.counts)) / np.maximum(
            self.counts, 1
        )

    def have(self, char_classes: int) -> np.ndarray:
        return self.kinds & char_classes > 0


class Labeller(NamedTuple):
    """A labelling function that votes based on the fraction of a text's words flagged by ``suspect``.

    It votes ``GOOD`` at or below ``good_up_to`` and ``JUNK`` above ``junk_beyond``. It abstains in between, and on
    texts with fewer than ``least_words`` words. ``aim`` is the junk category it targets.
    """

    name: str
    aim: str
    suspect: Callable[[Tokens], np.ndarray]
    good_up_to: float
    junk_beyond: float
    least_words: int = 1

    def vote(self, tokens: Tokens) -> np.ndarray:
        flagged_ratio = tokens.share(self.suspect(tokens))
        votes = np.select(
            [flagged_ratio <= self.good_up_to, flagged_ratio > self.junk_beyond],
            [GOOD, JUNK],
            ABSTAIN,
        )
        return np.where(tokens.counts >= self.least_words, votes, ABSTAIN)


LABELLERS = (
    Labeller("symbols", "markup", lambda words: words.have(_SYMBOL), 0.1, 0.25),
    Labeller(
        "punctuation",
        "markup",
        lambda words: (words.signs > 1) | (words.signs == words.size),
        0.15,
        0.35,
        4,
    ),
    Labeller(
        "no_lower_case",
        "not prose",
        lambda words: ~words.have(_LOWER | _DIGIT),
        0.2,
        0.35,
        4,
    ),
    Labeller("numbers", "not prose", lambda words: words.have(_DIGIT), 0.2, 0.5, 20),
    Labeller(
        "few_bare_words", "not prose", lambda words: words.kinds != _LOWER, 0.5, 0.7, 20
    ),
    Labeller(
        "few_short_words",
        "not prose",
        lambda words: (words.kinds != _LOWER) | (words.size > 4),
        0.88,
        0.94,
        30,
    ),
    Labeller(
        "no_sentences",
        "not prose",
        lambda words: (words.last_kind != _STOP) | (words.signs > 1),
        0.98,
        0.99,
        40,
    ),
    Labeller(
        "dominant_word", "repetition", lambda words: words.dominant, 0.25, 0.35, 10
    ),
    Labeller("stutter", "repetition", lambda words: words.gap == 1, 0.15, 0.3, 10),
    Labeller(
        "few_new_words",
        "repetition",
        lambda words: (words.gap > 0) & (words.gap <= 10),
        0.35,
        0.5,
        10,
    ),
    Labeller("repeated_phrases", "repetition", lambda words: words.echo, 0.5, 0.8, 10),
)


def compute_votes(tokens: Tokens) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeller."""
    return np.column_stack([labeller.vote(tokens) for labeller in LABELLERS]).astype(
        np.int8
    )


def hashed_features(tokens: Tokens, dimensions: int) -> np.ndarray:
    """Return a (3, n_words) array of hashed feature indices for word identity, word shape and repetition pattern.

    A feature's value in a text is the fraction of words that have it.
    """
    word_shape = [
        tokens.kinds,
        tokens.last_kind,
        tokens.signs.clip(max=2),
        tokens.size > 4,
    ]
    repetition = [tokens.gap.clip(max=3), tokens.echo, tokens.dominant]
    codes = [
        tokens.hash,
        2 * np.ravel_multi_index(word_shape, (64, 64, 3, 2)),
        2 * np.ravel_multi_index(repetition, (4, 2, 2)) + 1,
    ]
    return np.stack(
        [
            (gram_hashes(code, 1) >> np.uint64(32)).astype(np.int64) % dimensions
            for code in codes
        ]
    )
