"""Find candidate credentials in text and extract their features for a random forest classifier."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Container, Iterator
from itertools import pairwise

import numpy as np

from meterwise.runtime import register_module_by_value

register_module_by_value(__name__)

CONTEXT_CHARACTERS = 60
SHORTEST_WORD, LONGEST_WORD = 3, 24

# Keywords that indicate credential names, names of harmless look-alikes, and paths of test or sample data.
_CREDENTIAL_NAME = re.compile(
    r"secret|token|passw|pwd|key|auth|credential|bearer|private", re.IGNORECASE
)
_HARMLESS_NAME = re.compile(
    r"commit|sha|md5|hash|checksum|digest|uuid|etag|version|example|public",
    re.IGNORECASE,
)
_NON_PRODUCTION_PATH = re.compile(
    r"test|example|sample|fixture|mock|docs?\b|readme|\.lock", re.IGNORECASE
)

# A long token, plus the dot-separated parts that a signed token (such as a JWT) has on either side of it.
_LONG_TOKEN = re.compile(r"(?<![\w+/-])[\w+/-]{20,}(?:\.[\w+/-]+)*={0,2}", re.ASCII)
_TOKEN_PREFIX = re.compile(r"(?<![\w+/-])(?:[\w+/-]+\.)+\Z", re.ASCII)
_ASSIGNED_VALUE = re.compile(
    r"""[=:] (?=
        //[^\s:@/]*: ([^\s@/]+) @                              # the password of a URL
        | [=>]{0,2} [ \t]* (?:
            " ((?:[^"\\\n]|\\.)+) " | ' ((?:[^'\\\n]|\\.)+) '  # a quoted value, up to its closing quote
            | ["']? ([^\s"',;=:>][^\s"',;=:]*)                 # a bare value, or one whose quote never closes
        ))""",
    re.VERBOSE,
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LETTERS = re.compile(rf"[^\W\d_]{{{SHORTEST_WORD},}}")

_CHAR_CLASSES = (str.islower, str.isupper, str.isdigit, lambda _: True)
_NEIGHBOURS_BEFORE, _NEIGHBOURS_AFTER = 3, 2
_NEIGHBOUR_SLOTS, _PATH_SLOTS = 32, 16


def _token_start(text: str, match_start: int) -> int:
    """Return a token's start offset, including any dot-separated prefix before its first long part."""
    follows_dot = text.endswith(".", 0, match_start)
    prefix = follows_dot and _TOKEN_PREFIX.search(
        text, max(match_start - CONTEXT_CHARACTERS, 0), match_start
    )
    return prefix.start() if prefix else match_start


def candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of long tokens, values assigned to credential-like names, and passwords in URLs.

    A value follows ``=``, ``:``, ``:=``, ``=>`` or ``==``, and may have any length. When spans overlap,
    the earliest is kept, with ties going to the longest.
    """
    spans = [
        (_token_start(text, match.start()), match.end())
        for match in _LONG_TOKEN.finditer(text)
    ]
    for match in _ASSIGNED_VALUE.finditer(text) if "=" in text or ":" in text else ():
        name = text[max(match.start() - CONTEXT_CHARACTERS, 0) : match.start()].split()[
            -1:
        ]
        if match[1] or name and _CREDENTIAL_NAME.search(name[0]):
            spans.append(match.span(match.lastindex))
    last_stop = 0
    for start, stop in sorted(spans, key=lambda span: (span[0], -span[1])):
        if start >= last_stop:
            last_stop = stop
            yield start, stop


def _count_covered_letters(letters: str, dictionary: Container[str]) -> int:
    covered = [0] * (len(letters) + 1)
    for stop in range(SHORTEST_WORD, len(letters) + 1):
        starts = range(max(stop - LONGEST_WORD, 0), stop - SHORTEST_WORD + 1)
        covered_with_word = [
            covered[start] + stop - start
            for start in starts
            if letters[start:stop] in dictionary
        ]
        covered[stop] = max([covered[stop - 1], *covered_with_word])
    return covered[-1]


def dictionary_coverage(value: str, dictionary: Container[str]) -> float:
    """Return the maximum fraction of ``value`` covered by non-overlapping dictionary words of three or more letters."""
    value = value.lower()
    return sum(
        _count_covered_letters(run[0], dictionary) for run in _LETTERS.finditer(value)
    ) / max(len(value), 1)


def _transition_features(value: str) -> list[float]:
    """Return character-class transition rates, the rate of repeated or sequential characters, and Shannon entropy."""
    classes = [
        next(index for index, predicate in enumerate(_CHAR_CLASSES) if predicate(char))
        for char in value
    ]
    transitions = Counter(pairwise(classes))
    total = max(len(value) - 1, 1)
    rates = [
        transitions[prev, curr] / total
        for prev in range(len(_CHAR_CLASSES))
        for curr in range(len(_CHAR_CLASSES))
    ]
    sequential_rate = (
        sum(ord(curr) - ord(prev) in (0, 1) for prev, curr in pairwise(value)) / total
    )
    entropy = sum(
        count / len(value) * math.log2(len(value) / count)
        for count in Counter(value).values()
    )
    return [*rates, sequential_rate, entropy]


def _hashed_word_counts(words: list[str], size: int) -> np.ndarray:
    return np.bincount(
        np.array([zlib.crc32(word.lower().encode()) % size for word in words], int),
        minlength=size,
    )


def extract_features(
    value: str, before: str, after: str, path: str, dictionary: Container[str]
) -> list[float]:
    """Build a candidate's features from its length, character transitions, dictionary coverage, path and context."""
    preceding_words = _WORD.findall(before)[-_NEIGHBOURS_BEFORE:]
    return [
        len(value),
        *_transition_features(value),
        dictionary_coverage(value, dictionary),
        len(_NON_PRODUCTION_PATH.findall(path)),
        *_hashed_word_counts(_WORD.findall(path), _PATH_SLOTS),
        len(_CREDENTIAL_NAME.findall(" ".join(preceding_words[-1:]))),
        len(_CREDENTIAL_NAME.findall(" ".join(preceding_words))),
        len(_HARMLESS_NAME.findall(" ".join(preceding_words))),
        int(before.rstrip("\"' \t").endswith(("=", ":", "=>"))),
        int(after.startswith("@")),
        *_hashed_word_counts(
            preceding_words + _WORD.findall(after)[:_NEIGHBOURS_AFTER], _NEIGHBOUR_SLOTS
        ),
    ]
