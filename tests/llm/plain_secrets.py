"""Reference implementation of feature extraction for candidate secrets."""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Collection

CREDENTIAL_PATTERN = "secret|token|passw|pwd|key|auth|credential|bearer|private"
BENIGN_PATTERN = "commit|sha|md5|hash|checksum|digest|uuid|etag|version|example|public"
NON_PRODUCTION_PATH_PATTERN = r"test|example|sample|fixture|mock|docs?\b|readme|\.lock"


def _char_class(character: str) -> int:
    return [character.islower(), character.isupper(), character.isdigit(), True].index(
        True
    )


def _dictionary_coverage(value: str, dictionary: Collection[str]) -> float:
    """Return the largest fraction of ``value`` that non-overlapping dictionary words can cover."""
    max_covered = [0] * (len(value) + 1)
    for i in reversed(range(len(value))):
        candidates = [
            len(word) + max_covered[i + len(word)]
            for word in dictionary
            if value.startswith(word, i)
        ]
        max_covered[i] = max([max_covered[i + 1], *candidates])
    return max_covered[0] / len(value)


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", text)]


def _hash_bucket_counts(words: list[str], num_buckets: int) -> list[int]:
    return [
        sum(zlib.crc32(word.encode()) % num_buckets == bucket for word in words)
        for bucket in range(num_buckets)
    ]


def _count_matches(pattern: str, *words: str) -> int:
    return sum(len(re.findall(pattern, word.lower())) for word in words)


def features(
    value: str,
    left_context: str,
    right_context: str,
    path: str,
    dictionary: Collection[str],
) -> list[float]:
    bigrams = [value[i : i + 2] for i in range(len(value) - 1)]
    preceding_words = _split_words(left_context)[-3:]
    transitions = [
        (_char_class(first), _char_class(second)) for first, second in bigrams
    ]
    num_bigrams = len(bigrams) or 1
    char_probs = [value.count(character) / len(value) for character in set(value)]
    return [
        len(value),
        *(
            transitions.count((first, second)) / num_bigrams
            for first in range(4)
            for second in range(4)
        ),
        sum(0 <= ord(second) - ord(first) <= 1 for first, second in bigrams)
        / num_bigrams,
        -sum(prob * math.log2(prob) for prob in char_probs),
        _dictionary_coverage(value.lower(), dictionary),
        _count_matches(NON_PRODUCTION_PATH_PATTERN, path),
        *_hash_bucket_counts(_split_words(path), 16),
        _count_matches(CREDENTIAL_PATTERN, *preceding_words[-1:]),
        _count_matches(CREDENTIAL_PATTERN, *preceding_words),
        _count_matches(BENIGN_PATTERN, *preceding_words),
        int(bool(re.search(r"""(=>|[=:])["' \t]*\Z""", left_context))),
        int(right_context[:1] == "@"),
        *_hash_bucket_counts(preceding_words + _split_words(right_context)[:2], 32),
    ]
