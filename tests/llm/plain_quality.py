"""Non-vectorized reference implementations of the quality classifier's votes, label model and scorer."""

from __future__ import annotations

import math
import re
from collections import Counter
from types import SimpleNamespace

import xxhash

from meterwise.llm.label_model import LabelModel

# Lowercase, uppercase, digits, sentence terminators, other punctuation, and symbols.
_CHAR_CLASS_PATTERNS = [
    rb"[a-z\x80-\xff]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[.!?]",
    rb"[,;:'\"()-]",
    rb"(?s:.)",
]
_CHAR_CLASS_BY_BYTE = [
    next(
        i
        for i, pattern in enumerate(_CHAR_CLASS_PATTERNS)
        if re.match(pattern, bytes([byte]))
    )
    for byte in range(256)
]
LOWER, UPPER, DIGIT, STOP, MARK, SYMBOL = range(6)

# Predicates that flag a word as suspicious, keyed by labeller name.
SUSPICIOUS_WORD_RULES = {
    "symbols": lambda word: SYMBOL in word.kinds,
    "punctuation": lambda word: word.signs > 1 or word.signs == len(word.kinds),
    "no_lower_case": lambda word: LOWER not in word.kinds and DIGIT not in word.kinds,
    "numbers": lambda word: DIGIT in word.kinds,
    "few_bare_words": lambda word: set(word.kinds) != {LOWER},
    "few_short_words": lambda word: set(word.kinds) != {LOWER} or len(word.kinds) > 4,
    "no_sentences": lambda word: word.kinds[-1] != STOP or word.signs > 1,
    "dominant_word": lambda word: word.dominant,
    "stutter": lambda word: word.gap == 1,
    "few_new_words": lambda word: 0 < word.gap <= 10,
    "repeated_phrases": lambda word: word.echo,
}


def described_words(text: str | None) -> list[SimpleNamespace]:
    words = (text or "").encode().split()
    last_seen = {}
    word_features = []
    word_counts = Counter(words)
    trigram_counts = Counter(zip(words, words[1:], words[2:], strict=False))
    for i, word in enumerate(words):
        char_classes = [_CHAR_CLASS_BY_BYTE[byte] for byte in word]
        word_features.append(
            SimpleNamespace(
                spelling=word,
                kinds=char_classes,
                signs=sum(char_class >= STOP for char_class in char_classes),
                gap=i - last_seen.get(word, i),
                dominant=word_counts[word] > max(len(words) / 5, 5),
                echo=trigram_counts[tuple(words[i : i + 3])] > 1,
            )
        )
        last_seen[word] = i
    return word_features


def vote(labeller, words: list[SimpleNamespace]) -> int:
    if len(words) < labeller.least_words:
        return 0
    suspicious_ratio = sum(map(SUSPICIOUS_WORD_RULES[labeller.name], words)) / len(
        words
    )
    return (suspicious_ratio <= labeller.good_up_to) - (
        suspicious_ratio > labeller.junk_beyond
    )


def posterior(model: LabelModel, votes: list[int]) -> float:
    """Return P(good | votes) by Bayes' rule. A correct vote is positive for class 0 (good) and negative otherwise."""
    joint_probs = []
    for class_index, (prior, accuracies) in enumerate(
        zip(model.share, model.accuracy, strict=True)
    ):
        active_votes = [
            (vote, accuracy)
            for vote, accuracy in zip(votes, accuracies, strict=True)
            if vote
        ]
        joint_probs.append(
            prior
            * math.prod(
                accuracy if (vote > 0) == (class_index == 0) else 1 - accuracy
                for vote, accuracy in active_votes
            )
        )
    return joint_probs[0] / sum(joint_probs)


def score(weights, intercept: float, words: list[SimpleNamespace]) -> float:
    margin = intercept
    for word in words:
        class_mask = sum(1 << char_class for char_class in set(word.kinds))
        shape = (
            (class_mask * 64 + (1 << word.kinds[-1])) * 3 + min(word.signs, 2)
        ) * 2 + (len(word.kinds) > 4)
        repetition = (min(word.gap, 3) * 2 + word.echo) * 2 + word.dominant
        for feature_code in (
            xxhash.xxh3_64_intdigest(word.spelling),
            2 * shape,
            2 * repetition + 1,
        ):
            feature_hash = (
                (feature_code ^ feature_code >> 31) * 0x9E3779B97F4A7C15 % 2**64
            )
            margin += weights[(feature_hash >> 32) % len(weights)] / len(words)
    return 1 / (1 + math.exp(-margin)) if words else 0.0
