"""Detect the licences that documents declare, and score each document by permissiveness.

One Aho-Corasick automaton finds all notice phrases and SPDX identifier tags in a single pass over a text's words,
regardless of the number of phrases. ``license_expressions`` parses the expression after each tag. No shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from meterwise.llm.arrays import WORD_TABLE, as_binary, plain_words, text_slices
from meterwise.llm.license_expressions import (
    PERMISSIVENESS,
    OTHER,
    MalformedExpression,
    LicenseTerms,
    evaluate,
)
from meterwise.llm.tables import DOC_ID, TEXT, select_id_and_text
from meterwise.runtime import register_module_by_value

register_module_by_value(__name__)

# The four most common notice phrases, mapped to their licence families.
BASE_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The base notices plus phrases from the names and standard notices of well-known licences.
NOTICES = BASE_NOTICES | {
    "gnu gpl": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "apache software license": "apache",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "attribution sharealike": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "attribution noncommercial": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "attribution noderivatives": "cc-by-nd",
    "cc0": "public-domain",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

SPDX_TAG = "spdx license identifier"

# Copyright lines include this as boilerplate, even above a licence that grants rights.
_ALL_RIGHTS_RESERVED = "all-rights-reserved"
_WORD = re.compile(rb"[^ ]+")
_TAG_SEPARATOR = re.compile(r"""["']?[ \t]*[:=][ \t]*["']?""")

_FINDING_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "phrase": pa.string(),
        "label": pa.string(),
        "freedom": pa.float64(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        DOC_ID: pa.int64(),
        "n_words": pa.int64(),
        "findings": pa.list_(_FINDING_TYPE),
        "score": pa.float64(),
    }
)


def _pad_words(words: list[bytes]) -> str:
    """Join words with a space on both sides of each, decoding one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _parse_spdx_tags(
    text: bytes, tag_positions: list[int]
) -> Iterator[tuple[int, LicenseTerms]]:
    """Parse the SPDX tags at the given ascending word positions. A malformed expression grants no rights."""
    decoded = text.decode("latin-1")
    word_matches = _WORD.finditer(text.translate(WORD_TABLE))
    words_consumed = 0
    for start in tag_positions:
        stop = start + len(SPDX_TAG.split())
        last_word = next(islice(word_matches, stop - words_consumed - 1, None))
        words_consumed = stop
        if separator := _TAG_SEPARATOR.match(decoded, last_word.end()):
            try:
                yield start, evaluate(decoded, separator.end())
            except MalformedExpression:
                yield start, LicenseTerms(frozenset([OTHER]), PERMISSIVENESS[OTHER])


class _Scanner:
    def __init__(self, notices: Mapping[str, str]):
        self.notices = notices
        self.automaton = ahocorasick.Automaton()
        for phrase in [*notices, SPDX_TAG]:
            words = plain_words(phrase.encode())
            self.automaton.add_word(_pad_words(words), (phrase, len(words)))
        self.automaton.make_automaton()

    def _places(self, words: list[bytes]) -> Iterator[tuple[int, str]]:
        """Yield the starting word position and the phrase of each match."""
        padded_text = _pad_words(words)
        previous_end = 0
        words_consumed = 0
        for end, (phrase, length) in self.automaton.iter(padded_text):
            words_consumed += padded_text.count(" ", previous_end, end)
            previous_end = end
            yield words_consumed - length, phrase

    def scan(self, text: bytes) -> tuple[int, list[tuple], float]:
        words = plain_words(text)
        findings = []
        tag_positions = []
        for position, phrase in self._places(words):
            if phrase == SPDX_TAG:
                tag_positions.append(position)
            else:
                findings.append(
                    (
                        position,
                        phrase,
                        self.notices[phrase],
                        PERMISSIVENESS.get(self.notices[phrase], 0.0),
                    )
                )
        if tag_positions:
            for position, terms in _parse_spdx_tags(text, tag_positions):
                findings.extend(
                    (position, SPDX_TAG, family, terms.freedom)
                    for family in terms.families
                )
        score = min(
            (
                permissiveness
                for _, _, label, permissiveness in findings
                if label != _ALL_RIGHTS_RESERVED
            ),
            default=0.0,
        )
        return len(words), sorted(findings), score


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, licence ``findings`` sorted by position, and a ``score`` for each row.

    A finding holds the zero-based ``word`` position of its ``phrase``, the licence family ``label``, and ``freedom``,
    the permissiveness of the notice or the whole SPDX expression. Matching ignores ASCII case and punctuation, and
    phrases may overlap. The score is the minimum permissiveness, from 0 to 1. It is 0 if no rights are granted;
    "all rights reserved" does not override a licence in the same document.

    Null or empty texts have no words or findings, and long texts are not truncated. Every input row produces one
    result, including duplicates and rows with a null id. Other columns are ignored. Empty input returns no rows.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(notices)
        for batch in batches:
            for row_slice in text_slices(batch[TEXT]):
                results = map(
                    scanner.scan, as_binary(batch[TEXT][row_slice]).to_pylist()
                )
                yield pa.record_batch(
                    [batch[DOC_ID][row_slice], *zip(*results, strict=True)],
                    _RESULT_SCHEMA,
                )

    return select_id_and_text(docs).mapInArrow(
        scan_partition, from_arrow_schema(_RESULT_SCHEMA)
    )
