"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

import duckdb
import xxhash
from tokenizers import Tokenizer

from meterwise.llm.tokenization import default_vocabulary_path

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).fetchall()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def load_tokenizer(path: str | None = None) -> Tokenizer:
    return Tokenizer.from_file(path or default_vocabulary_path())


def remove_duplicate_spans(
    rows, window: int
) -> dict[int, tuple[int, list[tuple[int, int]], bytes]]:
    """Map each document ID to its size in bytes, removed spans and remaining bytes."""
    seen, result = set(), {}
    for doc_id, text in sorted(
        {(doc_id, text or "") for doc_id, text in rows if doc_id is not None}
    ):
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [
            (run.start(), len(run[0])) for run in re.finditer(b"\1+", duplicate_mask)
        ]
        result[doc_id] = (
            len(data),
            spans,
            bytes(
                byte
                for byte, masked in zip(data, duplicate_mask, strict=True)
                if not masked
            ),
        )
    return result


def quotes(text: str | None, items, window: int = 10) -> tuple[list[str], set[int]]:
    """Return the IDs of the benchmark items that overlap the text, and the positions of the text's matching words."""
    text_words = words(text)
    matched_ids = set()
    matched_positions = set()
    for item_id, item_text in items:
        item_words = words(item_text)
        width = min(len(item_words), window)
        ngrams = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if width
        }
        for i in range(len(text_words) - width + 1):
            if tuple(text_words[i : i + width]) in ngrams:
                matched_ids.add("" if item_id is None else str(item_id))
                matched_positions.update(range(i, i + width))
    return sorted(matched_ids), matched_positions


def simhash(text: str | None) -> int:
    """Return the unsigned 64-bit SimHash fingerprint of the text."""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1)) if tokens
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(fingerprints: dict[int, int], radius: int = 3) -> dict[int, int]:
    """Map each ID to the minimum ID in its component, linking unsigned fingerprints within the Hamming radius."""
    labels = {}
    for root in sorted(fingerprints):
        frontier = [root] if root not in labels else []
        labels.setdefault(root, root)
        for node in frontier:
            neighbours = [
                other
                for other in fingerprints.keys() - labels
                if (fingerprints[other] ^ fingerprints[node]).bit_count() <= radius
            ]
            labels.update(dict.fromkeys(neighbours, root))
            frontier += neighbours
    return labels
