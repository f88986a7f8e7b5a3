"""NumPy and Arrow helpers for the work that tasks do on batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from meterwise.runtime import register_module_by_value

register_module_by_value(__name__)

# Working arrays take tens of bytes for each byte of text, so a batch is worked off in slices of this size.
SLICE_BYTES = 1 << 20

# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
WORD_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else 0x20 for byte in range(256)
).lower()

# 2^64 over the golden ratio: an odd multiplier that spreads bits well.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def as_binary(texts: pa.Array) -> pa.Array:
    """The UTF-8 bytes of texts, with null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and the bounds between which each text lies."""
    values = as_binary(texts)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unflatten(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The byte strings that lie between consecutive bounds."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def sizes_to_bounds(sizes: Iterable[int]) -> np.ndarray:
    """Where things of these sizes begin when laid end to end, followed by their total."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for each pair, concatenated."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and stops of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, as ascending spans that neither overlap nor touch."""
    starts, stops = np.sort(starts), np.sort(stops)
    gaps = np.flatnonzero(starts[1:] > stops[:-1])
    return np.concatenate((starts[:1], starts[gaps + 1])), np.concatenate(
        (stops[gaps], stops[-1:])
    )


def slice_by_size(bounds: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut the things between ``bounds`` into runs whose total size is at most ``limit``; a larger one stands alone."""
    first = 0
    while first < len(bounds) - 1:
        stop = max(
            int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1, first + 1
        )
        yield slice(first, stop)
        first = stop


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Row ranges that hold about ``limit`` bytes of whole texts."""
    return slice_by_size(flatten(texts)[1], limit)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by ``key`` into ones of about ``rows`` rows in which no key is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            joined = pa.concat_batches(held)
            keys = joined[key].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            held = [joined[cut:]]
            if cut:
                yield joined[:cut]
    if sum(map(len, held)):
        yield pa.concat_batches(held)


def plain_words(text: bytes) -> list[bytes]:
    """The runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(WORD_TABLE).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _doubling_steps(width: int) -> Iterator[int]:
    """Shifts by which a summary of one value grows into a summary of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step


def gram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` consecutive values."""
    hashes = values.astype(np.uint64)
    for level, step in enumerate(_doubling_steps(width)):
        earlier = hashes[:-step] * np.uint64(_GOLDEN_RATIO_64 * (2 * level + 1) % 2**64)
        hashes = np.add(earlier, hashes[step:], out=earlier)
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(_GOLDEN_RATIO_64)
    return hashes


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of ``width`` consecutive values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values
