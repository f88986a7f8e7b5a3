"""Suffix sorting and longest common prefix (LCP) computation for a collection of short strings, in external memory.

Implements the BCR algorithm with its LCP extension (Bauer, Cox and Rosone 2013; Cox et al. 2016). The strings are
processed from right to left, one column at a time. Each pass inserts one suffix of every string: it sequentially
scans the file holding the partial Burrows-Wheeler transform (BWT) and LCP array, and writes a new file with the new
rows merged in. Symbol counts gathered during the scan determine the insert positions for the next pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from meterwise.llm.arrays import sizes_to_bounds, flatten
from meterwise.runtime import register_module_by_value

register_module_by_value(__name__)

BLOCK_ROWS = 1 << 17

# Symbols are encoded as byte + 1, reserving 0 for the sentinel. This cannot overflow, as UTF-8 never uses byte 255.
_SENTINEL = 0
_SYMBOLS = np.arange(256, dtype=np.uint8)


class Suffixes(NamedTuple):
    """Sorted suffixes: the source ``string`` index, the ``start`` offset within it, and the LCP length in bytes
    (``common``) with the preceding suffix in the full suffix order, regardless of that suffix's length.
    """

    string: np.ndarray
    start: np.ndarray
    common: np.ndarray


class _Insertions(NamedTuple):
    """The suffixes inserted in one pass, sorted by ``row``, and their LCP lengths with the rows above and below."""

    string: np.ndarray
    row: np.ndarray
    above: np.ndarray
    below: np.ndarray

    def with_empty_suffixes(self, string_ids: np.ndarray) -> _Insertions:
        """Add the empty suffixes of new strings. They sort after existing empty suffixes and before all others."""
        rows = len(self.string) + np.arange(len(string_ids))
        zeros = np.zeros(len(string_ids), np.int64)
        shifted = self._replace(row=self.row + len(string_ids))
        return _Insertions(
            *map(
                np.concatenate,
                zip((string_ids, rows, zeros, zeros), shifted, strict=True),
            )
        )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive range. Ranges should be ascending so that ``reduceat`` skips the gaps."""
    minima = values[ends].astype(np.int64)
    wide_ranges = np.flatnonzero(starts < ends)[::-1]
    bounds = np.column_stack((starts[wide_ranges], ends[wide_ranges])).ravel()
    minima[wide_ranges] = np.minimum(
        minima[wide_ranges], np.minimum.reduceat(values, bounds)[::2]
    )
    return minima


class _NextInsertions:
    """Computes the insert position of each string's next suffix from the BWT blocks as they are written.

    Suffixes that start with the same symbol are ordered by that symbol's occurrences in the BWT. The LCP of two
    adjacent ones is one plus the minimum LCP between the corresponding occurrences.
    """

    def __init__(self, string_ids: np.ndarray, symbols: np.ndarray):
        self.strings, self.symbols = string_ids, symbols
        self.rank, self.above, self.below = np.zeros((3, len(string_ids)), np.int64)
        # Per-symbol state: the running count, the minimum LCP since the last occurrence (-1 before the first), and
        # the insertion index of that last occurrence (-1 if it was an existing row).
        self.seen = np.zeros(len(_SYMBOLS), np.int64)
        self.since = np.full(len(_SYMBOLS), -1)
        self.waiting = np.full(len(_SYMBOLS), -1)

    def read(
        self, bwt: np.ndarray, lcp: np.ndarray, inserted: slice, rows: np.ndarray
    ) -> None:
        """Process the next block, which contains the ``inserted`` slice of the insertions at ``rows``."""
        order = np.argsort(bwt, kind="stable")
        bounds = np.append(np.searchsorted(bwt, _SYMBOLS, sorter=order), len(order))
        present = np.flatnonzero(np.diff(bounds))

        first_lcp = self.since.copy()
        prefix_min = _range_minima(lcp, np.zeros_like(present), order[bounds[present]])
        first_lcp[present] = np.minimum(first_lcp[present], prefix_min)
        resolved = present[self.waiting[present] >= 0]
        self.below[self.waiting[resolved]] = first_lcp[resolved] + 1
        self.waiting[resolved] = -1

        symbols = self.symbols[inserted]
        is_new = np.zeros(len(order), bool)
        sorted_pos = np.empty_like(rows)
        is_new[rows] = True
        sorted_pos[np.argsort(symbols, kind="stable")] = np.flatnonzero(
            is_new.take(order)
        )
        rank = sorted_pos - bounds[symbols]
        is_first = rank == 0
        is_last = sorted_pos + 1 == bounds[1:][symbols]
        prev_rows = order[sorted_pos - ~is_first]
        next_rows = order[sorted_pos + ~is_last]
        self.rank[inserted] = self.seen[symbols] + rank
        self.above[inserted] = (
            np.where(
                is_first, first_lcp[symbols], _range_minima(lcp, prev_rows + 1, rows)
            )
            + 1
        )
        self.below[inserted] = np.where(
            is_last, 0, _range_minima(lcp, rows + 1, next_rows) + 1
        )
        self.waiting[symbols[is_last]] = inserted.start + np.flatnonzero(is_last)

        last = order[bounds[present + 1] - 1]
        end = np.full(len(present), len(order) - 1)
        self.since = np.minimum(self.since, int(lcp.min()))
        self.since[present] = np.where(
            last == end, np.iinfo(lcp.dtype).max, _range_minima(lcp, last + 1, end)
        )
        self.seen += np.diff(bounds)

    def result(self) -> _Insertions:
        rows = len(self.strings) + sizes_to_bounds(self.seen)[self.symbols] + self.rank
        order = np.argsort(self.symbols, kind="stable")
        return _Insertions(
            self.strings[order], rows[order], self.above[order], self.below[order]
        )


class _PartialBwt:
    """The partial BWT and LCP array, stored as a single file of blocks that is replaced on each insertion pass."""

    def __init__(self, scratch_fs: fs.FileSystem, lcp_dtype: np.dtype, block_rows: int):
        self.folder = scratch_fs
        self.common_type = lcp_dtype
        self.block_rows = block_rows
        self.passes = 0
        self.block_sizes: list[int] = []

    def blocks(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the start row, symbols and LCP values of each block. Oversized blocks are split in half."""
        if not self.passes:
            yield 0, np.empty(0, np.uint8), np.empty(0, self.common_type)
            return
        start = 0
        with self.folder.open_input_stream(f"pass-{self.passes}") as source:
            for size in self.block_sizes:
                symbols = np.frombuffer(source.read(size), np.uint8)
                lcp = np.frombuffer(
                    source.read(size * self.common_type.itemsize), self.common_type
                )
                step = size if size <= self.block_rows else (size + 1) // 2
                for offset in range(0, size, step):
                    yield start + offset, symbols[offset : offset + step], lcp[
                        offset : offset + step
                    ]
                start += size

    def insert(self, insertions: _Insertions, symbols: np.ndarray) -> _Insertions:
        """Insert suffixes with their preceding symbols and return the insertions for the next pass."""
        next_insertions = _NextInsertions(insertions.string, symbols)
        insert_positions = insertions.row - np.arange(len(symbols))
        total, sizes = sum(self.block_sizes), []
        with self.folder.open_output_stream(f"pass-{self.passes + 1}") as sink:
            for start, old_symbols, old_lcp in self.blocks():
                stop = start + len(old_symbols)
                inserted = slice(
                    *np.searchsorted(insert_positions, [start, stop + (stop == total)])
                )
                rows = insertions.row[inserted] - start - inserted.start
                size = len(old_symbols) + len(rows)
                is_old = np.ones(size, bool)
                is_old[rows] = False
                bwt, lcp = np.empty(size, np.uint8), np.empty(
                    size + 1, self.common_type
                )
                bwt[is_old], bwt[rows] = old_symbols, symbols[inserted]
                lcp[:size][is_old] = old_lcp
                lcp[rows + 1] = insertions.below[inserted]
                lcp[rows] = insertions.above[inserted]
                sink.write(bwt)
                sink.write(lcp[:size])
                sizes.append(size)
                next_insertions.read(bwt, lcp[:size], inserted, rows)
        if self.passes:
            self.folder.delete_file(f"pass-{self.passes}")
        self.passes, self.block_sizes = self.passes + 1, sizes
        return next_insertions.result()

    def common_at(self, rows: np.ndarray) -> np.ndarray:
        chunks = []
        for start, _, lcp in self.blocks():
            chunks.append(
                lcp[
                    rows[slice(*np.searchsorted(rows, [start, start + len(lcp)]))]
                    - start
                ]
            )
        return np.concatenate(chunks)


def sort_suffixes(
    strings: pa.Array,
    min_len: int,
    scratch_fs: fs.FileSystem,
    block_rows: int = BLOCK_ROWS,
) -> Suffixes:
    """Return the sorted suffixes of at least ``min_len`` bytes from one or more UTF-8 fragments.

    ``scratch_fs`` holds the intermediate files and must be empty. The cost is proportional to the collection size
    times the string length, so the strings should be short.
    """
    data, bounds = flatten(strings)
    lengths = np.diff(bounds)
    num_columns = int(lengths.max()) + 1
    bwt = _PartialBwt(scratch_fs, np.min_scalar_type(num_columns), block_rows)
    insertions = _Insertions(*np.empty((4, 0), np.int64))
    rows, suffixes = np.empty((2, 0), np.int64)
    for column in reversed(range(num_columns)):
        insertions = insertions.with_empty_suffixes(np.flatnonzero(lengths == column))
        string_ids = insertions.string
        count = len(insertions.string)

        positions = np.searchsorted(rows, insertions.row - np.arange(count))
        rows += np.repeat(
            np.arange(count + 1), np.diff(positions, prepend=0, append=len(rows))
        )
        is_long_enough = lengths[string_ids] - column >= min_len
        rows = np.insert(
            rows, positions[is_long_enough], insertions.row[is_long_enough]
        )
        suffixes = np.insert(
            suffixes,
            positions[is_long_enough],
            string_ids[is_long_enough] * num_columns + column,
        )

        symbols = (
            data[bounds[string_ids] + column - 1] + 1
            if column
            else np.full(count, _SENTINEL, np.uint8)
        )
        insertions = bwt.insert(insertions, symbols)
    return Suffixes(*np.divmod(suffixes, num_columns), bwt.common_at(rows))
