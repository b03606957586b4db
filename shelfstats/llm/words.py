"""Words of texts as 64-bit hashes, computed over whole Arrow columns with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z unless asked otherwise. Hashes depend on a word's
bytes alone, so they agree between tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
_SLICE_BYTES = 2 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[list(SPACES)] = 0
    return values


_BYTES = _byte_values()
_CASED = np.where(_BYTES != 0, mix(np.arange(1, 257, dtype=np.uint64)), np.uint64(0))
_IS_WORD = _BYTES != 0
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(n, 1).bit_length()
    if size not in _powers:
        _powers.clear()
        _powers[size] = tuple(
            np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))
            for base in (_STEP, _BACK)
        )
    return _powers[size]


def text_slices(column: pa.Array, slice_bytes: int = _SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``slice_bytes``: first row, end row, UTF-8 bytes, text offsets within them.

    Missing texts have no bytes. A longer text forms a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, cased: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words in order, each text's offsets into them, and each word's first byte."""
    inside = _IS_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts_text = offsets[:-1][offsets[:-1] < len(data)]
    first[starts_text] = inside[starts_text]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds, starts
    up, down = _power_tables(len(data))
    values = (_CASED if cased else _BYTES)[data]
    values *= up[: len(data)]
    return mix(np.add.reduceat(values, starts) * down[starts]), bounds, starts


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for every ``n`` words in a row; element i covers words i to i + n - 1."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    out = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        out = out * _STEP + words[k : len(words) - n + 1 + k]
    return mix(out)


def shingle_set(words: np.ndarray, windows: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct ``n``-word hashes of one text; a shorter text is one shingle, one without words has none.

    ``windows`` are the hashes of the windows that lie inside the text.
    """
    if len(words) >= n:
        return np.unique(windows)
    return window_hashes(words, len(words)) if len(words) else np.zeros(0, np.uint64)


def shingle_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """``shingle_set`` of every text of a column, in order."""
    for first, end, data, offsets in text_slices(column):
        words, bounds, _ = word_hashes(data, offsets)
        windows = window_hashes(words, n)
        for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield shingle_set(words[lo:hi], windows[lo : max(lo, hi - n + 1)], n)
