"""Passages that repeat with a fixed period: menus pasted over and over, looping generators, stuck exports.

A run of period q keeps every word equal to the one q places before. Periods from a power of two up to
the next share one scale. There, texts are cut into blocks so short that every run holds a whole one
together with its copy one period later. A convolution gives the sum of squared differences between a block and
every place of the window that follows; where it is zero, the distance starts a run, which is then extended both ways.
The convolutions are number-theoretic transforms, exact for integers of any size up to their modulus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import text_slices, window_hashes, word_hashes

_P = np.uint64(7 * 2**26 + 1)  # a prime with transforms of every power of two up to 2**26; 3 generates its units
_SMALL = 8  # shorter periods are compared word by word: no block is short enough for them
_GRAM = _SMALL // 2  # the shortest block
_CELLS = 1 << 20
_BASES = (123_456_791, 400_000_009)
_RUN = T.StructType().add("start", "long").add("length", "long").add("period", "long")


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo the prime."""
    out = np.ones(n, np.uint64)
    known, step = 1, base % int(_P)
    while known < n:
        more = min(known, n - known)
        out[known : known + more] = out[:more] * np.uint64(step) % _P
        known, step = known + more, step * step % int(_P)
    return out


def _transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row; the forward one leaves bits reversed, as the inverse expects."""
    n = rows.shape[1]
    root = pow(3, (int(_P) - 1) // n, int(_P))
    roots = _powers(pow(root, -1, int(_P)) if inverse else root, max(1, n // 2))
    halves = [1 << k for k in range(n.bit_length() - 1)]
    for half in halves if inverse else reversed(halves):
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b, w = pairs[:, :, 0], pairs[:, :, 1], roots[:: n // (2 * half)]
        if inverse:
            b = b * w % _P
            rows = np.stack([(a + b) % _P, (a + _P - b) % _P], axis=2)
        else:
            rows = np.stack([(a + b) % _P, (a + _P - b) * w % _P], axis=2)
    rows = rows.reshape(-1, n)
    return rows * np.uint64(pow(n, -1, int(_P))) % _P if inverse else rows


def _copies(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and distance of every copy, 2 to under 4 block sizes later, of the blocks at ``starts``."""
    padded = np.concatenate([words, np.zeros(5 * size, np.uint64)])
    squares = np.concatenate([np.zeros(1, np.uint64), np.cumsum(padded * padded % _P)])
    at, distances = [], []
    for first in range(0, len(starts), max(1, _CELLS // (4 * size))):
        some = starts[first : first + max(1, _CELLS // (4 * size))]
        blocks, windows = np.zeros((2, len(some), 4 * size), np.uint64)
        blocks[:, :size] = padded[some[:, None] + np.arange(size)[::-1]]
        windows[:, : 3 * size] = padded[some[:, None] + np.arange(2 * size, 5 * size)]
        products = _transform(_transform(blocks) * _transform(windows) % _P, inverse=True)[:, size - 1 : 3 * size - 1]
        later = some[:, None] + np.arange(2 * size, 4 * size)
        own = (squares[some + size] - squares[some])[:, None]
        differences = (own + squares[later + size] - squares[later] + np.uint64(2) * (_P - products)) % _P
        row, lag = np.nonzero(differences == 0)
        at.append(some[row])
        distances.append(lag + 2 * size)
    return np.concatenate(at), np.concatenate(distances)


class _Prefixes:
    """Compares stretches of one word sequence by hashes of its prefixes, 57 bits in all."""

    def __init__(self, words: np.ndarray):
        self.n = len(words)
        self.tables = []
        for base in _BASES:
            powers = _powers(base, self.n + 1)
            self.tables.append((powers, np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:-1] % _P) % _P])))

    def same(self, a: np.ndarray, distance: np.ndarray, size: int) -> np.ndarray:
        equal = np.ones(len(a), bool)
        for powers, sums in self.tables:
            here, there = sums[a + size] + _P - sums[a], sums[a + distance + size] + _P - sums[a + distance]
            equal &= here % _P * powers[distance] % _P == there % _P
        return equal

    def stretch(self, at: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end place around ``at`` between which every word equals the one ``distance`` later."""
        start, end = at.copy(), at.copy()
        for k in reversed(range(self.n.bit_length())):
            size = 1 << k
            fits = np.flatnonzero(end + distance + size <= self.n)
            fits = fits[self.same(end[fits], distance[fits], size)]
            end[fits] += size
            fits = np.flatnonzero(start >= size)
            fits = fits[self.same(start[fits] - size, distance[fits], size)]
            start[fits] -= size
        return start, end


def _inside(runs: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Whether the block at each start lies, with all its window, in a run whose period is no longer than it.

    Any copy found there only repeats that run at a multiple of its period.
    """
    runs = runs[runs[:, 2] <= size]
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    ends = np.concatenate([[-1], np.maximum.accumulate(runs[:, 1])]) if len(runs) else np.array([-1])
    return ends[np.searchsorted(runs[:, 0], starts, side="right")] >= starts + 5 * size


def find_runs(words: np.ndarray, bounds: np.ndarray, min_words: int = 12) -> np.ndarray:
    """Start, end and period of every run in texts that lie one after the other, by start, then end.

    ``words`` are 64-bit hashes and ``bounds`` the texts' offsets into them. A run has its smallest period, at least
    ``min_words`` words and two periods, and no neighbouring word of its text continues it.
    """
    n = len(words)
    lengths = np.diff(bounds)
    text = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
    # Numbers from 1 that only equal words of one text share, so that no run crosses texts.
    _, ids = np.unique(words ^ text * np.uint64(0x9E3779B97F4A7C15), return_inverse=True)
    ids = ids.astype(np.uint64) + np.uint64(1)
    found = []
    for period in range(1, min(_SMALL, n)):
        same = np.flatnonzero(ids[:-period] == ids[period:])
        breaks = np.flatnonzero(np.diff(same) != 1)
        first, last = same[np.concatenate([[0], breaks + 1])] if len(same) else same, same[np.concatenate([breaks, [-1]])] if len(same) else same
        found.append(np.stack([first, last + 1 + period, np.full(len(first), period)], axis=1))
    # Every four words in a row, by the upper half of their hash, and where they stand.
    upper = window_hashes(ids, _GRAM) & np.uint64(0xFFFFFFFF << 32)
    ordered = np.sort(upper | np.arange(len(upper), dtype=np.uint64))
    prefixes = None
    size = _GRAM
    while n and 4 * size <= lengths.max():
        starts = np.arange(0, n - size + 1, size)
        starts = starts[lengths[text[starts].astype(np.int64)] >= 4 * size]
        starts = starts[~_inside(np.concatenate(found), starts, size)]
        # A block can only have a copy where all that it holds comes again.
        for checked in (1, size - _GRAM + 1):
            place = starts[:, None] + np.arange(checked)
            key = upper[place] | place.astype(np.uint64)
            again = ordered[np.minimum(np.searchsorted(ordered, key + np.uint64(2 * size)), len(ordered) - 1)]
            starts = starts[((again >= key + np.uint64(2 * size)) & (again < key + np.uint64(4 * size))).all(axis=1)]
        if len(starts):
            at, distance = _copies(ids, starts, size)
            inside = at + distance + size <= n
            at, distance = at[inside], distance[inside]
            # Neighbouring blocks with a copy at one distance lie in the same stretch.
            order = np.lexsort([at, distance])
            at, distance = at[order], distance[order]
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(at) != size) | (np.diff(distance) != 0)
            prefixes = prefixes or _Prefixes(ids)
            first, end = prefixes.stretch(at[new], distance[new])
            found.append(np.stack([first, end + distance[new], distance[new]], axis=1))
        size *= 2
    runs = np.concatenate([*found, np.zeros((0, 3), np.int64)])
    long = runs[:, 1] - runs[:, 0]
    runs = runs[long >= np.maximum(min_words, 2 * runs[:, 2])]
    runs = runs[np.lexsort(runs.T[::-1])]
    # The same stretch is found at each multiple of its period.
    new = np.ones(len(runs), bool)
    new[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    return runs[new]


def periodic_runs(docs: DataFrame, text_col: str = "text", min_words: int = 12) -> DataFrame:
    """Whole rows as ``document`` with the ``runs`` of their text and the text ``collapsed`` to one period of each.

    A run is a stretch of at least ``min_words`` words and two periods in which words one period apart are the same,
    which no neighbouring word continues. Words are parted by ASCII white space and numbered from 0; case matters. ``runs`` holds
    start, length and smallest period, by start, then period. ``collapsed`` leaves out every word that some run
    holds after its first period; single spaces join the others. A missing or empty text has no
    runs and an empty ``collapsed``. Each row is read by itself.
    """
    rows = docs.select(F.struct("*").alias("document"))
    schema = rows.select("document").schema.add("runs", T.ArrayType(_RUN)).add("collapsed", "string")
    place = docs.columns.index(text_col)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(0).flatten()[place]):
                words, bounds, _ = word_hashes(data, offsets, cased=True)
                runs = find_runs(words, bounds, min_words)
                text = np.searchsorted(bounds, runs[:, 0], side="right") - 1
                runs = runs[np.lexsort([runs[:, 2], runs[:, 0]])]
                covered = np.zeros(len(words) + 1, np.int64)
                np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
                np.add.at(covered, runs[:, 1], -1)
                dropped = np.cumsum(covered)[:-1] > 0
                changed = set(text.tolist())
                raw, collapsed = data.tobytes(), []
                for k in range(end - first):
                    kept = raw[offsets[k] : offsets[k + 1]].split()
                    if k in changed:
                        kept = [w for w, gone in zip(kept, dropped[bounds[k] : bounds[k + 1]].tolist()) if not gone]
                    collapsed.append(b" ".join(kept))
                columns = [runs[:, 0] - bounds[text], runs[:, 1] - runs[:, 0], runs[:, 2]]
                lists = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], _RUN.names)
                ends = np.searchsorted(text, np.arange(end - first + 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, end - first),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lists),
                        pa.array(collapsed, pa.binary()).cast(pa.string()),
                    ],
                    ["document", "runs", "collapsed"],
                )

    return rows.mapInArrow(search, schema)
