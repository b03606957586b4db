"""Pack tokenized documents into as few training sequences as possible.

The plan needs only the number of pieces per length, a table bounded by the
sequence length. Linear grouping makes it: large lengths form groups
of equal cardinality and count as the largest length of their group; with so few
sizes, the best-filled combinations are found exactly and used as often as the
pieces last; actual pieces then take the places of the rounded ones; and small
pieces go, largest first, where the least room is left. Spark numbers the pieces
of each length and looks up their places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import plain_documents, written
from .tokens import TextEncoder

_RUN = 1_000_000  # pieces of one length that a task numbers, about
_PIECES = "id long, piece int, start long, length long, ids_crc32 long"


def _best_fill(sizes: list[int], counts: list[int], capacity: int) -> list[int]:
    """How many of each size to combine, one of the first at least, so that the most room is filled."""
    reach, steps = 1 << sizes[0], []
    for k, (size, count) in enumerate(zip(sizes, counts)):
        for _ in range(min(count - (k == 0), capacity // size)):
            steps.append((k, reach))
            reach |= reach << size
            reach &= (1 << (capacity + 1)) - 1
    total, used = reach.bit_length() - 1, [1] + [0] * (len(sizes) - 1)
    for k, before in reversed(steps):
        if not before >> total & 1:
            used[k] += 1
            total -= sizes[k]
    return used


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = 48) -> np.ndarray:
    """The shortest plan of those that count lengths over an eighth, a quarter or half of a sequence as large."""
    plans = [_plan(counts, capacity, groups, share) for share in (1 / 8, 1 / 4, 1 / 2)]
    return min(plans, key=lambda plan: plan[0])[1]


def _plan(counts: dict[int, int], capacity: int, groups: int, small: float) -> tuple[int, np.ndarray]:
    """Number of sequences, and places for ``counts[length]`` pieces of each length.

    Each row covers a run of pieces of one length, by their numbers from 0:
    length, first number, pieces per sequence, first sequence, offset. Piece
    ``first + i`` goes to sequence ``first_sequence + i // per``, at
    ``offset + (i % per) * length``.
    """
    large = sorted(((n, c) for n, c in counts.items() if n > capacity * small and c), reverse=True)
    total = sum(c for _, c in large)
    share = max(1, -(-total // groups))
    # Groups of equal cardinality, as runs of (length, first number, count).
    members: list[list[list[int]]] = []
    room = 0
    for length, count in large:
        number = 0
        while count:
            if not room:
                members.append([])
                room = share
            take = min(room, count)
            members[-1].append([length, number, take])
            number, count, room = number + take, count - take, room - take
    sizes = [m[0][0] for m in members]
    left = [sum(run[2] for run in m) for m in members]
    bins: list[tuple[int, list[tuple[int, int, int]]]] = []  # how many alike, and (length, first number, per sequence)
    while any(left):
        alive = [k for k, n in enumerate(left) if n]
        used = dict(zip(alive, _best_fill([sizes[k] for k in alive], [left[k] for k in alive], capacity)))
        used = {k: n for k, n in used.items() if n}
        times = min(left[k] // n for k, n in used.items())
        for k, n in used.items():
            left[k] -= n * times
        while times:  # as long a run as the actual lengths stay the same
            slots = []
            alike = min([times, *(members[k][0][2] // n for k, n in used.items())])
            if alike:
                for k, n in used.items():
                    run = members[k][0]
                    slots.append((run[0], run[1], n))
                    run[1] += n * alike
                    run[2] -= n * alike
                    if not run[2]:
                        members[k].pop(0)
            else:
                alike = 1
                for k, n in used.items():
                    while n:
                        run = members[k][0]
                        take = min(n, run[2])
                        slots.append((run[0], run[1], take))
                        run[1], run[2], n = run[1] + take, run[2] - take, n - take
                        if not run[2]:
                            members[k].pop(0)
            bins.append((alike, slots))
            times -= alike
    by_room: dict[int, list] = {}
    rooms = 0  # bit r is set while sequences with room for r tokens are open

    def put(count: int, slots: list[tuple[int, int, int]]) -> None:
        nonlocal rooms
        r = capacity - sum(length * per for length, _, per in slots)
        by_room.setdefault(r, []).append((count, slots))
        rooms |= 1 << r

    for count, slots in bins:
        put(count, slots)
    for length in sorted((n for n, c in counts.items() if n <= capacity * small and c), reverse=True):
        number, count = 0, counts[length]
        while count:
            fitting = rooms >> length
            if fitting:
                r = length + (fitting & -fitting).bit_length() - 1
                alike, slots = by_room[r].pop()
                if not by_room[r]:
                    rooms ^= 1 << r
            else:
                r, slots = capacity, []
                alike = -(-count // (capacity // length))
            per = min(r // length, count)
            filled = min(alike, count // per)
            put(filled, [*slots, (length, number, per)])
            number, count = number + filled * per, count - filled * per
            if alike > filled:
                rest = [(n, first + filled * p, p) for n, first, p in slots]
                if rest:
                    put(alike - filled, rest)
    rows, sequence = [], 0
    for same in by_room.values():
        for count, slots in same:
            offset = 0
            for length, first, per in slots:
                rows.append((length, first, per, sequence, offset))
                offset += length * per
            sequence += count
    return sequence, np.array(sorted(rows), np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, encoder: TextEncoder, capacity: int, end_id: int) -> DataFrame:
    """Documents as token pieces of at most ``capacity``, ``end_id`` after each document."""
    end = np.uint32(end_id).astype("<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for id_, ids in zip(batch.column(0).to_pylist(), encoder(batch.column(1))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((id_, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            names = ["id", "piece", "start", "length", "ids_crc32"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.mapInArrow(cut, _PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Place every token of every document in a sequence of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file. A document is its ids and then
    ``end_id``; only longer ones are cut. Returns one row per piece: ``doc_id``,
    ``piece`` (from 0), ``start`` (its document's ids before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers),
    ``sequence_id`` and ``offset`` (its place there, without gaps from 0).
    A missing or empty text is one piece that holds ``end_id`` alone. Each row counts
    as a document of its own, so repeated rows and ids, or missing ids, are packed one
    by one. Other columns are ignored.
    """
    pieces = written(token_pieces(plain_documents(docs, id_col, text_col), TextEncoder(tokenizer), capacity, end_id), "pieces")
    # One row per length: bounded by the capacity.
    runs = pieces.groupBy("length").agg(F.ceil(F.count("*") / _RUN).alias("runs"))
    salt = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.col("runs")).cast("int")
    pieces = pieces.join(F.broadcast(runs), "length").select("id", "piece", "start", "length", "ids_crc32", salt.alias("salt"))
    counts = pieces.groupBy("length", "salt").count().orderBy("length", "salt").toArrow()
    lengths, salts, n = (counts[c].to_numpy().astype(np.int64) for c in ("length", "salt", "count"))
    before = np.cumsum(n) - n
    firsts = np.searchsorted(lengths, lengths)
    before -= before[firsts] if len(before) else 0
    totals = np.bincount(lengths, weights=n, minlength=1).astype(np.int64) if len(n) else np.zeros(1, np.int64)
    plan = plan_sequences({int(k): int(totals[k]) for k in np.flatnonzero(totals)}, capacity)
    salted = int(salts.max(initial=0)) + 1
    keys = lengths * salted + salts
    numbered = pieces.withColumn("number", F.row_number().over(Window.partitionBy("length", "salt").orderBy("id", "piece", "ids_crc32")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = int(plan[:, 1].max(initial=0)) + 1
        starts = plan[:, 0] * width + plan[:, 1]
        for batch in batches:
            length, run, number = (batch.column(k).to_numpy().astype(np.int64) for k in (3, 5, 6))
            number = number - 1 + before[np.searchsorted(keys, length * salted + run)]
            row = plan[np.searchsorted(starts, length * width + np.minimum(number, width - 1), side="right") - 1]
            number -= row[:, 1]
            columns = [pa.array(row[:, 3] + number // row[:, 2]), pa.array(row[:, 4] + number % row[:, 2] * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *columns], ["doc_id", *batch.schema.names[1:5], "sequence_id", "offset"])

    return numbered.mapInArrow(place, _PIECES.replace("id long", "doc_id long", 1) + ", sequence_id long, offset long")
