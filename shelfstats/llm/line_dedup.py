"""Drop lines that many documents share, such as menus, licences and footers.

Only hashes of lines travel. They are dealt out by ranges of (hash, document), so a
line in a third of all documents spreads over many tasks, and sorted by hash,
then document, so one pass sees each line's first holder and then the others. The
outcome is a small compressed bitmap per document that loses lines.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import discard, written
from .words import SPACES

_BLANKS = SPACES.decode()
_HELD = "h1 long, h2 long, id long, row long, lines binary"
_NO_ID = -(1 << 63)


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Whole rows as ``document``, with ``id``, ``text`` and ``row``, which is equal for rows that repeat both."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    id_ = F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(_NO_ID))
    return docs.select(F.struct("*").alias("document"), id_.alias("id"), text.alias("text"), F.xxhash64(id_, text).alias("row"))


def _held_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Each long line of each document once, as a 128-bit hash with its places in the text."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, ids, rows, places = [], [], [], []
            for id_, text, row in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                found: dict[bytes, list[int]] = {}
                for k, line in enumerate(text.as_py().split("\n")):
                    line = line.strip(_BLANKS)
                    if len(line) >= min_chars:
                        found.setdefault(hashlib.md5(line.encode().lower(), usedforsecurity=False).digest(), []).append(k)
                digests += found
                places += [np.array(p, "<u4").tobytes() for p in found.values()]
                ids += [id_] * len(found)
                rows += [row] * len(found)
            hashes = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            columns = [hashes[:, 0].copy(), hashes[:, 1].copy(), pa.array(ids, pa.int64()), pa.array(rows, pa.int64()), pa.array(places, pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["h1", "h2", "id", "row", "lines"])

    return docs.select("id", "text", "row").mapInArrow(lines, _HELD)


def _dropped(held: DataFrame, min_docs: int) -> DataFrame:
    """The rows of ``held`` whose lines go: all but those of a common line's largest document."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = None  # of the line whose holders pass by
        first_line = True  # it may have begun in the task before
        waiting: list[tuple] = []  # its rows while fewer than min_docs documents hold it
        holders: list[tuple] = []  # one row for each of its first min_docs documents
        out: list[tuple] = []

        def close(last: bool) -> None:
            if last and not first_line:
                # The next task may hold more of this line's documents, so it has to be settled with them.
                out.extend((*r, True) for r in (waiting if len(holders) < min_docs else holders))

        for batch in batches:
            h1, h2 = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            same = (h1[1:] == h1[:-1]) & (h2[1:] == h2[:-1])
            busy = np.ones(len(h1), bool)  # rows that differ from both neighbours and from the borders need no look
            busy[1:-1] = same[:-1] | same[1:]
            busy = np.flatnonzero(busy)
            for row in zip(*(c.to_pylist() for c in batch.take(pa.array(busy)).columns)):
                if row[:2] != key:
                    if key is not None:
                        close(False)
                        first_line = False
                    key, waiting, holders, top = row[:2], [], [], row[2]
                if first_line:
                    out.append((*row, True))
                    continue
                if len(holders) < min_docs:
                    if not holders or holders[-1][2] != row[2]:
                        holders.append((*row[:4], b""))
                    waiting.append(row)
                    if len(holders) == min_docs:
                        out.extend((*r, False) for r in waiting if r[2] != top)
                        waiting = []
                else:
                    out.append((*row, False))
            yield rows_of(out)
            out.clear()
        close(True)
        yield rows_of(out)

    def rows_of(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64()] * 4 + [pa.binary(), pa.bool_()]
        columns = list(zip(*rows)) or [()] * 6
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["h1", "h2", "id", "row", "lines", "open"])

    order = ["h1", "h2", F.desc("id"), "row"]
    found = held.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(stream, _HELD + ", open boolean")
    found = written(found, "common-lines")
    discard(held)
    # At most the first and the last line of each task are open: a table as long as the number of tasks.
    open_ = found.where("open")
    common = open_.groupBy("h1", "h2").agg(F.countDistinct("id").alias("docs"), F.max("id").alias("top")).where(F.col("docs") >= min_docs)
    settled = open_.join(F.broadcast(common), ["h1", "h2"]).where("id < top and length(lines) > 0")
    return found.where("not open").select("row", "lines").unionByName(settled.select("row", "lines"))


def _bitmaps(dropped: DataFrame) -> DataFrame:
    """``row`` and ``keep``: a compressed bitmap with a 0 for each dropped line, up to the last one."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for parts in batch.column(1).to_pylist():
                places = np.frombuffer(b"".join(parts), "<u4")
                keep = np.ones(int(places.max()) // 8 * 8 + 8, np.uint8)
                keep[places] = 0
                maps.append(zlib.compress(np.packbits(keep).tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(maps, pa.binary())], ["row", "keep"])

    return dropped.groupBy("row").agg(F.collect_list("lines").alias("lines")).mapInArrow(pack, "row long, keep binary")


def common_line_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Which lines to drop: ``row`` (xxhash64 of id and text) and ``keep`` for each document that loses lines.

    A line counts without white space at its ends and with A-Z as a-z. One of at
    least ``min_chars`` characters that at least ``min_docs`` documents hold stays only in
    the largest of them. Rows that repeat an id count as one document when holders are
    counted; rows without an id as one that comes before all others.
    """
    return _bitmaps(_dropped(written(_held_lines(_keyed(docs, id_col, text_col), min_chars), "lines"), min_docs))


def line_dedup(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Apply ``common_line_bitmaps``: one row per row of ``docs``.

    ``document`` is the whole row with its text's common lines taken out, ``n_lines`` the
    lines before that, ``n_dropped`` those taken out. An empty text is one empty
    line; a missing text counts as empty and stays missing.
    """
    rows = _keyed(docs, id_col, text_col).select("document", "row")
    rows = rows.join(common_line_bitmaps(docs, id_col, text_col, min_chars, min_docs), "row", "left").select("document", "keep")
    schema = rows.select("document").schema.add("n_lines", "long").add("n_dropped", "long")
    place = docs.columns.index(text_col)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = batch.column(0)
            fields = documents.flatten()
            texts, before, gone = [], [], []
            for text, keep in zip(fields[place], batch.column(1)):
                text, keep = text.as_py(), keep.as_py()
                n, dropped = (text or "").count("\n") + 1, 0
                if keep is not None:
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
                    left = [line for k, line in enumerate(text.split("\n")) if k >= len(bits) or bits[k]]
                    text, dropped = "\n".join(left), n - len(left)
                texts.append(text)
                before.append(n)
                gone.append(dropped)
            fields[place] = pa.array(texts, fields[place].type)
            changed = pa.StructArray.from_arrays(fields, fields=list(documents.type))
            yield pa.RecordBatch.from_arrays([changed, pa.array(before, pa.int64()), pa.array(gone, pa.int64())], ["document", "n_lines", "n_dropped"])

    return rows.mapInArrow(apply, schema)


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` in all its columns, without its common lines."""
    return line_dedup(docs, id_col, text_col, min_chars, min_docs).select("document.*")
