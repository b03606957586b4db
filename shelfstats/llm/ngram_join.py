"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Two documents link when their sets of n-word shingles overlap by at least a
given share of their union. The join is exact:

1. Shingles get one global order, rare ones first. A shingle's frequency comes
   from a table of counts, filled from all texts, whose slots grow with the documents up to a limit.
   Only the speed depends on how well the table tells frequencies apart.
2. A document's prefix holds so many of its first shingles that two linked
   documents must share one. Texts with the same shingles count once.
3. Documents with a common prefix shingle and similar sizes are compared with
   the one among them in which that shingle comes first, their pivot, unless the
   shingle's places or counts of the other shingles rule out every link. This
   gives the set of shingles in which a document differs from its pivot.
4. Documents that share a pivot compare these small differences, which give
   the exact overlap of any two of them. So a thousand edited copies of one text
   need a thousand comparisons of whole texts, not half a million.
5. Links form groups, each named by its smallest document.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .tables import discard, plain_documents, written
from .words import mix, shingle_sets

_SLOTS = (1 << 18, 1 << 26)  # least and most slots of the table of counts, a byte each
_MARKS = (1 << 20, 1 << 27)  # the same for the table of documents to compare, a bit each
_BINS = 64
_CELL = 512
_NO_ID = -(1 << 63)


def _slot(shingles: np.ndarray, slots: int) -> np.ndarray:
    return (shingles & np.uint64(slots - 1)).astype(np.int64)


def _table_size(docs: int, limits: tuple[int, int]) -> int:
    """A power of two within ``limits``, about 32 slots a document."""
    return min(max(1 << (32 * docs).bit_length(), limits[0]), limits[1])


def shingle_frequencies(docs: DataFrame, n: int) -> np.ndarray:
    """How common the shingles of each slot are, over all documents, in 256 steps.

    Steps are single documents at first and eighths of a doubling from 128 on. Tasks send their counts as
    compressed blocks, so the traffic is small beside the texts.
    """
    slots, width = _table_size(docs.count(), _SLOTS), 1 << 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slots, np.uint32)
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), n):
                np.add.at(total, _slot(shingles, slots), 1)
        for k, block in enumerate(total.reshape(-1, width)):
            if block.any():
                packed = zlib.compress(block.astype(np.min_scalar_type(block.max())).tobytes(), 1)
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([packed])], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, total = None, np.zeros(width, np.int64)

        def steps() -> pa.RecordBatch:
            doublings = np.log2(np.maximum(total, 128) / 128)
            common = np.where(total < 128, total, 128 + np.minimum(8 * doublings, 127)).astype(np.uint8)
            return pa.RecordBatch.from_arrays([pa.array([last], pa.int32()), pa.array([common.tobytes()])], ["block", "steps"])

        for batch in batches:
            for k, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                if k != last:
                    if last is not None:
                        yield steps()
                    last, total = k, np.zeros(width, np.int64)
                raw = zlib.decompress(packed.as_buffer())
                total += np.frombuffer(raw, f"u{len(raw) // width}")
        if last is not None:
            yield steps()

    blocks = docs.select("text").mapInArrow(count, "block int, counts binary").repartition("block").sortWithinPartitions("block")
    found = blocks.mapInArrow(add, "block int, steps binary").toArrow()
    common = np.zeros((slots // width, width), np.uint8)
    for k, steps in zip(found["block"].to_pylist(), found["steps"].to_pylist()):
        common[k] = np.frombuffer(steps, np.uint8)
    return common.reshape(-1)


def _max_difference(size: float, other: float, percent: int) -> float:
    """Most shingles in exactly one of two linked sets of these sizes."""
    return (100 - percent) * (size + other) / (100 + percent)


def _prefixes(docs: DataFrame, n: int, percent: int) -> DataFrame:
    frequency = shingle_frequencies(docs, n)
    schema = "id long, size int, key long, prefix array<long>, bins array<int>"

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, kept, bins = [], [], [], []
            for s in shingle_sets(batch.column(1), n):
                sizes.append(len(s))
                sums.append(np.add.reduce(mix(s)))
                bins.append(np.bincount((s % np.uint64(_BINS)).astype(np.int64), minlength=_BINS).astype(np.int32))
                length = len(s) + (-percent * len(s) // 100) + 1 if len(s) else 0
                # The order's key stands for the shingle: two shingles with one key only add a comparison.
                keys = (frequency[_slot(s, len(frequency))].astype(np.uint64) << np.uint64(55)) | (s >> np.uint64(9))
                if length < len(s):
                    keys = np.partition(keys, length)[:length]
                kept.append(np.sort(keys).astype(np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(k) for k in kept])]).astype(np.int32)
            ends = np.arange(0, _BINS * (len(bins) + 1), _BINS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int32()),
                    pa.array(np.array(sums, np.uint64).astype(np.int64)),
                    pa.ListArray.from_arrays(offsets, np.concatenate([*kept, np.zeros(0, np.int64)])),
                    pa.ListArray.from_arrays(ends, np.concatenate([*bins, np.zeros(0, np.int32)])),
                ],
                ["id", "size", "key", "prefix", "bins"],
            )

    return docs.mapInArrow(prefixes, schema)


def _pairs_with_pivots(texts: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (``key``, ``pivot``) of texts that may link, directly or to others of the same pivot."""
    entries = texts.select("key", "size", F.posexplode("prefix").alias("place", "gram"))
    shared = entries.groupBy("gram").agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a < b").select("gram")
    entries = written(entries.join(shared, "gram"), "shared-grams")
    # Length filter: linked sizes differ by less than one class, so each text joins its own class and the next.
    size_class = F.floor(F.log("size") / F.lit(math.log(100 / percent)) + F.lit(1e-9)).cast("int")
    sized = entries.withColumn("sized", F.explode(F.array(size_class, size_class + 1)))
    first = F.min(F.struct("place", "key", "size")).alias("p")
    groups = sized.groupBy("gram", "sized").agg(first, F.count("*").alias("members")).where("members > 1")
    pairs = sized.join(groups, ["gram", "sized"]).where(F.col("key") != F.col("p.key"))
    # Positional filter: shingles before the first common one lie in one set only.
    most = F.lit((100 - percent) / (100 + percent)) * F.col("size") * F.lit(1 + 100 / percent) + F.lit(1e-6)
    pairs = pairs.where(F.col("place") + F.col("p.place") <= most)
    pairs = pairs.groupBy("key", F.col("p.key").alias("pivot")).agg(F.max("members").alias("members"))
    # Suffix filter, where the pair stands alone: counts per range of shingles, and so sizes, bound the difference from below.
    bins = texts.select("key", "bins", "size").dropDuplicates(["key"])
    pairs = pairs.join(bins, "key").join(bins.select(F.col("key").alias("pivot"), F.col("bins").alias("b"), F.col("size").alias("s")), "pivot")
    apart = F.aggregate(F.zip_with("bins", "b", lambda x, y: F.abs(x - y)), F.lit(0), lambda x, y: x + y)
    pairs = pairs.where((F.col("members") > 2) | (apart * (100 + percent) <= (F.col("size") + F.col("s")) * (100 - percent)))
    pairs = written(pairs.select("key", "pivot"), "pairs")
    discard(entries)
    return pairs


def _whole_texts(docs: DataFrame, texts: DataFrame, pairs: DataFrame, n: int) -> DataFrame:
    """Compressed texts (``key``, ``packed``) of the documents in ``pairs``, and a few others.

    A compressed text takes about a third of the room of its shingles.

    ``paired`` and ``is_pivot`` tell on which side of a pair a text may stand.

    One document stands for all with the same shingles. A bitmap, whose size grows with the documents up to a
    limit, lets the scan skip most others.
    """
    slots = _table_size(docs.count(), _MARKS)
    slot = F.pmod(F.xxhash64("id"), F.lit(slots)).cast("int")
    first = texts.groupBy("key").agg(F.min("id").alias("id"))

    def bitmap(side: str) -> np.ndarray:
        wanted = first.join(pairs.select(F.col(side).alias("key")).distinct(), "key").select((slot + 1).alias("slot"))  # bitmaps count from 1
        parts = wanted.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).toArrow()
        marks = np.zeros((slots // 32768, 4096), np.uint8)
        for part, bits in zip(parts["part"].to_pylist(), parts["bits"].to_pylist()):
            marks[part - 1] = np.frombuffer(bits, np.uint8)
        return marks.reshape(-1)

    paired, pivots = bitmap("key"), bitmap("pivot")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            sides = np.stack([side[at >> 3] >> (at & 7) & 1 for side in (paired, pivots)]).astype(bool)
            used = sides.any(axis=0)
            batch, (is_paired, is_pivot) = batch.filter(pa.array(used)), sides[:, used]
            keys = np.array([np.add.reduce(mix(s)) for s in shingle_sets(batch.column(1), n)], np.uint64).astype(np.int64)
            packed = pa.array([zlib.compress(t.as_py().encode(), 1) for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(is_paired), pa.array(is_pivot), packed], ["key", "paired", "is_pivot", "packed"])

    return written(docs.withColumn("slot", slot).mapInArrow(pack, "key long, paired boolean, is_pivot boolean, packed binary"), "texts")


def _unpacked_sets(packed: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Shingles of compressed texts, a few texts at a time."""
    for first in range(0, len(packed), 64):
        texts = [zlib.decompress(t.as_buffer()) for t in packed.slice(first, 64)]
        yield from shingle_sets(pa.array(texts, pa.large_binary()).cast(pa.large_string()), n)


def _differences(pairs: DataFrame, packed: DataFrame, n: int, percent: int) -> DataFrame:
    """For each pair whether the two link, and how the text differs from its pivot.

    ``added`` holds the text's shingles that the pivot lacks, ``gone`` a bit for each of the pivot's
    sorted shingles, set where the text lacks it. Both stay empty where a pivot has one text only.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivots = batch.column(1).to_numpy()
            fresh = np.ones(len(pivots), bool)  # rows of one pivot follow each other
            fresh[1:] = pivots[1:] != pivots[:-1]
            of_pivots = _unpacked_sets(batch.column(4).filter(pa.array(fresh)), n)
            sizes, added, gone, linked = [], [], [], []
            for x, is_fresh, several in zip(_unpacked_sets(batch.column(3), n), fresh.tolist(), batch.column(2).to_pylist()):
                if is_fresh:
                    p = next(of_pivots)
                at = np.minimum(np.searchsorted(p, x), len(p) - 1)
                shared = p[at] == x
                common = int(shared.sum())
                sizes.append(len(x))
                linked.append(100 * common >= percent * (len(x) + len(p) - common))
                missing = np.ones(len(p), bool)
                missing[at[shared]] = False
                added.append(x[~shared].tobytes() if several else b"")
                gone.append(np.packbits(missing).tobytes() if several else b"")
            columns = [pa.array(sizes, pa.int32()), pa.array(added, pa.binary()), pa.array(gone, pa.binary()), pa.array(linked, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], ["key", "pivot", "size", "added", "gone", "linked"])

    several = pairs.groupBy("pivot").agg((F.count("*") > 1).alias("several"))
    # Only the texts that a side can use take part in its shuffle, as far as a small table of them tells.
    of_pivot = packed.where("is_pivot").select(F.col("key").alias("pivot"), F.col("packed").alias("of_pivot"))
    both = pairs.join(several, "pivot").join(packed.where("paired"), "key").join(of_pivot, "pivot")
    schema = "key long, pivot long, size int, added binary, gone binary, linked boolean"
    return written(both.select("key", "pivot", "several", "packed", "of_pivot").mapInArrow(compare, schema), "differences")


def _links_in_cell(cell: pd.DataFrame, percent: int) -> np.ndarray:
    """Pairs of rows that link, as far as they are needed to connect the rows; rows linked to the pivot count as connected."""
    sizes = cell["size"].to_numpy(np.int64)
    # A shingle of the pivot goes by its place, which is small; the others get their highest bit set.
    parts = [
        np.concatenate([np.frombuffer(a, np.uint64) | np.uint64(1 << 63), np.flatnonzero(np.unpackbits(np.frombuffer(g, np.uint8))).astype(np.uint64)])
        for a, g in zip(cell["added"], cell["gone"])
    ]
    lengths = np.array([len(p) for p in parts])
    owner = np.repeat(np.arange(len(parts)), lengths)
    values, where, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    column = np.cumsum(counts > 1) - 1
    often = counts[where] > 1
    owner, column, width = owner[often], column[where[often]], int((counts > 1).sum())
    common = np.zeros((len(parts), len(parts)), np.float32)
    for lo in range(0, width, 4096):
        here = (column >= lo) & (column < lo + 4096)
        table = np.zeros((len(parts), min(4096, width - lo)), np.float32)
        table[owner[here], column[here] - lo] = 1
        common += table @ table.T
    apart = lengths[:, None] + lengths[None, :] - 2 * common.astype(np.int64)
    link = apart * (100 + percent) <= (sizes[:, None] + sizes[None, :]) * (100 - percent)
    to_pivot = cell["linked"].to_numpy(bool)
    link &= ~(to_pivot[:, None] & to_pivot[None, :])
    pairs = np.argwhere(np.triu(link, 1))
    root = list(range(len(parts)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    tree = []
    for k, (i, j) in enumerate(pairs.tolist()):
        i, j = find(i), find(j)
        if i != j:
            root[i] = j
            tree.append(k)
    return pairs[tree]


def _links_around_pivots(found: DataFrame, percent: int) -> DataFrame:
    """Links between documents of one pivot.

    Documents linked to the pivot are connected through it, so only the others, the open ones, look for links: among
    themselves and with the linked ones. Both are split into blocks, and two blocks meet in a cell of their own.
    """
    groups = found.groupBy("pivot").agg(F.count_if("linked").alias("n_linked"), F.count_if(~F.col("linked")).alias("n_open"))
    groups = groups.where("n_linked + n_open > 1 and n_open > 0")
    groups = groups.select("pivot", *[F.ceil(F.col(f"n_{side}") / _CELL).cast("int").alias(side) for side in ("linked", "open")])
    rows = found.join(groups.withColumnRenamed("linked", "n_linked").withColumnRenamed("open", "n_open"), "pivot")
    block = F.pmod(F.xxhash64("key"), F.when(F.col("linked"), F.col("n_linked")).otherwise(F.col("n_open"))).cast("int")

    def numbers(n: str) -> Column:
        return F.when(F.col(n) > 0, F.sequence(F.lit(0), F.col(n) - 1)).otherwise(F.array().cast("array<int>"))

    def cell(i: Column, j: Column) -> Column:
        return F.struct(i.alias("i"), j.alias("j"))

    # Linked blocks count from -1 downwards.
    own = F.col("block")
    met = F.when(F.col("linked"), F.transform(numbers("n_open"), lambda k: cell(k, -1 - own))).otherwise(
        F.concat(
            F.transform(numbers("n_open"), lambda k: cell(F.least(own, k), F.greatest(own, k))),
            F.transform(numbers("n_linked"), lambda k: cell(own, -1 - k)),
        )
    )
    cells = rows.withColumn("block", block).withColumn("cell", F.explode(met))
    cells = cells.select("pivot", "cell.i", "cell.j", "key", "size", "added", "gone", "linked")

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        keys = cell["key"].to_numpy()
        return pd.DataFrame(keys[_links_in_cell(cell, percent)].reshape(-1, 2), columns=["a", "b"])

    return cells.groupBy("pivot", "i", "j").applyInPandas(link, "a long, b long")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by an ``n``-gram Jaccard similarity of at least ``percent`` hundredths.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (distinct
    shingles) and ``component_id`` (smallest document reachable by links, the
    document itself included). A text of fewer than ``n`` words is one shingle.
    Missing, empty and blank texts have none and link with nothing. Repeated rows link
    like copies. A missing id stays missing and comes before all others, so it also names
    its group. Other columns are ignored. Texts are told apart by a 64-bit hash of their
    shingles.
    """
    docs = plain_documents(docs, id_col, text_col).withColumn("id", F.coalesce("id", F.lit(_NO_ID)))
    rows = written(_prefixes(docs, n, percent), "prefixes")
    texts = rows.where("size > 0")
    pairs = _pairs_with_pivots(texts, percent)
    rows, wide = written(rows.select("id", "size", "key"), "text-keys"), rows
    discard(wide)
    texts = rows.where("size > 0")
    packed = _whole_texts(docs, texts, pairs, n)
    found = _differences(pairs, packed, n, percent)
    discard(packed)
    links = found.where("linked").select(F.col("key").alias("a"), F.col("pivot").alias("b")).unionByName(_links_around_pivots(found, percent))
    links = written(links, "links")
    discard(found)
    groups = connected_components(links).withColumnRenamed("node", "key")
    members = texts.groupBy("key").agg(F.min("id").alias("first")).join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    members = written(members, "members")
    smallest = members.join(members.groupBy("component").agg(F.min("first").alias("smallest")), "component").select("key", "smallest")
    result = rows.select("id", "size", F.when(F.col("size") > 0, F.col("key")).alias("key")).join(smallest, "key", "left")
    smallest = F.coalesce("smallest", "id")
    return result.select(
        F.when(F.col("id") != _NO_ID, F.col("id")).alias("doc_id"),
        F.col("size").cast("long").alias("n_shingles"),
        F.when(smallest != _NO_ID, smallest).alias("component_id"),
    )


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` in all its columns with only the smallest document of each group of ``similar_groups``.

    Rows that repeat the id of the smallest document stay with it.
    """
    groups = similar_groups(docs, id_col, text_col, n, percent)
    gone = groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs[f"`{id_col}`"].cast("long") == gone["_gone"], "left_anti")
