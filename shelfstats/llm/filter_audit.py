"""How the filters of a corpus overlap: what each removes alone, and after the others in every order.

Texts count only by the set of filters that they fail, so the audit needs a few numbers per part and
set, however many texts there are. For each order of the filters, a set's removal step is the minimum
over its filters of their place in that order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import written

#: What ``text_failures`` checks, by the letter of its column.
TEXT_FILTERS = {
    "A": "under 50 words",
    "B": "under 65 % of words are distinct",
    "C": "over 5 % of characters are A-Z",
    "D": "holds one of # $ % & * |",
    "E": "a smaller id has the same text",
}
_NO_ID = (1 << 63) - 1
_COUNTS = ["kept", "removed", "redundant", "unique_fails"]


def removal_steps(n: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of ``n`` filters, and for each set of failed ones (as bits) and order the step that removes it.

    Steps count from 0; ``n`` means that nothing removes the text.
    """
    orders = np.array(list(permutations(range(n))))
    places = np.argsort(orders, axis=1)  # the inverse of each order: where a filter stands in it
    failed = np.arange(1 << n)[:, None] >> np.arange(n) & 1
    cost = np.where(failed == 1, 0, n)
    return orders, np.minimum((cost[:, None, :] + places[None]).min(axis=2), n)


def text_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without its text, as ``document``, with one column per entry of ``TEXT_FILTERS``: true where the text fails.

    Words are runs of characters other than ASCII white space; a missing text counts as empty. A text that several
    rows share passes ``E`` in those with its smallest id. Rows without an id come after all others.
    """
    text, id_ = F.coalesce(F.col(f"`{text_col}`"), F.lit("")), F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(_NO_ID))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*others).alias("document"), id_.alias("id"), text.alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    rows = rows.select(
        "document",
        "id",
        F.sha2("text", 256).alias("key"),
        (F.size("words") < 50).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 65 * F.size("words")).alias("B"),
        (100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 5 * F.length("text")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"),
    )
    rows = written(rows, "text-failures")
    # Counted before the join, so that a text in very many rows is no hot key: the join is on ids.
    first = rows.groupBy("key").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    return rows.join(first, ["id", "key"], "left").select("document", "A", "B", "C", "D", F.col("first").isNull().alias("E"))


def filter_interactions(rows: DataFrame, filters: Sequence[str], part_col: str, weights: Sequence[str] = ()) -> DataFrame:
    """Effect of every step of every order of ``filters``, per value of ``part_col``.

    ``filters`` are boolean columns, true where a row fails; null counts as false. Their names, joined, spell an order.
    ``weights`` are columns of whole numbers; null counts as 0. A missing part counts as the empty one. Returns ``part``,
    ``filter_order``, ``step`` (from 1) and, for the rows of that part: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter but removed before), ``unique_fails`` (failing no other filter), ``shapley`` (removed by
    its filter, summed over all orders) and ``<weight>_lost``, the weights removed by it. No rows give no parts. There are
    n! orders of n filters, so this is for up to 7 of them.
    """
    n = len(filters)
    orders, steps = removal_steps(n)
    names = ["".join(filters[f] for f in order) for order in orders]
    failed = sum((F.coalesce(F.col(f"`{f}`"), F.lit(False)).cast("int") * (1 << k) for k, f in enumerate(filters)), F.lit(0))
    part = F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit(""))
    chosen = [F.coalesce(F.col(f"`{w}`").cast("long"), F.lit(0)).alias(f"w{k}") for k, w in enumerate(weights)]
    sums = [F.count("*").alias("n"), *(F.sum(f"w{k}").alias(f"w{k}") for k in range(len(weights)))]
    sets = rows.select(part.alias("part"), failed.alias("failed"), *chosen).groupBy("part", "failed").agg(*sums)
    parts = sets.groupBy("part").agg(F.collect_list(F.array(F.col("failed").cast("long"), "n", *(f"w{k}" for k in range(len(weights))))).alias("sets"))
    columns = [*_COUNTS, "shapley", *(f"{w}_lost" for w in weights)]
    schema = "part string, filter_order string, step int, " + ", ".join(f"`{c}` long" for c in columns)

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = np.arange(len(orders))
        for batch in batches:
            for first in range(0, len(batch), 200):
                some = batch.slice(first, 200)
                sums = np.zeros((1 + len(weights), len(some), 1 << n), np.int64)
                for k, found in enumerate(some.column(1).to_pylist()):
                    for which, *values in found:
                        sums[:, k, which] = values
                removed = np.zeros((*sums.shape[:2], len(orders), n + 1), np.int64)
                for which in range(1 << n):
                    removed[:, :, every, steps[which]] += sums[:, :, which, None]
                removed = removed[..., :n]
                fails = np.stack([sums[0][:, np.arange(1 << n) >> f & 1 == 1].sum(axis=1) for f in range(n)], axis=1)
                by_filter = np.zeros((len(some), n), np.int64)
                for f in range(n):
                    by_filter[:, f] = removed[0][:, orders == f].sum(axis=1)
                kept = sums[0].sum(axis=1)[:, None, None] - np.cumsum(removed[0], axis=2)
                unique = sums[0][:, 1 << np.arange(n)]
                values = [kept, removed[0], fails[:, orders] - removed[0], unique[:, orders], by_filter[:, orders], *removed[1:]]
                cells = len(orders) * n
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column(0).take(pa.array(np.repeat(np.arange(len(some)), cells))),
                        pa.array(np.tile(np.repeat(np.array(names, object), n), len(some)), pa.string()),
                        pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), len(some) * len(orders))),
                        *(pa.array(v.reshape(-1)) for v in values),
                    ],
                    ["part", "filter_order", "step", *columns],
                )

    return parts.mapInArrow(audit, schema)
