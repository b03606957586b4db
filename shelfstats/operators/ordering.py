"""Ordering, positional numbering and top-k.

Row numbers over a whole table are computed without a single-partition
window: rows are range-partitioned on the sort keys, sorted inside each
partition, and each row's number is its position in its partition plus the
number of rows in all earlier partitions.  The ranged rows are written once,
because ranges come from sampling and a second run may split them elsewhere.
Only the per-partition counts
(one row per partition) cross the network to be broadcast back, so the job
scales with the cluster and tolerates skewed keys that the range sampler
splits across partitions.

Top-k uses ``orderBy().limit(k)``, which Spark plans as a per-partition
top-k followed by a merge (``TakeOrderedAndProject``); top-k per group uses a
ranking window that Spark limits per partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.storage import stored

_PART = "__part"
_POS = "__pos"
_OFFSET = "__offset"


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "row_no",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based row number in ``order`` to every row, fully distributed.

    Rows equal in every sort key get consecutive numbers in arbitrary order.
    A range partitioner cannot split rows with identical keys, so callers
    whose keys repeat heavily should count per distinct key first and number
    the counts, as the exact quantiles do; the callers here number distinct
    weeks, distinct departments, or fact rows whose full sort key (net
    sales, SKU, item, week) repeats only in small groups.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33))
    )
    ranged = stored(ranged, "numbered_rows")
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count, so safe to broadcast.
    offsets = (
        ranged.groupBy(_PART)
        .agg(F.count(F.lit(1)).alias("__n"))
        .select(_PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFFSET))
    )
    numbered = ranged.join(F.broadcast(offsets), _PART)
    return numbered.withColumn(name, F.col(_OFFSET) + F.col(_POS) + F.lit(1)).drop(_PART, _POS, _OFFSET)


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    values: dict[str, str],
    row_no: str = "row_no",
    total_suffix: str = "_total",
) -> DataFrame:
    """Add row numbers and running sums over the whole table in ``order``, without a task that sees all rows.

    ``values`` maps columns to the names of their running sums, which include the row itself; the sum
    over all rows is added under the same name with ``total_suffix``. Rows are ranged and written as in
    ``number_rows``; each range is summed by itself and starts from the sums of all ranges before it.
    ``order`` should tell rows apart. Decimal values give the same sums however rows are ranged.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(df.repartitionByRange(n, *order).withColumn(_PART, F.spark_partition_id()), "running_totals")
    parts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_OFFSET), *[F.sum(c).alias(f"__{name}") for c, name in values.items()])
    # One row per range: bounded by the partition count, so safe to sum in one task and to broadcast.
    before, every = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    sums = [_OFFSET, *(f"__{name}" for name in values.values())]
    starts = parts.select(
        _PART,
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in sums],
        *[F.coalesce(F.sum(f"__{name}").over(every), F.lit(0)).alias(name + total_suffix) for name in values.values()],
    )
    within = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = ranged.withColumn(_POS, F.row_number().over(Window.partitionBy(_PART).orderBy(*order)))
    rows = rows.withColumns({name: F.coalesce(F.sum(c).over(within), F.lit(0)) for c, name in values.items()})
    rows = rows.join(F.broadcast(starts), _PART)
    rows = rows.withColumns({row_no: F.col(_OFFSET) + F.col(_POS)} | {name: F.col(name) + F.col(f"__{name}") for name in values.values()})
    return rows.drop(_PART, _POS, _OFFSET, *[f"__{name}" for name in values.values()])


def sort_desc(df: DataFrame, measure: str | Column, ties: Sequence[str | Column] = ()) -> DataFrame:
    """Sort by ``measure`` descending with missing values last, ties by ``ties`` ascending."""
    m = F.col(measure) if isinstance(measure, str) else measure
    return df.orderBy(m.desc_nulls_last(), *[_asc(t) for t in ties])


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int = 10,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, with their rank in the group."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def _asc(c: str | Column) -> Column:
    return F.col(c).asc_nulls_last() if isinstance(c, str) else c
