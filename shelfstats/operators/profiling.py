"""Table profiles: shape, per-column presence, numeric summaries.

Each profile is a single aggregate over the table (or over a narrow
``(column, value)`` unpivot of it); nothing is collected to the driver.
Exact quartiles avoid ``percentile``, whose buffer holds every distinct
value of a column in one task: values are counted per distinct value,
range-sorted across the cluster, given rank ranges by running counts, and
only the few ranks the interpolation needs are picked out.  In summaries, a
sketch first tells which values lie near a quartile, and only these are
ranked; all others are merely counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstats.functions.measures import nan_to_null, qcol
from shelfstats.storage import stored

QUARTILES = (0.25, 0.5, 0.75)
_BRACKET = 0.001  # distance in rank, as a share, between a quantile and either end of its bracket
_SMALL = 10_000  # up to so many values, brackets would not surely hold the ranks next to a quantile


def table_shape(df: DataFrame) -> DataFrame:
    """One row: number of rows and number of columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns"))


def _present(field: T.StructField) -> Column:
    c = qcol(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        c = nan_to_null(c)
    return c


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, type and count of present values.

    NaN counts as missing in float columns.  One pass over the table.
    """
    entries = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.count(_present(f)).alias("non_null"),
        )
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    return df.agg(F.array(*entries).alias("p")).select(F.inline("p"))


def unpivot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Narrow ``(column, value)`` rows of numeric columns as double; NULL and NaN dropped."""
    entries = [
        F.struct(F.lit(c).alias("column"), nan_to_null(qcol(c).cast("double")).alias("value")) for c in columns
    ]
    return df.select(F.inline(F.array(*entries))).where(F.col("value").isNotNull())


def near_quantiles(probs: Sequence[float] = QUARTILES) -> Column:
    """Aggregate: values a little below and a little above each quantile of ``value``, in order.

    The sketch errs by a ten-thousandth of all ranks at most, a tenth of the distance kept from the quantile.
    """
    around = [F.lit(min(max(p + side * _BRACKET, 0.0), 1.0)) for p in sorted(probs) for side in (-1, 1)]
    return F.percentile_approx("value", F.array(*around), round(10 / _BRACKET))


def _values_near(long: DataFrame, counts: DataFrame, bounds: int) -> DataFrame:
    """Counts of the values inside the brackets of ``near``, and of all values between two brackets together.

    The latter stand under the least of them, so the order stays. Columns with few values keep them all.
    """
    # One row per column: bounded by the table's width.
    rows = long.join(F.broadcast(counts.select("column", "count", "near")), "column")
    below = sum(((F.col("near")[k] < F.col("value")).cast("int") for k in range(bounds)), F.lit(0))  # odd inside a bracket
    inside = (F.col("count") < _SMALL) | (below % 2 == 1) | F.array_contains("near", F.col("value"))
    rows = rows.select("column", "value", F.when(inside, F.col("value")).alias("own"), F.when(~inside, below).alias("between"))
    return rows.groupBy("column", "own", "between").agg(F.min("value").alias("value"), F.count(F.lit(1)).alias("__cnt")).drop("own", "between")


def exact_quantiles(long: DataFrame, counts: DataFrame, probs: Sequence[float] = QUARTILES,
                    names: Sequence[str] = ("q25", "q50", "q75")) -> DataFrame:
    """Exact quantiles by linear interpolation, one row per ``column`` of a long table.

    For n sorted values x0..x(n-1) and probability p, with h = (n-1)p:
    x[floor h] + (h - floor h) * (x[ceil h] - x[floor h]).  ``counts`` holds
    one row per column with its ``count``.

    With ``near`` in ``counts`` (see ``near_quantiles``), only values close to a
    quantile are told apart; those between two such brackets count as one.

    Values are first counted per ``(column, value)`` -- a partial aggregate,
    so a value repeated billions of times becomes one row and no task sees a
    hot key.  What is left is range-partitioned, each value's rank
    range comes from a running count inside its partition plus the counts of
    earlier partitions, and only the values covering the two ranks each
    quantile needs are picked out (an equi-join on the column against a set
    bounded by the query).  One small aggregate assembles the quantiles.
    """
    spark = long.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = _values_near(long, counts, 2 * len(probs)) if "near" in counts.columns else long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("__cnt"))
    ranged = distinct.repartitionByRange(n_parts, "column", "value").withColumn("__part", F.spark_partition_id())
    ranged = stored(ranged, "ranged_values")  # a second run might split the ranges elsewhere
    running = Window.partitionBy("__part", "column").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = ranged.withColumn("__cum", F.sum("__cnt").over(running))
    # Rows of earlier partitions of the same column: one row per (partition, column).
    earlier = Window.partitionBy("column").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("__part", "column")
        .agg(F.sum("__cnt").alias("__tot"))
        .select("__part", "column", F.coalesce(F.sum("__tot").over(earlier), F.lit(0)).alias("__off"))
    )
    spans = cumulative.join(F.broadcast(offsets), ["__part", "column"]).select(
        "column",
        "value",
        (F.col("__off") + F.col("__cum") - F.col("__cnt")).alias("__from"),
        (F.col("__off") + F.col("__cum") - 1).alias("__to"),
    )

    def h(p: float) -> Column:
        return (F.col("count") - 1).cast("double") * F.lit(float(p))

    wanted = counts.select(
        "column",
        F.explode(
            F.array(*[
                F.struct(F.lit(i).alias("i"), F.lit(side).alias("side"), fn(h(p)).cast("long").alias("__k"))
                for i, p in enumerate(probs)
                for side, fn in (("lo", F.floor), ("hi", F.ceil))
            ])
        ).alias("w"),
    ).select("column", "w.i", "w.side", "w.__k")
    # At most two ranks per probability and column: a bounded broadcast side.
    vals = spans.join(
        F.broadcast(wanted).alias("w"),
        (spans["column"] == F.col("w.column")) & F.col("w.__k").between(spans["__from"], spans["__to"]),
    ).select(spans["column"], "i", "side", "value")
    ends = vals.groupBy("column").agg(
        *[F.max(F.when((F.col("i") == i) & (F.col("side") == side), F.col("value"))).alias(f"__{side}{i}")
          for i in range(len(probs)) for side in ("lo", "hi")]
    )
    out = ends.join(counts.select("column", "count"), "column")
    cols = []
    for i, (p, name) in enumerate(zip(probs, names)):
        frac = h(p) - F.floor(h(p))
        lo, hi = F.col(f"__lo{i}"), F.col(f"__hi{i}")
        cols.append((lo + frac * (hi - lo)).alias(name))
    return out.select("column", *cols)


def _named_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column name, so that columns without any value are reported too."""
    return df.sparkSession.createDataFrame([(c,) for c in columns], "column string")


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min, exact quartiles and max per column."""
    long = unpivot_values(df, columns)
    stats = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        near_quantiles().alias("near"),
    )
    stats = stored(stats, "column_statistics")  # read several times below
    quart = exact_quantiles(long, stats)
    named = _named_columns(df, columns).join(stats, "column", "left").fillna(0, ["count"])
    return named.join(quart, "column", "left").select(
        "column", "count", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def approx_numeric_summary(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Count, min, approximate quartiles and max per column in one aggregate.

    Quartiles come from mergeable Greenwald-Khanna summaries; each is a value
    of the column whose rank is within ``count / accuracy`` of the exact rank.
    """
    long = unpivot_values(df, columns)
    probs = F.array(*[F.lit(p) for p in QUARTILES])
    stats = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"),
        F.min("value").alias("min"),
        F.percentile_approx("value", probs, accuracy).alias("__q"),
        F.max("value").alias("max"),
    )
    return (
        _named_columns(df, columns)
        .join(stats, "column", "left")
        .fillna(0, ["count"])
        .select(
            "column", "count", "min",
            F.col("__q")[0].alias("q25"), F.col("__q")[1].alias("q50"), F.col("__q")[2].alias("q75"),
            "max",
        )
    )
