"""Product-to-sales snapshots: one row per product, tiers, totals per snapshot.

A snapshot holds an ordered list of ``{Product, Sales}`` entries.  Per
snapshot totals are computed on the array itself with higher-order
functions (no explode, no shuffle); per-product reports explode the list,
which is a narrow, per-row operation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.functions.thresholds import RULE_SETS, label_text, named_band, seller_tier

ENTRY_COLUMNS = ("Product", "Sales")


def snapshot_entries(snapshots: DataFrame, keep: tuple[str, ...] = ("snapshot_id",)) -> DataFrame:
    """One row per list element: ``keep``, position (1-based), Product, Sales.

    NULL or empty lists give no rows.
    """
    return snapshots.select(*keep, F.posexplode("entries").alias("__pos", "__e")).select(
        *keep,
        (F.col("__pos") + 1).cast("int").alias("position"),
        F.col("__e.Product").alias("Product"),
        F.col("__e.Sales").alias("Sales"),
    )


def seller_tiers(snapshots: DataFrame) -> DataFrame:
    entries = snapshot_entries(snapshots)
    return entries.select("snapshot_id", "Product", "Sales", seller_tier("Sales").alias("tier"))


def tier_labels(snapshots: DataFrame) -> DataFrame:
    """Display text ``'Product: tier'`` for every entry."""
    entries = snapshot_entries(snapshots)
    return entries.select("snapshot_id", "Product", label_text("Product", seller_tier("Sales")).alias("label"))


def threshold_labels(snapshots: DataFrame, rule_sets: tuple[str, ...] | None = None) -> DataFrame:
    """Every entry labelled by each named rule set (first matching rule wins)."""
    names = rule_sets or tuple(n for n in RULE_SETS if n != "seller_tier")
    entries = snapshot_entries(snapshots)
    return entries.select("snapshot_id", "Product", "Sales", *[named_band("Sales", n).alias(n) for n in names])


def _present_sales(entries_col: str = "entries"):
    return F.filter(F.transform(F.col(entries_col), lambda e: e["Sales"]), lambda s: s.isNotNull())


def snapshot_totals(snapshots: DataFrame) -> DataFrame:
    """Per snapshot: total of present Sales (0 when none) and their mean (NULL when none)."""
    sales = _present_sales()
    total = F.aggregate(sales, F.lit(0).cast("long"), lambda acc, s: acc + s)
    n = F.size(sales)
    return snapshots.select(
        "snapshot_id",
        F.coalesce(total, F.lit(0).cast("long")).alias("total_sales"),
        F.when(F.coalesce(n, F.lit(0)) > 0, total.cast("double") / n.cast("double")).alias("average_sales"),
    )


def overall_totals(snapshots: DataFrame) -> DataFrame:
    """One row: total and mean of present Sales over all entries of all snapshots."""
    sales = _present_sales()
    per = snapshots.select(
        F.aggregate(sales, F.lit(0).cast("long"), lambda acc, s: acc + s).alias("__t"),
        F.size(sales).alias("__n"),
    ).where(F.col("__n") > 0)
    return per.agg(
        F.coalesce(F.sum("__t"), F.lit(0).cast("long")).alias("total_sales"),
        (F.sum("__t").cast("double") / F.sum("__n").cast("double")).alias("average_sales"),
    )


def store_tier_counts(snapshots: DataFrame) -> DataFrame:
    """Per store and seller tier: number of entries and total Sales."""
    entries = snapshot_entries(snapshots, keep=("store_id",))
    return (
        entries.withColumn("tier", seller_tier("Sales"))
        .groupBy("store_id", "tier")
        .agg(F.count(F.lit(1)).alias("n_entries"), F.coalesce(F.sum("Sales"), F.lit(0).cast("long")).alias("total_sales"))
    )


def tier_changes(snapshots: DataFrame) -> DataFrame:
    """Entries whose seller tier differs from that of the same product in the store's snapshot before.

    A store's snapshots follow each other by time, then id; those without the product are passed over. Names count as
    written, case and edge spaces included. The first entry of a product in a store is no change.
    """
    entries = snapshot_entries(snapshots, keep=("store_id", "snapshot_id", "taken_at")).withColumn("tier", seller_tier("Sales"))
    history = Window.partitionBy("store_id", "Product").orderBy("taken_at", "snapshot_id")
    before = F.lag(F.struct("tier", "Sales")).over(history)
    return entries.withColumn("before", before).where(F.col("tier") != F.col("before.tier")).select(
        "store_id", "Product", "snapshot_id", "taken_at",
        F.col("before.tier").alias("previous_tier"), "tier",
        F.col("before.Sales").alias("previous_sales"), "Sales",
    )
