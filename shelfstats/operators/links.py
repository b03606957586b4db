"""Rows that belong together because a chain of shared values connects them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.operators.cleaning import drop_missing_keys
from shelfstats.storage import stored


def linked_members(pairs: DataFrame, member: str, group: str) -> DataFrame:
    """The least member that every ``member`` reaches through shared groups, as ``root``; members that share none are left out.

    ``pairs`` says which member is in which group. Only groups with several members matter. They become links to their
    least member, which are rewired until every member hangs on its root: in turn, a node's greater and then its smaller
    neighbours are tied to its least one. That takes few passes even for long chains, and no task holds a whole group.
    """
    pairs = drop_missing_keys(pairs.select(member, group), (member, group))
    heads = pairs.groupBy(group).agg(F.min(member).alias("low"), F.max(member).alias("high")).where("low < high")
    links = pairs.join(heads, group).select(F.col(member).alias("high"), "low").where("low < high").distinct()
    links, before = stored(links, "links"), None
    while True:
        ends = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = ends.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
        up = links.withColumnRenamed("low", "node").join(least, "node")
        up = up.select("high", F.least("root", "node").alias("low")).distinct()
        least = up.groupBy("high").agg(F.min("low").alias("root"))
        down = up.join(least, "high").select(F.col("low").alias("high"), F.col("root").alias("low")).where("low < high")
        tied = least.select("high", F.col("root").alias("low"))
        links = stored(down.unionByName(tied).distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("low").alias(member), F.col("low").alias("root")).distinct()
    return roots.unionByName(links.select(F.col("high").alias(member), F.col("low").alias("root")))
