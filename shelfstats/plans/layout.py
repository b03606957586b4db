"""Physical layout of the weekly fact table for large installations.

Weekly reports read one or two weeks out of years of history.  Landing the
facts partitioned by ``week_end`` lets the literal week filters of those
reports prune whole partitions instead of row groups.  Rows are rebalanced
on the week before the write, so every week lands in one or a few files and
AQE splits a week far larger than the rest across tasks.  Each landing is a
new committed version of the table; readers take the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfstats.schema import WEEK_END, WEEKLY_FACTS_SCHEMA
from shelfstats.sources.sinks import read_latest, write_version


def land_facts_by_week(facts: DataFrame, target: str) -> str:
    """Write the facts as a new version partitioned by week; returns its folder."""
    return write_version(facts.hint("rebalance", WEEK_END), target, partition_by=(WEEK_END,))


def read_facts_by_week(spark: SparkSession, target: str, schema: T.StructType = WEEKLY_FACTS_SCHEMA) -> DataFrame:
    """The newest landed version, columns in the schema's order."""
    return read_latest(spark, target, schema).select(*schema.fieldNames())
