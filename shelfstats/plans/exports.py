"""Weekly reports as CSV files, for readers who open them by week.

A run writes ``<target>/<report>/v=<version>/week_end=<date>/``. Nothing is deleted: a week's report is the one in the
newest finished version that holds the week, so a rerun replaces the weeks it covers and leaves all others alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstats.functions.measures import nan_to_null, sum_or_zero
from shelfstats.operators.ordering import top_k_per_group
from shelfstats.plans.weekly import category_wow_history
from shelfstats.schema import CATEGORY, ITEM, NET, SKU, WEEK_END
from shelfstats.sources.sinks import read_csv, write_csv
from shelfstats.storage import committed_children, is_folder, new_version

REPORT_COLUMNS = {
    "categories": "dept string, class_name string, subclass_name string, dtc_netsales double, dtc_netsales_ly double, "
    "sales_yoy_pct double, dtc_netsales_pw double, wow_pct double",
    "top_items": "rank int, sku string, item string, dtc_netsales double",
}


def _schema(report: str) -> T.StructType:
    return T.StructType.fromDDL(f"{REPORT_COLUMNS[report]}, {WEEK_END} date")


def top_items_by_week(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling items of every week, ties by SKU, then name."""
    sums = clean.groupBy(WEEK_END, SKU, ITEM).agg(sum_or_zero(nan_to_null(NET)).alias(NET))
    return top_k_per_group(sums, [WEEK_END], [F.col(NET).desc(), F.col(SKU).asc(), F.col(ITEM).asc()], k)


def export_weekly_reports(clean: DataFrame, first: dt.date, last: dt.date, target: str, k: int = 10) -> DataFrame:
    """Write both reports of every week with rows from ``first`` to ``last``; returns the length and net sales of each file.

    The week before ``first`` is read as well, as the first week is compared with it. A report without rows is a file with a header only.
    """
    spark, week = clean.sparkSession, F.col(WEEK_END)
    before = clean.where(week < F.lit(first)).agg(F.max(WEEK_END)).first()[0]
    rows = clean.where(week.between(F.lit(before or first), F.lit(last)))
    chosen = rows.where(week >= F.lit(first))
    in_category = F.max(F.concat(*CATEGORY).isNotNull())
    weeks = {r[0]: r[1] for r in chosen.groupBy(WEEK_END).agg(in_category).collect()}  # as many as the caller chose
    reports = {"categories": category_wow_history(rows).where(week >= F.lit(first)), "top_items": top_items_by_week(chosen, k)}
    written = []
    for name, report in reports.items():
        version = new_version(f"{target.rstrip('/')}/{name}")
        columns = _schema(name).names
        if name == "categories":
            for empty in (w for w, found in weeks.items() if not found):
                write_csv(spark.createDataFrame([], REPORT_COLUMNS[name]), f"{version}/{WEEK_END}={empty}", single_file=True)
        place = [F.col("rank").asc()] if "rank" in columns else [F.col(NET).desc(), *CATEGORY]
        write_csv(report.select(*columns).repartition(WEEK_END).sortWithinPartitions(WEEK_END, *place), version, partition_by=[WEEK_END])
        sums = read_csv(spark, version, _schema(name)).groupBy(WEEK_END).agg(F.count(F.lit(1)).alias("n_rows"), F.sum(NET).alias(NET))
        written.append(sums.withColumn("report", F.lit(name)))
    listed = spark.createDataFrame([(w, name) for w in weeks for name in reports], f"{WEEK_END} date, report string")
    found = listed.join(written[0].unionByName(written[1]), [WEEK_END, "report"], "left").fillna(0, ["n_rows", NET])
    return found.select(WEEK_END, "report", "n_rows", (F.round(NET, 3) + F.lit(0.0)).alias(NET))


def read_weekly_report(spark: SparkSession, target: str, report: str, week: dt.date) -> DataFrame | None:
    """A week's newest ``report`` (``categories`` or ``top_items``), or None when it was never written."""
    root = f"{target.rstrip('/')}/{report}"
    for version in reversed(committed_children(spark, root, "v=")):
        folder = f"{root}/{version}/{WEEK_END}={week}"
        if is_folder(spark, folder):
            return read_csv(spark, folder, T.StructType.fromDDL(REPORT_COLUMNS[report]))
    return None
