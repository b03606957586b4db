"""Data-quality counts on hand-built fact rows, checked against plain Python counting, and how groupings of facts are dealt out."""

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from shelfstats.operators.aggregates import dealt_by
from shelfstats.plans.quality import quality_counts
from shelfstats.plans.weekly import conflicting_restatements
from shelfstats.schema import NET, SKU, WEEK_END, WEEKLY_FACTS_SCHEMA

D = dt.date
NAN = float("nan")
ROWS = [
    ("Baby", "Sleep", "Cribs", "K1", "Crib", D(2024, 1, 21), D(2024, 1, 27), 1.0, 2.0, 3.0, 4, "DTC"),
    ("Baby", "Sleep", "Cribs", "K1", "Crib", D(2024, 1, 21), D(2024, 1, 27), 1.0, 2.0, 3.0, 4, "DTC"),  # repeat
    ("Baby", "Sleep", "Cribs", "K1", "Crib", D(2024, 1, 21), D(2024, 1, 27), 1.0, 2.0, 3.0, 4, "DTC "),  # not a repeat
    ("Baby", None, None, "K2", "Cot", D(2024, 1, 20), D(2024, 1, 27), NAN, None, 1.0, None, None),  # start mismatch, NaN
    ("Baby", None, None, "K2", "Cot", D(2024, 1, 20), D(2024, 1, 27), NAN, None, 1.0, None, None),  # repeat with NaN/NULL
    (None, "Sleep", "Cribs", None, None, None, None, None, None, None, None, None),
    (None, "Sleep", "Cribs", None, None, None, None, None, None, None, None, None),  # repeat of nulls
    ("Home", "Lamps", "Desk", "K3", None, None, D(2024, 1, 27), 5.0, NAN, NAN, 1, "DTC"),
]


def _key(row):
    return tuple("NaN" if _nan(v) else v for v in row)


def _nan(v):
    return isinstance(v, float) and math.isnan(v)


def test_quality_counts_match_python(spark):
    got = {r["check"]: r["n_rows"] for r in quality_counts(spark.createDataFrame(ROWS, WEEKLY_FACTS_SCHEMA)).collect()}
    expected = {
        "total": len(ROWS),
        "missing_dept": sum(r[0] is None for r in ROWS),
        "missing_sku": sum(r[3] is None for r in ROWS),
        "missing_item": sum(r[4] is None for r in ROWS),
        "dropped": sum(r[0] is None or r[3] is None or r[4] is None for r in ROWS),
        "missing_week_end": sum(r[6] is None for r in ROWS),
        "week_start_mismatch": sum(
            r[5] is not None and r[6] is not None and r[5] != r[6] - dt.timedelta(days=6) for r in ROWS
        ),
        "nan_measure": sum(any(_nan(v) for v in r[7:10]) for r in ROWS),
        "repeat": len(ROWS) - len({_key(r) for r in ROWS}),
    }
    assert got == expected
    assert expected["repeat"] == 3 and expected["week_start_mismatch"] == 2


def _facts(spark, rows):
    """Invented facts in which nearly every row differs from all others."""
    made = {SKU: F.col("id").cast("string"), WEEK_END: F.lit("2024-01-06").cast("date"), NET: F.col("id") * 0.5}
    return spark.range(rows).select(*[made.get(f.name, F.lit("x" if f.dataType.typeName() == "string" else None)).cast(f.dataType).alias(f.name) for f in WEEKLY_FACTS_SCHEMA])


@pytest.mark.parametrize("report", [quality_counts, conflicting_restatements])
def test_groups_of_a_task_stay_few_as_facts_grow(spark, capsys, report):
    parts = []
    for rows in (150_000, 450_000):
        report(_facts(spark, rows)).explain()
        parts.append(max(int(n) for n in re.findall(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)))
    assert parts == [2, 5]


def test_equal_keys_share_a_partition(spark):
    keys = spark.range(1000).selectExpr("id % 50 AS k", "if(id % 7 = 0, NULL, id % 3) AS part")
    dealt = dealt_by(keys, ["k", "part"], part_rows=100)
    places = dealt.select("k", "part", F.spark_partition_id().alias("p"))
    assert dealt.count() == 1000 and places.select("p").distinct().count() > 5
    assert places.distinct().count() == keys.distinct().count()
