"""Distributed numbering, repartitioning invariance, approximations and plan shapes."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from shelfstats import reports
from shelfstats.operators.ordering import number_rows
from shelfstats.operators.profiling import exact_quantiles, numeric_summary, unpivot_values

from .compare import diff


def test_number_rows_matches_sorted_order(spark):
    rng = random.Random(7)
    rows = [(rng.choice([None, 1.0, 2.0, 2.0, 3.5, -1.0]), rng.choice(["a", "b", "c", None])) for _ in range(500)]
    df = spark.createDataFrame(rows, "v double, k string")
    order = [F.col("v").desc_nulls_last(), F.col("k").asc_nulls_last()]
    got = [(r["row_no"], r["v"], r["k"]) for r in number_rows(df, order, num_partitions=7).orderBy("row_no").collect()]
    def key(r):
        return (r[0] is None), -(r[0] or 0), (r[1] is None), r[1] or ""

    expected = sorted(rows, key=key)
    assert [g[0] for g in got] == list(range(1, 501))
    assert [(g[1], g[2]) for g in got] == expected


def test_exact_quantiles_linear_interpolation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,), (float("nan"),)], "x double")
    long = unpivot_values(df, ["x"])
    counts = long.groupBy("column").agg(F.count(F.lit(1)).alias("count"))
    row = exact_quantiles(long, counts).first()
    assert (row["q25"], row["q50"], row["q75"]) == (1.75, 3.0, 5.5)


def test_summary_quartiles_equal_percentile_on_many_values(spark):
    rows = spark.range(60_000).select(
        F.exp(F.randn(3) * 5).alias("wide"),
        (F.col("id") % 7).cast("double").alias("few"),
        F.when(F.col("id") < 59_000, F.lit(1.5)).otherwise(-F.col("id").cast("double")).alias("mostly_one"),
        F.when(F.col("id") % 7 == 0, F.rand(4)).alias("some"),
        F.lit(None).cast("double").alias("none"),
    ).cache()
    names = rows.columns
    found = {r["column"]: (r["q25"], r["q50"], r["q75"]) for r in numeric_summary(rows, names).collect()}
    expected = rows.select(*[F.percentile(c, F.array(*map(F.lit, (0.25, 0.5, 0.75)))).alias(c) for c in names]).first()
    for name in names:
        assert found[name] == pytest.approx(expected[name] and tuple(expected[name]), rel=1e-12) if expected[name] else found[name] == (None,) * 3


def test_results_do_not_depend_on_partitioning(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    before = [tuple(r) for r in reports.category_wow(spark, base).collect()]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = [tuple(r) for r in reports.category_wow(spark, base).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert not diff(before, after)


def test_revenue_adds_up(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    total = reports.global_sum(spark, base).first()[0]
    by_product = reports.revenue_by_product(spark, base).agg(F.sum("Total")).first()[0]
    null_products = (
        reports.line_revenue(spark, base).where("product IS NULL").agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    )
    assert total == by_product + null_products


def test_wow_has_exactly_latest_categories(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    def keys(df):
        return sorted(tuple(r) for r in df.select("dept", "class_name", "subclass_name").collect())

    assert keys(reports.category_wow(spark, base)) == keys(reports.category_latest_yoy(spark, base))


def test_approx_distinct_within_bounds(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    exact = {tuple(r[:3]): r[3] for r in reports.group_count_distinct(spark, base).collect()}
    est = {tuple(r[:3]): r[3] for r in reports.approx_sku_count_by_category(spark, base).collect()}
    assert set(exact) == set(est)
    errors = [abs(est[k] - v) / v for k, v in exact.items()]
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(est[k] == v for k, v in exact.items() if v < 100)


def test_approx_quartiles_within_rank_error(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    raw = spark.read.parquet(f"{base}/item_week_facts.parquet")
    approx = {r["column"]: r for r in reports.approx_numeric_summary(spark, base).collect()}
    for col in ("dtc_netsales", "dtc_gross_demand_units"):
        values = sorted(
            v for (v,) in raw.select(F.col(col).cast("double")).where(F.col(col).isNotNull() & ~F.isnan(col)).collect()
        )
        n = len(values)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            q = approx[col][name]
            lo = sum(1 for v in values if v < q)
            hi = sum(1 for v in values if v <= q)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_weekly_plans_stay_in_the_jvm(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    for name in ("category_wow", "category_overall_yoy", "top_items_latest", "csv_scan", "sort_desc"):
        plan = _plan(getattr(reports, name)(spark, base))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_top_k_is_a_per_partition_take(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    assert "TakeOrderedAndProject" in _plan(reports.top_items_overall(spark, base))


def test_scan_reads_only_needed_columns(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    df = reports.weekly_totals(spark, base)
    df.collect()
    plan = _plan(df)
    assert "ReadSchema" in plan and "metrics" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_approx_distinct_on_large_cardinalities(spark):
    from shelfstats.operators.aggregates import approx_count_distinct, group_count_distinct

    # Synthetic categories with 50 to 60,000 distinct SKUs, each SKU repeated.
    sizes = [50, 99, 1000, 5000, 20000, 60000]
    parts = [
        spark.range(n * 3).select(
            F.lit("D").alias("dept"), F.lit("C").alias("class_name"), F.lit(f"S{i}").alias("subclass_name"),
            F.format_string("%07d", F.col("id") % n).alias("sku"),
        )
        for i, n in enumerate(sizes)
    ]
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    keys = ("dept", "class_name", "subclass_name")
    exact = {r["subclass_name"]: r["n"] for r in group_count_distinct(df, keys, "sku", "n").collect()}
    est = {r["subclass_name"]: r["n"] for r in approx_count_distinct(df, keys, "sku", "n").collect()}
    assert exact == {f"S{i}": n for i, n in enumerate(sizes)}
    for k, v in exact.items():
        assert abs(est[k] - v) / v <= 0.05, (k, v, est[k])
        if v < 100:
            assert est[k] == v


def test_latest_week_reaches_the_scan_as_a_literal(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    for name in ("category_latest_yoy", "category_wow", "top_items_latest", "prior_period_rows"):
        df = getattr(reports, name)(spark, base)
        df.write.format("noop").mode("overwrite").save()
        plan = _plan(df)
        assert "Subquery" not in plan, name
        assert "EqualTo(week_end," in plan or "In(week_end," in plan, name


def test_explicit_weeks_run_no_job(spark):
    import datetime as dt

    from shelfstats.operators.periods import ReportingWeeks
    from shelfstats.plans.weekly import category_wow
    from shelfstats.schema import WEEKLY_FACTS_SCHEMA

    sc = spark.sparkContext
    sc.setJobGroup("explicit-weeks", "explicit-weeks")
    facts = spark.createDataFrame([], WEEKLY_FACTS_SCHEMA)
    category_wow(facts, ReportingWeeks(dt.date(2024, 1, 6), dt.date(2023, 12, 30)))
    assert sc.statusTracker().getJobIdsForGroup("explicit-weeks") == []


def test_week_partitioned_facts_prune_partitions(spark, data_root, scratch_dir):
    from shelfstats.operators.cleaning import clean_weekly_facts
    from shelfstats.plans import weekly
    from shelfstats.plans.layout import land_facts_by_week, read_facts_by_week

    raw = spark.read.parquet(os.path.join(data_root, "sf0.01", "item_week_facts.parquet"))
    target = os.path.join(scratch_dir, "facts_by_week")
    land_facts_by_week(raw, target)
    landed = read_facts_by_week(spark, target)
    assert landed.count() == raw.count()
    report = weekly.category_wow(clean_weekly_facts(landed))
    report.write.format("noop").mode("overwrite").save()
    plan = _plan(report)
    filters = re.findall(r"PartitionFilters: \[([^\]]*)\]", plan)
    assert any("week_end" in f and " IN (" in f for f in filters), filters
    expected = [tuple(r) for r in weekly.category_wow(clean_weekly_facts(raw)).collect()]
    assert not diff([tuple(r) for r in report.collect()], expected)


def test_numeric_summary_small_example(spark):
    from shelfstats.operators.profiling import numeric_summary

    df = spark.createDataFrame([(50,), (150,), (30,)], "price bigint")
    row = numeric_summary(df, ["price"]).first()
    assert row["count"] == 3 and row["min"] == 30.0 and row["max"] == 150.0
    assert abs(row["mean"] - 76.6667) < 1e-4 and abs(row["std"] - 64.2910) < 1e-4
    assert (row["q25"], row["q50"], row["q75"]) == (40.0, 50.0, 100.0)
    single = numeric_summary(spark.createDataFrame([(7,)], "price bigint"), ["price"]).first()
    assert single["std"] is None and single["q25"] == single["q75"] == 7.0
