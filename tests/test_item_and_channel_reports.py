"""Item classes, gaps, movers, forecasts, tier changes and comparisons of sources, on small rows made up for the test."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfstats import reports
from shelfstats.operators.cleaning import clean_weekly_facts
from shelfstats.operators.ordering import running_totals
from shelfstats.plans.channels import product_sales_by_channel, restated_weeks
from shelfstats.plans.forecast import category_sales_forecast, forecast_series
from shelfstats.plans.items import abc_classes, movers, sales_gaps
from shelfstats.plans.snapshots import tier_changes
from shelfstats.schema import WEEKLY_FACTS_SCHEMA

from .compare import diff

NAN = float("nan")


def week(n):
    return dt.date(2024, 1, 6) + dt.timedelta(days=7 * n)


def facts(spark, rows):
    """Weekly facts from SKU, week number or None, net sales and, if given, item and subclass."""
    full = []
    for sku, n, net, *names in rows:
        item, subclass = [*names, *["name", "S"][len(names) :]]
        full.append(("D", "C", subclass, sku, item, None, None if n is None else week(n), net, None, None, None, None))
    return spark.createDataFrame(full, WEEKLY_FACTS_SCHEMA)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_running_totals_over_many_ranges(spark):
    rng = random.Random(1)
    values = [(i, rng.randint(-5, 90)) for i in range(3000)]
    found = running_totals(spark.createDataFrame(values, "id long, v long").repartition(7), [F.desc("v"), F.asc("id")], {"v": "upto"}, "n")
    total = 0
    expected = []
    for n, (i, v) in enumerate(sorted(values, key=lambda r: (-r[1], r[0])), 1):
        total += v
        expected.append((n, i, total))
    assert sorted((r.n, r.id, r.upto) for r in found.collect()) == expected
    assert {r.upto_total for r in found.collect()} == {total}
    assert running_totals(spark.createDataFrame([], "id long, v long"), [F.asc("id")], {"v": "upto"}).count() == 0


def test_abc_classes_by_share_of_better_items(spark):
    clean = facts(spark, [("a", 0, 50.0), ("a", None, 30.0), ("b", 0, 15.0), ("c", 0, 5.0), ("d", 0, NAN), ("e", 0, -20.0), ("f", 1, 0.0)])
    found = [tuple(r) for r in abc_classes(clean).orderBy("rank").collect()]
    assert found == [("a", 80.0, 1, 0.0, "A"), ("b", 15.0, 2, 80.0, "B"), ("c", 5.0, 3, 95.0, "C"), ("d", 0.0, 4, None, "C"), ("f", 0.0, 5, None, "C"), ("e", -20.0, 6, None, "C")]


def test_sales_gaps_count_only_weeks_of_the_calendar(spark):
    # Week 3 is in no row, so it is missing from the calendar.
    clean = facts(spark, [("a", 0, 1.0), ("a", 0, 2.0), ("a", 5, NAN), ("a", None, 9.0), ("b", 1, 1.0), ("b", 2, 1.0), ("b", 4, 1.0), ("b", 5, 1.0)])
    assert rows_of(sales_gaps(clean)) == [("a", week(0), week(5), 3, 3.0, 0.0)]


def test_movers_from_both_ends(spark):
    clean = facts(spark, [("up", 0, 1.0), ("up", 2, 9.0), ("new", 2, 8.0, "old name"), ("new", 3, 0.0, "new name"), ("down", 1, 5.0), ("same", 0, 2.0), ("same", 3, 2.0), ("out", 9, 99.0)])
    found = [tuple(r) for r in movers(clean, (week(2), week(3)), (week(0), week(1)), k=1).collect()]
    assert found == [("up", 1, "new", "new name", 0.0, 8.0, 8.0), ("down", 1, "down", "name", 5.0, 0.0, -5.0)]
    assert movers(clean, (week(2), week(3)), (week(0), week(1)), k=5).count() == 3


def test_forecasts_do_not_see_the_test_weeks(spark):
    rng = random.Random(2)
    rows = [("a", w, 100 + 10 * math.sin(w) + rng.random()) for w in range(60)] + [("b", w, 50.0, "name", "late") for w in range(57, 60)]
    plain = {(r.subclass_name, r.week_end): r for r in category_sales_forecast(facts(spark, rows)).collect()}
    changed = {(r.subclass_name, r.week_end): r for r in category_sales_forecast(facts(spark, [(s, w, 1e6 if w >= 52 else net, *rest) for s, w, net, *rest in rows])).collect()}
    tested = {(sub, week(w)) for sub in ("S", "late") for w in range(52, 60)}
    coming = {(sub, week(w)) for sub in ("S", "late") for w in range(60, 68)}
    assert set(plain) == set(changed) == tested | coming
    assert all(plain[k].forecast == changed[k].forecast for k in tested)
    assert all(plain[k].forecast != changed[k].forecast and plain[k].actual is None for k in coming)
    assert [plain["late", week(w)].actual for w in range(52, 60)] == [0.0] * 5 + [50.0] * 3
    assert all(abs(plain["S", week(w)].forecast - 100) < 15 for w in range(52, 60))
    assert category_sales_forecast(facts(spark, rows).limit(0)).count() == 0


def test_forecast_series_follows_level_and_trend():
    assert np.allclose(forecast_series(np.full(40, 7.0), 8), 7)
    rising = forecast_series(np.arange(80.0), 8)
    assert (np.diff(rising) > 0).all() and rising[0] > 78
    assert np.isfinite(forecast_series(np.array([5.0]), 8)).all()


def test_forecasts_beat_repeating_the_last_week(spark, data_root):
    tables = f"{data_root}/sf0.01"
    tested = [r for r in reports.category_sales_forecast(spark, tables).collect() if r.actual is not None]
    first = min(r.week_end for r in tested)
    clean = clean_weekly_facts(spark.read.parquet(f"{tables}/item_week_facts.parquet"))
    last = clean.where(F.col("week_end") < F.lit(first)).agg(F.max("week_end")).first()[0]
    sums = clean.where(F.col("week_end") == F.lit(last)).groupBy("dept", "class_name", "subclass_name").agg(F.sum(F.nanvl("dtc_netsales", F.lit(None).cast("double"))).alias("s"))
    before = {tuple(r)[:3]: r.s or 0.0 for r in sums.collect()}
    assert sum(abs(r.forecast - r.actual) for r in tested) < sum(abs(before.get(tuple(r)[:3], 0.0) - r.actual) for r in tested)


def test_tier_changes_whatever_the_order_of_snapshots(spark):
    schema = "snapshot_id long, taken_at timestamp_ntz, store_id long, entries array<struct<Product: string, Sales: long>>"
    at = dt.datetime(2024, 1, 1)
    rows = [(3, at, 1, [("Toy", 901), ("toy", 1)]), (2, at, 1, [("Toy", 900)]), (9, at + dt.timedelta(1), 1, None), (8, at + dt.timedelta(2), 1, [("Toy", None)]), (1, at, 2, [("Toy", 1)])]
    expected = [(1, "Toy", 3, at, "Mid Performer", "Top Seller", 900, 901), (1, "Toy", 8, at + dt.timedelta(2), "Top Seller", "Low Performer", 901, None)]
    for shuffled in (rows, rows[::-1]):
        assert rows_of(tier_changes(spark.createDataFrame(shuffled, schema))) == expected


def test_channels_match_names_whatever_their_case_and_edges(spark):
    def result(change):
        lines = spark.createDataFrame([(change("Café Set"), 2, 3), (change("café set"), 1, None), ("Only Store", 4, 1), (None, 9, 9)], "product string, price long, quantity long")
        clean = facts(spark, [("a", 0, 1.5, change("CAFÉ SET")), ("b", 0, NAN, "cafe set"), ("c", None, 2.0, " ")])
        return rows_of(product_sales_by_channel(lines, clean))

    expected = sorted([("café set", 6, 1.5, 7.5), ("cafe set", None, 0.0, 0.0), ("", None, 2.0, 2.0), ("only store", 4, None, 4.0)], key=str)
    assert result(str) == result(str.upper) == result(lambda name: f"\t {name.title()}\r\n") == expected


def test_restated_weeks_keep_absent_apart_from_zero(spark):
    workbooks = facts(spark, [("a", 0, 5.0), ("a", 1, NAN), ("a", 2, 1.0)])
    extract = facts(spark, [("a", 0, 4.0), ("b", 0, 1.0), ("a", 1, 2.0), ("a", 3, 0.0), ("a", None, 7.0)])
    assert [tuple(r)[0:1] + tuple(r)[4:] for r in restated_weeks(workbooks, extract).orderBy("week_end").collect()] == [
        (week(0), 5.0, 5.0, 0.0, False),
        (week(1), 0.0, 2.0, -2.0, True),
        (week(2), 1.0, None, None, None),
        (week(3), None, 0.0, None, None),
    ]


def test_exports_go_where_the_caller_says(spark, data_root, scratch_dir):
    tables, target = f"{data_root}/sf0.001", f"{scratch_dir}/summary"
    rows = rows_of(reports.product_sales_summary(spark, tables, target=target))
    assert rows == rows_of(reports.product_sales_summary(spark, tables)) and spark.read.option("header", True).csv(target).count() > 0
    with pytest.raises(Exception, match="(?i)exists"):  # nothing is overwritten
        reports.product_sales_summary(spark, tables, target=target)
    assert reports.top_items_overall(spark, tables, k=3).count() == 3
