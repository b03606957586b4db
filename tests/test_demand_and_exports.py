"""Reorder points, demand bridge, launch cohorts, item families, implausible lines, reported history and exports.

All rows are made up for the tests.
"""

import datetime as dt
import os
import random
import statistics

import pytest
from shelfstats.operators.links import linked_members
from shelfstats.plans.demand import demand_bridge, launch_cohorts, reorder_points
from shelfstats.plans.exports import export_weekly_reports, read_weekly_report
from shelfstats.plans.families import item_families
from shelfstats.plans.history import reported_history
from shelfstats.schema import WEEKLY_FACTS_SCHEMA

from .compare import diff

NAN = float("nan")


def week(n):
    return dt.date(2024, 1, 6) + dt.timedelta(days=7 * n)


def facts(spark, rows):
    """Weekly facts from dicts with ``sku``, a week number ``w`` and any other columns."""
    base = dict(dept="D", class_name="C", subclass_name="S", item="name")
    full = [base | {"week_end": None if r.get("w") is None else week(r["w"])} | r for r in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in WEEKLY_FACTS_SCHEMA) for r in full], WEEKLY_FACTS_SCHEMA)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_reorder_points_count_weeks_from_an_items_start(spark):
    units = {"old": {0: 50, 3: 4, 4: None}, "new": {3: 6, 4: 2}, "gone": {1: 5}, "past": {0: 5}, "one": {4: 9}}
    clean = facts(spark, [dict(sku=s, w=w, dtc_gross_demand_units=u) for s, per in units.items() for w, u in per.items()] + [dict(sku="new", w=3, dtc_gross_demand_units=1), dict(sku="old")])
    found = {r.sku: tuple(r)[1:] for r in reorder_points(clean, history=3, lead_weeks=9, safety=2).collect()}
    expected = {"old": [0, 4, 0], "new": [7, 2], "gone": [5, 0, 0], "one": [9]}  # the three latest weeks present are 1, 3 and 4
    assert set(found) == set(expected)
    for sku, demand in expected.items():
        mean, sd = statistics.mean(demand), statistics.stdev(demand) if len(demand) > 1 else 0.0
        assert found[sku] == pytest.approx((len(demand), mean, sd, 9 * mean + 2 * 3 * sd))
    assert reorder_points(clean.limit(0)).count() == 0


def test_demand_bridge_explains_all_change(spark):
    def row(sku, w, demand, units):
        return dict(sku=sku, w=w, dtc_gross_demand=demand, dtc_gross_demand_units=units)

    clean = facts(spark, [row("kept", 8, 100.0, 10), row("kept", 60, 180.0, 15), row("new", 60, 7.0, 1), row("dropped", 8, 3.0, 1), row("free", 8, 2.0, 0), row("free", 60, NAN, 4), row("older", 7, 99.0, 9), row("undated", None, 5.0, 5), row("past", -44, 999.0, 9)])
    assert rows_of(demand_bridge(clean)) == [("D", "C", "S", 204.0, 187.0, 7.0, -102.0, 48.0, 30.0)]
    assert demand_bridge(clean.limit(0)).count() == 0


def test_launch_cohorts_wait_until_the_data_reach_an_age(spark):
    clean = facts(spark, [dict(sku=s, w=w, dtc_netsales=net) for s, w, net in [("first", 0, 9.0), ("first", 3, 9.0), ("a", 1, 1.0), ("a", 3, 2.0), ("a", 3, NAN), ("b", 2, 5.0), ("q2", 14, 4.0), ("a", None, 8.0)]])
    found = {(r.cohort, r.age): tuple(r)[2:] for r in launch_cohorts(clean, weeks=12).collect()}
    first, second = dt.date(2024, 1, 1), dt.date(2024, 4, 1)
    assert set(found) == {(first, age) for age in range(13)} | {(second, 0)}
    assert found[first, 0] == (2, 2, 6.0, 3.0) and found[first, 2] == (2, 1, 2.0, 1.0) and found[first, 1] == (2, 0, 0.0, 0.0)
    assert found[second, 0] == (1, 1, 4.0, 4.0)
    assert (first, 13) in {(r.cohort, r.age) for r in launch_cohorts(clean).collect() if r.n_items == 1}  # only "a" is that old
    assert launch_cohorts(clean.limit(0)).count() == 0


def test_families_follow_chains_of_names(spark):
    rows = [("3", "lamp"), ("2", "lamp"), ("2", "lamp new"), ("1", "lamp new"), ("4", "desk"), ("5", "Desk"), ("6", "lamp")]
    clean = facts(spark, [dict(sku=s, item=i, dtc_netsales=1.5, subclass_name=None if s == "6" else "S") for s, i in rows])
    assert rows_of(item_families(clean)) == [("1", "1", 3, 6.0), ("2", "1", 3, 6.0), ("3", "1", 3, 6.0), ("4", "4", 1, 1.5), ("5", "5", 1, 1.5), ("6", "6", 1, 1.5)]


def test_linked_members_equal_a_plain_search(spark):
    rng = random.Random(4)
    pairs = [(i, g) for i in range(300) for g in rng.sample(range(330), rng.randint(1, 2))]
    pairs += [(1000 + i, 1000 + i) for i in range(200)] + [(1000 + i, 1001 + i) for i in range(200)] + [(2000 + i, -1) for i in range(500)] + [(None, -1), (7, None)]
    root = {m: m for m, _ in pairs if m is not None}
    changed = True
    while changed:
        changed = False
        least = {}
        for m, g in pairs:
            if m is not None and g is not None:
                least[g] = min(least.get(g, m), root[m])
        for m, g in pairs:
            if m is not None and g is not None and least[g] < root[m]:
                root[m], changed = least[g], True
    shared = {m for m, r in root.items() if r != m} | {r for m, r in root.items() if r != m}
    found = linked_members(spark.createDataFrame(pairs, "m long, g long"), "m", "g").collect()
    assert sorted((r.m, r.root) for r in found) == sorted((m, root[m]) for m in shared)


def test_reported_history_splits_where_a_figure_changes_or_ends(spark):
    at = [dt.datetime(2024, 1, n) for n in range(1, 7)]
    versions = spark.createDataFrame([("p", t) for t in at[::-1]] + [("q", at[2])], "path string, modified_at timestamp_ntz")
    figures = {0: [5.0], 1: [2.0, 3.0], 2: [6.0], 3: [5.0], 5: [5.0]}  # version 4 lacks the item
    schema = versions.schema

    def history(upto):
        rows = [facts(spark, [dict(sku="a", w=0, dtc_netsales=v) for v in values]).crossJoin(spark.createDataFrame([("p", at[i])], schema)) for i, values in figures.items() if i <= upto]
        every = rows[0]
        for more in rows[1:]:
            every = every.unionByName(more)
        return sorted((tuple(r)[3:] for r in reported_history(versions.where(versions.modified_at <= at[upto]), every).collect()), key=lambda r: r[1])

    assert history(5) == [(5.0, at[0], at[2]), (6.0, at[2], at[3]), (5.0, at[3], at[4]), (5.0, at[5], None)]
    assert history(2) == [(5.0, at[0], at[2]), (6.0, at[2], None)]  # later deliveries only close what was open


def test_exported_weeks_are_replaced_by_a_rerun(spark, scratch_dir):
    name = 'Lamp "L", \r\n tall '
    rows = [dict(sku="a", w=0, dtc_netsales=4.0), dict(sku="a", w=1, dtc_netsales=5.0, item=name), dict(sku="b", w=1, dtc_netsales=7.0, item=""), dict(sku="c", w=2, subclass_name=None)]
    listed = export_weekly_reports(facts(spark, rows), week(1), week(2), scratch_dir)
    assert rows_of(listed) == [(week(1), "categories", 1, 12.0), (week(1), "top_items", 2, 12.0), (week(2), "categories", 0, 0.0), (week(2), "top_items", 1, 0.0)]
    assert [tuple(r) for r in read_weekly_report(spark, scratch_dir, "top_items", week(1)).collect()] == [(1, "b", "", 7.0), (2, "a", name, 5.0)]
    assert read_weekly_report(spark, scratch_dir, "categories", week(1)).first().dtc_netsales_pw == 4.0  # a week that was not chosen
    empty = read_weekly_report(spark, scratch_dir, "categories", week(2))
    assert empty.count() == 0 and sum("dept" in r.value for r in spark.read.text(empty.inputFiles()).collect()) == 1
    assert read_weekly_report(spark, scratch_dir, "categories", week(0)) is None

    export_weekly_reports(facts(spark, rows + [dict(sku="d", w=2, dtc_netsales=1.0)]), week(2), week(2), scratch_dir, k=1)
    assert [tuple(r) for r in read_weekly_report(spark, scratch_dir, "top_items", week(2)).collect()] == [(1, "d", "name", 1.0)]
    assert read_weekly_report(spark, scratch_dir, "categories", week(2)).count() == 1
    assert read_weekly_report(spark, scratch_dir, "top_items", week(1)).count() == 2
