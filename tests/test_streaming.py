"""Streaming totals and landed-file ingest: incremental batches, restarts, no double counting."""

import datetime as dt
import os

from pyspark.sql import functions as F

from shelfstats.operators.cleaning import clean_weekly_facts
from shelfstats.plans import weekly
from shelfstats.schema import WEEKLY_FACTS_SCHEMA
from shelfstats.streaming.landed_stream import ingested_lines, quarantined_lines, run_landed_ingest
from shelfstats.streaming.weekly_stream import (
    current_category_totals,
    current_weekly_totals,
    run_category_totals,
    run_weekly_totals,
    weekly_total_changes,
)
from shelfstats.sources.landed import sales_lines
from shelfstats.storage import batch_folders
from shelfstats.operators.aggregates import category_summary

from .compare import diff

D = dt.date


def _facts(n0, n, late=False):
    rows = []
    for i in range(n0, n0 + n):
        end = D(2024, 1, 6) + dt.timedelta(days=7 * (i % 5))
        if late:
            end = D(2024, 1, 6)
        rows.append(("Baby" if i % 3 else "Home", "Sleep", "Cribs" if i % 2 else None, f"K{i % 7}", "Item",
                     end - dt.timedelta(days=6), end, float(i), float("nan") if i % 4 == 0 else 1.0, 2.0, i, "DTC"))
    return rows


def test_weekly_totals_resume_without_double_counting(spark, scratch_dir):
    src, state = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "state")
    all_rows = []
    for batch, late in ((0, False), (1, False), (2, True)):
        rows = _facts(batch * 40, 40, late)
        all_rows += rows
        spark.createDataFrame(rows, WEEKLY_FACTS_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        # Each run is a restart from the checkpoint that takes only the new files.
        run_weekly_totals(spark, src, state)
        got = [tuple(r) for r in current_weekly_totals(spark, state).collect()]
        clean = clean_weekly_facts(spark.createDataFrame(all_rows, WEEKLY_FACTS_SCHEMA))
        expected = [tuple(r) for r in weekly.weekly_totals(clean).drop("sales_yoy_pct").collect()]
        assert not diff(got, expected)
    run_weekly_totals(spark, src, state)  # nothing new: unchanged
    assert not diff([tuple(r) for r in current_weekly_totals(spark, state).collect()], expected)
    # The last batch held only late restatements of the first week: only that week changed.
    feed = weekly_total_changes(spark, state)
    last = max(r["batch_id"] for r in feed.select("batch_id").collect())
    assert [r["week_end"] for r in feed.where(f"batch_id = {last}").collect()] == [D(2024, 1, 6)]


def test_category_totals_resume(spark, scratch_dir):
    src, state = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "state")
    all_rows = []
    for batch in range(2):
        rows = _facts(batch * 50, 50)
        all_rows += rows
        spark.createDataFrame(rows, WEEKLY_FACTS_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        run_category_totals(spark, src, state)
    got = [tuple(r) for r in current_category_totals(spark, state).collect()]
    clean = clean_weekly_facts(spark.createDataFrame(all_rows, WEEKLY_FACTS_SCHEMA))
    expected = [tuple(r) for r in category_summary(clean, "dtc_gross_demand_units").collect()]
    assert not diff(got, expected)


def test_landed_ingest_takes_each_file_once(spark, scratch_dir):
    # Made-up landed files, delivered in three drops.
    src, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "ingest")
    drops = [
        [("s/1.csv", "product,price,quantity\nA,1,2\nB,x,1\n", dt.datetime(2024, 1, 1))],
        [("s/2.csv", "quantity,product,price\n3,C,4\n", dt.datetime(2024, 1, 2)),
         ("s/n.txt", "Revenue: 5\n", dt.datetime(2024, 1, 2))],
        [("s/3.csv", "product,price,quantity\nD,5,5", dt.datetime(2024, 1, 3))],
    ]
    schema = "path string, body string, modified_at timestamp_ntz"
    seen = []
    for drop in drops:
        seen += drop
        spark.createDataFrame(drop, schema).coalesce(1).write.mode("append").parquet(src)
        run_landed_ingest(spark, src, out)
    run_landed_ingest(spark, src, out)  # restart with nothing new
    got = sorted(tuple(r) for r in ingested_lines(spark, out).collect())
    expected = sorted(tuple(r) for r in sales_lines(spark.createDataFrame(seen, schema)).collect())
    assert got == expected == [("s/1.csv", 1, "A", 1, 2), ("s/2.csv", 1, "C", 4, 3), ("s/3.csv", 1, "D", 5, 5)]
    assert [tuple(r) for r in quarantined_lines(spark, out).collect()] == [("s/1.csv", 2, "price", "x")]


def test_stream_queries_on_sample_tables(spark, data_root):
    from shelfstats import reports

    base = os.path.join(data_root, "sf0.001")
    got = [tuple(r) for r in reports.streaming_weekly_totals(spark, base).collect()]
    expected = [tuple(r) for r in reports.weekly_totals(spark, base).drop("sales_yoy_pct").collect()]
    assert not diff(got, expected)


def test_landed_ingest_takes_files_oldest_first(spark, scratch_dir):
    import glob

    # Made-up drops written out of order; file times say which landed first.
    src, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "ingest")
    schema = "path string, body string, modified_at timestamp_ntz"
    drops = {"late": 3, "early": 1, "middle": 2}
    for name, order in drops.items():
        rows = [(f"s/{name}.csv", f"product,price,quantity\n{name},1,{order}\n", dt.datetime(2024, 1, order))]
        folder = os.path.join(src, f"drop={name}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)
        for f in glob.glob(os.path.join(folder, "*.parquet")):
            os.utime(f, (1_700_000_000 + order * 100, 1_700_000_000 + order * 100))
    run_landed_ingest(spark, os.path.join(src, "*"), out, max_files_per_trigger=1)
    firsts = [spark.read.parquet(folder).first()["product"] for folder in batch_folders(spark, os.path.join(out, "lines"))]
    assert firsts == ["early", "middle", "late"]


def test_landed_files_of_one_trigger_are_taken_by_time(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "ingest")
    schema = "path string, body string, modified_at timestamp_ntz"
    rows = [(f"s/{k}.csv", f"product,price,quantity\nP{k},1,1\n", dt.datetime(2024, 1, 1 + k * 7 % 10)) for k in range(10)]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(src)
    run_landed_ingest(spark, src, out)
    (folder,) = batch_folders(spark, os.path.join(out, "lines"))
    parts = spark.read.parquet(folder).select(F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("n"), "modified_at").collect()
    times = [r.modified_at for r in sorted(parts, key=lambda r: (r.file.rsplit("/", 1)[1], r.n))]
    assert times == sorted(times) and len(times) == 10
