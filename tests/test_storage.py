"""Writers never delete what they did not make; versions and replays are safe."""

import os

import pytest

from shelfstats.sources.sinks import read_latest, write_parquet, write_version
from shelfstats.storage import job_dir
from shelfstats.streaming.keyed_table import KeyedTable


def test_existing_foreign_path_is_not_overwritten(spark, scratch_dir):
    target = os.path.join(scratch_dir, "table")
    write_parquet(spark.range(3), target)
    with pytest.raises(Exception):
        write_parquet(spark.range(5), target)
    assert spark.read.parquet(target).count() == 3


def test_run_folder_can_be_rewritten(spark):
    target = job_dir(spark, "storage_test")
    write_parquet(spark.range(3), target)
    write_parquet(spark.range(5), target)
    assert spark.read.parquet(target).count() == 5


def test_new_version_replaces_for_readers(spark, scratch_dir):
    root = os.path.join(scratch_dir, "versioned")
    write_version(spark.range(3), root)
    write_version(spark.range(7), root)
    assert read_latest(spark, root, spark.range(1).schema).count() == 7
    # An attempt that never committed (no _SUCCESS marker) is never read.
    os.makedirs(os.path.join(root, "v=99999999999999999999-partial"))
    assert read_latest(spark, root, spark.range(1).schema).count() == 7


def test_keyed_table_replay_is_skipped(spark, scratch_dir):
    table = KeyedTable(os.path.join(scratch_dir, "keyed"), ["k"])
    table.upsert(spark.createDataFrame([(1, 10), (2, 20)], "k int, v int"), 0)
    table.upsert(spark.createDataFrame([(2, 21), (3, 30)], "k int, v int"), 1)
    table.upsert(spark.createDataFrame([(2, 99)], "k int, v int"), 1)  # replay of batch 1
    assert sorted(tuple(r) for r in table.latest(spark).collect()) == [(1, 10), (2, 21), (3, 30)]


def test_labels_with_spaces_and_dollar_signs_round_trip(spark):
    from shelfstats.operators.cleaning import drop_optional_columns, rename_columns, select_columns
    from shelfstats.sources.sinks import read_parquet

    labels = ["Dept", "Week End", "DTC Netsales $s", "DTC Netsales $s LY", "Metrics"]
    df = spark.createDataFrame([("Baby", None, 1.5, 2.5, "DTC")], ", ".join(f"`{c}` {t}" for c, t in zip(
        labels, ["string", "date", "double", "double", "string"])))
    out = job_dir(spark, "labels")
    write_parquet(df, out)
    back = read_parquet(spark, out)
    assert back.columns == labels
    assert select_columns(back, ["DTC Netsales $s", "Week End"]).columns == ["DTC Netsales $s", "Week End"]
    renamed = rename_columns(back, {"DTC Netsales $s": "net", "Missing": "x"})
    assert renamed.columns == ["Dept", "Week End", "net", "DTC Netsales $s LY", "Metrics"]
    # Only the exact name is dropped; a different case is another column.
    assert drop_optional_columns(back, ["metrics"]).columns == labels
    assert drop_optional_columns(back, ["Metrics"]).columns == labels[:-1]


def test_text_lines_are_lf_terminated(spark):
    import glob

    from shelfstats.sources.sinks import read_text_lines, write_text_lines

    lines = ["This is my output file", "Python is useful"]
    out = job_dir(spark, "text_lines")
    write_text_lines(spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1), "line", out)
    (part,) = [p for p in glob.glob(os.path.join(out.replace("file:", ""), "part-*")) if not p.endswith(".crc")]
    with open(part, "rb") as fh:
        assert fh.read() == b"This is my output file\nPython is useful\n"
    assert [r[0] for r in read_text_lines(spark, out).collect()] == lines
