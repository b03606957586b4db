"""The report runner command lists reports and writes one report as a Parquet version."""

import glob
import os

from shelfstats.__main__ import main, report_names


def test_lists_reports(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert names == report_names() and "category_wow" in names


def test_runs_one_report(spark, data_root, scratch_dir, capsys):
    out = os.path.join(scratch_dir, "out")
    assert main(["top_items_overall", os.path.join(data_root, "sf0.001"), out]) == 0
    written = capsys.readouterr().out.strip().splitlines()[-1]
    assert written.startswith(os.path.join(out, "top_items_overall", "v="))
    assert glob.glob(os.path.join(written, "_SUCCESS"))
    assert spark.read.parquet(written).count() == 10
