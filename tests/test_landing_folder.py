"""Loading a folder of real files, made up for the test."""

import datetime as dt
import os

import pytest

from shelfstats.plans.landing_folder import load_landing_folder, loaded_tables

from .test_workbooks import fact, make_workbook

SALES = "﻿product,price,quantity\nToy,2,3\n\"a, b\",NA,1\nBad,12O,1\nShort,1\n"
FILES = {
    "landing/store=000001/sales/a.csv": SALES.encode(),
    "landing/store=000001/sales/a_copy.csv": SALES.encode(),
    "landing/store=000002/sales/header only.csv": b"product,price,quantity\n",
    "landing/store=000002/sales/é%20.csv": b"product,price,quantity\r\nToy,1,1\r\n",
    "landing/empty.csv": b"",
    "landing/notes/n.txt": b"Revenue: 1\nRevenue: 2",
    "workbooks/region=1/w.xlsx": make_workbook([fact("D", "1", "x", dt.date(2024, 1, 6), 1.5), fact("D", "2", "y", dt.date(2024, 1, 6), None)]),
    "readme.md": b"not a delivery",
}
LEDGER = {
    "landing/store=000001/sales/a.csv": ("sales", 2, 2),
    "landing/store=000001/sales/a_copy.csv": ("sales", 2, 2),
    "landing/store=000002/sales/header only.csv": ("sales", 0, 0),
    "landing/store=000002/sales/é%20.csv": ("sales", 1, 0),
    "landing/empty.csv": ("sales", 0, 0),
    "landing/notes/n.txt": ("notes", 2, 0),
    "workbooks/region=1/w.xlsx": ("workbook", 2, 0),
    "readme.md": ("other", 0, 0),
}


def _put(folder, files):
    for path, content in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{path}"), exist_ok=True)
        with open(f"{folder}/{path}", "wb") as file:
            file.write(content)


def _contents(tables):
    return {name: sorted(map(tuple, table.collect()), key=str) for name, table in tables.items()}


def test_every_file_is_loaded_and_listed(spark, scratch_dir):
    folder, target = f"{scratch_dir}/in", f"{scratch_dir}/out"
    _put(folder, FILES)
    first = _contents(load_landing_folder(spark, folder, target))
    assert {path: rest for path, *rest in first["ledger"]} == {k: list(v) for k, v in LEDGER.items()}
    assert first["sales_lines"][:2] == [("landing/store=000001/sales/a.csv", 1, "Toy", 2, 3), ("landing/store=000001/sales/a.csv", 2, "a, b", None, 1)]
    assert first["quarantine"][:2] == [("landing/store=000001/sales/a.csv", 3, "Bad", "12O", "1", True), ("landing/store=000001/sales/a.csv", 4, "Short", "1", None, False)]
    assert first["note_lines"] == [("landing/notes/n.txt", 1, "Revenue: 1"), ("landing/notes/n.txt", 2, "Revenue: 2")]
    assert [(r[3], r[7], r[-1]) for r in first["weekly_facts"]] == [("1", 1.5, "workbooks/region=1/w.xlsx"), ("2", None, "workbooks/region=1/w.xlsx")]
    # The same folders again give the same tables; a changed folder replaces them.
    assert _contents(load_landing_folder(spark, folder, target)) == first
    os.makedirs(f"{target}/v=9999-unfinished/sales_lines")
    assert _contents(loaded_tables(spark, target)) == first
    _put(folder, {"landing/empty.csv": b"product,price,quantity\nNew,1,1\n"})
    assert len(load_landing_folder(spark, folder, target)["sales_lines"].collect()) == len(first["sales_lines"]) + 1


def test_folders_without_files(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/in")
    tables = load_landing_folder(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    assert not any(_contents(tables).values())
    with pytest.raises(FileNotFoundError):
        loaded_tables(spark, f"{scratch_dir}/other")
