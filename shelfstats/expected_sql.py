"""DuckDB SQL stating the expected result of each report query, written independently of the Spark plans.

Each ``plans/sql/<query>.sql`` file states, over the raw tables registered
as views under their own names, what the query of the same name returns.
Tests run both and compare the results as multisets.  Queries that decode
binary workbooks have no SQL form and no file.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    folder = resources.files("shelfstats.plans").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
