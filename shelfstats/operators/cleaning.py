"""Cleaning of the weekly fact extract.

A fact row is usable when it names its department, SKU and item; empty
strings count as present.  The ``metrics`` column is an extract label with
no information and is dropped.  Nothing else changes: repeated rows, late
restatements and NaN measures stay, so reports decide how to treat them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from shelfstats.functions.measures import qcol
from shelfstats.schema import KEY_COLUMNS, METRICS


def drop_missing_keys(df: DataFrame, subset: Iterable[str] = KEY_COLUMNS) -> DataFrame:
    """Keep rows where every column of ``subset`` is non-null (a narrow filter)."""
    cond = None
    for name in subset:
        c = qcol(name).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def drop_optional_columns(df: DataFrame, names: Iterable[str] = (METRICS,)) -> DataFrame:
    """Drop columns named exactly ``names`` (case included) when present."""
    gone = set(names)
    keep = [c for c in df.columns if c not in gone]
    if len(keep) == len(df.columns):
        return df
    return df.select(*[qcol(c) for c in keep])


def clean_weekly_facts(df: DataFrame) -> DataFrame:
    """Rows with department, SKU and item, without the ``metrics`` column."""
    return drop_optional_columns(drop_missing_keys(df))


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    return df.select(*[qcol(c) for c in names])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by exact name; mapped names that are absent are ignored."""
    present = set(df.columns)
    return df.select(*[qcol(c).alias(mapping.get(c, c)) if c in present else qcol(c) for c in df.columns])
