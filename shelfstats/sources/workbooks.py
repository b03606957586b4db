"""Weekly xlsx workbooks, decoded on the executors.

Spark has no Excel source, so each workbook row ``(path, content,
modified_at)`` is decoded inside ``mapInArrow``: the task that holds a
workbook unzips it with the standard library, streams the first sheet's XML
with ``iterparse`` (memory bounded by one row, not the sheet) and emits
Arrow batches in the weekly fact schema.  Workbooks are spread over all cores (by path) before
decoding if few files hold them; a workbook cannot be split, so parallelism is one task per file at
most.  Keep ``spark.sql.execution.arrow.maxRecordsPerBatch`` /
``maxBytesPerBatch`` small on clusters where workbooks are large, since a
whole input batch of workbooks is held by one Python worker.

Decoding rules: the first sheet listed in the workbook is read; its first
row holds the column labels (``SOURCE_LABELS``), every later row is one
record; blank cells are NULL; number cells with a date format are day
serials counted from 1899-12-30; numeric SKU cells become their integer
digits as text; a missing ``Metrics`` column reads as NULL.
"""

from __future__ import annotations

import datetime as _dt
import io
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree as ET

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstats.schema import SOURCE_LABELS, WEEKLY_FACTS_SCHEMA

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_SENT_PATHS = 200_000  # about 20 MB of paths and times
_EPOCH = _dt.date(1899, 12, 30)
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = frozenset([*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)])
_CELL_REF = re.compile(r"([A-Z]+)")
_BATCH_ROWS = 8192


def _column_index(ref: str | None, fallback: int) -> int:
    if not ref:
        return fallback
    m = _CELL_REF.match(ref)
    if not m:
        return fallback
    idx = 0
    for ch in m.group(1):
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _is_date_code(code: str) -> bool:
    cleaned = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return bool(re.search(r"[ymdhs]", cleaned))


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    try:
        root = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    fmts = root.find(f"{_MAIN}numFmts")
    if fmts is not None:
        for f in fmts.findall(f"{_MAIN}numFmt"):
            custom[int(f.get("numFmtId", "0"))] = f.get("formatCode", "")
    out = set()
    xfs = root.find(f"{_MAIN}cellXfs")
    if xfs is not None:
        for i, xf in enumerate(xfs.findall(f"{_MAIN}xf")):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _DATE_FORMAT_IDS or (fid in custom and _is_date_code(custom[fid])):
                out.add(i)
    return out


def _text_of(elem: ET.Element) -> str:
    """Text of a string item: plain ``<t>`` or rich-text runs; phonetic runs skipped."""
    parts = []
    for child in elem:
        if child.tag == f"{_MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{_MAIN}r":
            t = child.find(f"{_MAIN}t")
            if t is not None:
                parts.append(t.text or "")
    return "".join(parts)


def _shared_strings(zf: zipfile.ZipFile, target: str | None) -> list[str]:
    name = target or "xl/sharedStrings.xml"
    try:
        data = zf.open(name)
    except KeyError:
        return []
    out = []
    for _, elem in ET.iterparse(data, events=("end",)):
        if elem.tag == f"{_MAIN}si":
            out.append(_text_of(elem))
            elem.clear()
    return out


def _resolve(base: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    parts = (base.rsplit("/", 1)[0] + "/" + target).split("/")
    stack: list[str] = []
    for p in parts:
        if p == "..":
            if stack:
                stack.pop()
        elif p and p != ".":
            stack.append(p)
    return "/".join(stack)


def _first_sheet(zf: zipfile.ZipFile) -> tuple[str, str | None]:
    """Path of the first sheet listed in the workbook, and of the shared strings."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = wb.find(f"{_MAIN}sheets")
    first = sheets.find(f"{_MAIN}sheet") if sheets is not None else None
    rels = {}
    shared = None
    try:
        rel_root = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for r in rel_root.findall(f"{_PKG_REL}Relationship"):
            target = _resolve("xl/workbook.xml", r.get("Target", ""))
            rels[r.get("Id")] = target
            if r.get("Type", "").endswith("/sharedStrings"):
                shared = target
    except KeyError:
        pass
    if first is not None and first.get(f"{_REL}id") in rels:
        return rels[first.get(f"{_REL}id")], shared
    return "xl/worksheets/sheet1.xml", shared


def _number_text(v: str) -> str:
    try:
        d = Decimal(v)
    except InvalidOperation:
        return v
    if d == d.to_integral_value():
        return str(int(d))
    return format(d.normalize(), "f")


def _serial_date(value: str) -> _dt.date:
    return _EPOCH + _dt.timedelta(days=int(float(value) // 1))


def _convert(kind: str, value, is_number: bool, is_date: bool, target: T.DataType):
    """Convert one cell to the target column type; unreadable values become NULL.

    A number in a date column is a day serial; a date-formatted number in a
    text column reads as its ISO date.
    """
    if value is None:
        return None
    if isinstance(target, T.StringType):
        if kind == "b":
            return "TRUE" if value == "1" else "FALSE"
        if is_number and is_date:
            return _serial_date(value).isoformat()
        return _number_text(value) if is_number else value
    if isinstance(target, T.DateType):
        if is_number:
            try:
                return _serial_date(value)
            except (ValueError, OverflowError):
                return None
        try:
            return _dt.date.fromisoformat(value.strip()[:10])
        except ValueError:
            return None
    if isinstance(target, T.DoubleType):
        try:
            return float(value)
        except ValueError:
            return None
    if isinstance(target, T.LongType):
        try:
            d = Decimal(value)
            return int(d) if d == d.to_integral_value() else None
        except (InvalidOperation, ValueError):
            return None
    return value


def iter_sheet_records(content: bytes) -> Iterator[dict]:
    """Records of the first sheet as ``{column name: value}`` in the fact schema."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    sheet, shared_name = _first_sheet(zf)
    shared = _shared_strings(zf, shared_name)
    date_styles = _date_styles(zf)
    types = {f.name: f.dataType for f in WEEKLY_FACTS_SCHEMA.fields}
    header: dict[int, str] | None = None
    with zf.open(sheet) as fh:
        rows = None
        for event, row in ET.iterparse(fh, events=("start", "end")):
            if event == "start":
                rows = row if row.tag == f"{_MAIN}sheetData" else rows
                continue
            if row.tag != f"{_MAIN}row":
                continue
            cells = {}
            for pos, c in enumerate(row.findall(f"{_MAIN}c")):
                idx = _column_index(c.get("r"), pos)
                kind = c.get("t", "n")
                style = int(c.get("s", "0"))
                v = c.find(f"{_MAIN}v")
                if kind == "inlineStr":
                    is_ = c.find(f"{_MAIN}is")
                    val = _text_of(is_) if is_ is not None else None
                elif kind == "s":
                    val = shared[int(v.text)] if v is not None and v.text is not None else None
                elif kind == "e":
                    val = None
                else:
                    val = v.text if v is not None else None
                cells[idx] = (kind, val, kind == "n", style in date_styles)
            rows.clear()  # takes finished rows off the sheet as well
            if header is None:
                header = {}
                for idx, (_, val, _, _) in cells.items():
                    if val is not None and val.strip() in SOURCE_LABELS:
                        header[idx] = SOURCE_LABELS[val.strip()]
                continue
            rec = dict.fromkeys(types)
            for idx, name in header.items():
                if idx in cells:
                    kind, val, is_num, is_date = cells[idx]
                    rec[name] = _convert(kind, val, is_num, is_date, types[name])
            yield rec


def _output_schema(keep: T.StructType) -> T.StructType:
    return T.StructType(list(WEEKLY_FACTS_SCHEMA.fields) + list(keep.fields))


def _ship_to_workers() -> None:
    """Pickle this module's functions by value, so executors need not install the package."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decode_workbooks(files: DataFrame, content_col: str = "content", keep: tuple[str, ...] = ("path", "modified_at"), spread: bool | None = None) -> DataFrame:
    """Rows of the first sheet of every workbook row, plus the ``keep`` columns.

    Each workbook is decoded in the task that reads it, so contents are not shuffled. ``spread`` deals them over all
    cores first; by default that happens only when they come from fewer files than there are cores.
    """
    _ship_to_workers()
    keep_schema = T.StructType([files.schema[k] for k in keep])
    out_schema = _output_schema(keep_schema)
    names = [f.name for f in out_schema.fields]
    fact_names = [f.name for f in WEEKLY_FACTS_SCHEMA.fields]

    def decode(batches):
        import pyarrow as pa

        from pyspark.sql.pandas.types import to_arrow_schema

        arrow_schema = to_arrow_schema(out_schema)

        def flush(cols):
            arrays = [pa.array(cols[n], type=arrow_schema.field(n).type) for n in names]
            return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

        for batch in batches:
            data = batch.to_pydict()
            for i, content in enumerate(data[content_col]):
                if content is None:
                    continue
                extra = {k: data[k][i] for k in keep}
                cols = {n: [] for n in names}
                for rec in iter_sheet_records(content):
                    for n in fact_names:
                        cols[n].append(rec[n])
                    for k in keep:
                        cols[k].append(extra[k])
                    if len(cols[fact_names[0]]) >= _BATCH_ROWS:
                        yield flush(cols)
                        cols = {n: [] for n in names}
                if cols[fact_names[0]]:
                    yield flush(cols)

    selected = files.select(content_col, *keep)
    n = files.sparkSession.sparkContext.defaultParallelism
    if spread is None:
        spread = len(files.inputFiles()) < n
    if not spread:
        return selected.mapInArrow(decode, out_schema)
    # Decoding is CPU-bound and a workbook is never split, so spread the files
    # over all cores first.  Hashing the path keeps retries deterministic without
    # sorting file contents, and an explicit partition count is not coalesced by AQE.
    dealt = selected.repartition(n, "path") if "path" in keep else selected.repartition(n)
    return dealt.mapInArrow(decode, out_schema)


def latest_versions(files: DataFrame, key: str = "path", version: str = "modified_at") -> DataFrame:
    """Only the newest delivery of every path.

    The newest version per path is found on the small ``(path, version)``
    columns and applied as a semi join, so old versions are never decoded.
    Up to ``_SENT_PATHS`` paths, the list goes to all machines and contents stay where they are.
    """
    newest = files.groupBy(key).agg(F.max(version).alias(version))
    if newest.limit(_SENT_PATHS + 1).count() <= _SENT_PATHS:
        newest = F.broadcast(newest)
    return files.join(newest, [key, version], "left_semi")
