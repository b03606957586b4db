"""Workbook decoding by exact round trip, and the versioned fact store.

Workbooks are written here with ``zipfile`` from known rows (all values
made up), using shared and inline strings, numeric SKU cells, date-styled
serials, blank cells, a second sheet and a missing Metrics column.
"""

import datetime as dt
import os
import zipfile
from io import BytesIO
from xml.sax.saxutils import escape

import pytest

from shelfstats.plans.workbook_jobs import apply_workbook_deliveries, current_workbook_facts
from shelfstats.sources.workbooks import decode_workbooks, iter_sheet_records, latest_versions

LABELS = ["Dept", "Class", "Subclass", "SKU", "Item", "Week Start", "Week End", "DTC Netsales $s",
          "DTC Netsales $s LY", "DTC Gross Demand $s", "DTC Gross Demand Us", "Metrics"]
NAMES = ["dept", "class_name", "subclass_name", "sku", "item", "week_start", "week_end", "dtc_netsales",
         "dtc_netsales_ly", "dtc_gross_demand", "dtc_gross_demand_units", "metrics"]
EPOCH = dt.date(1899, 12, 30)


def _col(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def make_workbook(rows, with_metrics=True, shared=False, numeric_sku=False, first_sheet_second_file=False):
    labels = LABELS if with_metrics else LABELS[:-1]
    strings: list[str] = []

    def text_cell(ref, value):
        if shared:
            strings.append(value)
            return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'

    out = ['<row r="1">' + "".join(text_cell(f"{_col(i)}1", lab) for i, lab in enumerate(labels)) + "</row>"]
    for n, row in enumerate(rows, start=2):
        cells = []
        for i, name in enumerate(NAMES[: len(labels)]):
            v = row.get(name)
            ref = f"{_col(i)}{n}"
            if v is None:
                continue
            if name in ("week_start", "week_end"):
                style = 1 if n % 2 else 2
                cells.append(f'<c r="{ref}" s="{style}"><v>{(v - EPOCH).days}</v></c>')
            elif name == "sku" and numeric_sku and v.isdigit() and not v.startswith("0"):
                cells.append(f'<c r="{ref}"><v>{int(v)}</v></c>')
            elif isinstance(v, str):
                cells.append(text_cell(ref, v))
            else:
                cells.append(f'<c r="{ref}"><v>{v!r}</v></c>')
        out.append(f'<row r="{n}">' + "".join(cells) + "</row>")
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    sheet = f'<?xml version="1.0"?><worksheet {ns}><sheetData>{"".join(out)}</sheetData></worksheet>'
    notes = f'<?xml version="1.0"?><worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>notes</t></is></c></row></sheetData></worksheet>'
    data_file, notes_file = ("sheet2.xml", "sheet1.xml") if first_sheet_second_file else ("sheet1.xml", "sheet2.xml")
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    workbook = (f'<?xml version="1.0"?><workbook {ns} {rel_ns}><sheets><sheet name="Data" sheetId="1" r:id="rIdA"/>'
                f'<sheet name="Notes" sheetId="2" r:id="rIdB"/></sheets></workbook>')
    pkg = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
    t = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    rels = (f'<?xml version="1.0"?><Relationships {pkg}>'
            f'<Relationship Id="rIdA" Type="{t}/worksheet" Target="worksheets/{data_file}"/>'
            f'<Relationship Id="rIdB" Type="{t}/worksheet" Target="worksheets/{notes_file}"/>'
            f'<Relationship Id="rIdS" Type="{t}/sharedStrings" Target="sharedStrings.xml"/></Relationships>')
    styles = (f'<?xml version="1.0"?><styleSheet {ns}><numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/></numFmts>'
              '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs></styleSheet>')
    sst = (f'<?xml version="1.0"?><sst {ns}>' + "".join(
        f'<si><t xml:space="preserve">{escape(s)}</t></si>' if i % 2 else
        f'<si><r><t xml:space="preserve">{escape(s[:1])}</t></r><r><t xml:space="preserve">{escape(s[1:])}</t></r></si>'
        for i, s in enumerate(strings)) + "</sst>")
    buf = BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/styles.xml", styles)
        z.writestr(f"xl/worksheets/{data_file}", sheet)
        z.writestr(f"xl/worksheets/{notes_file}", notes)
        if shared:
            z.writestr("xl/sharedStrings.xml", sst)
    return buf.getvalue()


def fact(dept, sku, item, end, net, ly=None, units=3, metrics="DTC", cls="Sleep", sub="Cribs"):
    start = end - dt.timedelta(days=6) if end else None
    return {"dept": dept, "class_name": cls, "subclass_name": sub, "sku": sku, "item": item, "week_start": start,
            "week_end": end, "dtc_netsales": net, "dtc_netsales_ly": ly, "dtc_gross_demand": None if net is None else net + 1.5,
            "dtc_gross_demand_units": units, "metrics": metrics}


ROWS = [
    fact("Baby", "10500003", "Fjörd Dog Bed ☆", dt.date(2025, 12, 27), 864.52, 700.0),
    fact("Home", "0000100", "Adjustment & <misc>", dt.date(2025, 12, 27), -12.5, None, units=None),
    fact(None, "10500011", "  trailing space ", None, None, 0.0, metrics=None),
    fact("Baby", "123", "Crib", dt.date(2025, 12, 20), 0.0, -5.25, cls=None),
]


@pytest.mark.parametrize("shared", [False, True])
@pytest.mark.parametrize("numeric_sku", [False, True])
@pytest.mark.parametrize("first_second", [False, True])
def test_sheet_round_trip(shared, numeric_sku, first_second):
    content = make_workbook(ROWS, shared=shared, numeric_sku=numeric_sku, first_sheet_second_file=first_second)
    assert list(iter_sheet_records(content)) == ROWS


def test_missing_metrics_reads_null():
    content = make_workbook(ROWS, with_metrics=False)
    assert [r["metrics"] for r in iter_sheet_records(content)] == [None] * len(ROWS)


def _files(spark, versions):
    rows = [(p, make_workbook(r, numeric_sku=True), t) for p, r, t in versions]
    return spark.createDataFrame(rows, "path string, content binary, modified_at timestamp_ntz")


T0 = dt.datetime(2025, 12, 29, 7, 0, 0)


def test_decode_on_executors(spark):
    files = _files(spark, [("wb/a.xlsx", ROWS, T0), ("wb/b.xlsx", ROWS[:2], T0)])
    got = decode_workbooks(files).collect()
    assert len(got) == 6
    assert {r["path"] for r in got} == {"wb/a.xlsx", "wb/b.xlsx"}
    first = [r for r in got if r["path"] == "wb/b.xlsx" and r["sku"] == "10500003"][0]
    assert first["week_end"] == dt.date(2025, 12, 27) and first["dtc_netsales"] == 864.52


def test_latest_versions_only(spark):
    files = _files(spark, [("wb/a.xlsx", ROWS, T0), ("wb/a.xlsx", ROWS[:1], T0 + dt.timedelta(hours=1))])
    assert latest_versions(files).count() == 1
    assert decode_workbooks(latest_versions(files)).count() == 1


def _state(spark, store):
    return sorted((r["path"], r["sku"], r["dtc_netsales"]) for r in current_workbook_facts(spark, store).collect())


def test_fact_store_upsert(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    v1 = [("wb/a.xlsx", ROWS, T0), ("wb/b.xlsx", ROWS[:1], T0)]
    apply_workbook_deliveries(spark, _files(spark, v1), store)
    assert len(_state(spark, store)) == 5

    # A newer version replaces all rows of its path; re-applying changes nothing.
    newer = [fact("Baby", "777", "New", dt.date(2025, 12, 27), 1.0)]
    v2 = [("wb/a.xlsx", newer, T0 + dt.timedelta(hours=2))]
    apply_workbook_deliveries(spark, _files(spark, v2), store)
    after = _state(spark, store)
    assert after == sorted([("wb/a.xlsx", "777", 1.0), ("wb/b.xlsx", "10500003", 864.52)])
    apply_workbook_deliveries(spark, _files(spark, v2 + v1), store)
    assert _state(spark, store) == after

    # An older version than the one loaded is ignored.
    apply_workbook_deliveries(spark, _files(spark, [("wb/a.xlsx", ROWS, T0 + dt.timedelta(hours=1))]), store)
    assert _state(spark, store) == after

    # A newer version with no rows empties its path.
    apply_workbook_deliveries(spark, _files(spark, [("wb/b.xlsx", [], T0 + dt.timedelta(hours=3))]), store)
    assert _state(spark, store) == [("wb/a.xlsx", "777", 1.0)]


def _brute_force_rows(path, content, modified_at):
    """Decode a sample workbook with plain regular expressions over the first sheet's XML."""
    import io
    import re
    from html import unescape

    z = zipfile.ZipFile(io.BytesIO(content))
    sheet = z.read("xl/worksheets/sheet1.xml").decode("utf-8")
    date_styles = {"1"}
    rows = []
    header = None
    for row_xml in re.findall(r"<row[^>]*>(.*?)</row>", sheet, re.S):
        cells = {}
        for col, attrs, inner in re.findall(r'<c r="([A-Z]+)\d+"([^>]*)>(.*?)</c>', row_xml, re.S):
            kind = re.search(r't="(\w+)"', attrs)
            style = re.search(r's="(\d+)"', attrs)
            if kind and kind.group(1) == "inlineStr":
                cells[col] = ("s", unescape("".join(re.findall(r"<t[^>]*>(.*?)</t>", inner, re.S))))
            else:
                v = re.search(r"<v>(.*?)</v>", inner)
                if v:
                    cells[col] = ("d" if style and style.group(1) in date_styles else "n", v.group(1))
        if header is None:
            header = {col: NAMES[LABELS.index(val)] for col, (_, val) in cells.items()}
            continue
        rec = dict.fromkeys(NAMES)
        for col, name in header.items():
            if col not in cells:
                continue
            kind, val = cells[col]
            if name in ("week_start", "week_end"):
                rec[name] = EPOCH + dt.timedelta(days=int(float(val)))
            elif name in ("dtc_netsales", "dtc_netsales_ly", "dtc_gross_demand"):
                rec[name] = float(val)
            elif name == "dtc_gross_demand_units":
                rec[name] = int(float(val))
            elif kind == "n":
                rec[name] = str(int(float(val)))
            else:
                rec[name] = val
        rows.append(tuple(rec[n] for n in NAMES) + (path, modified_at))
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_decoded_sample_workbooks_match_brute_force(spark, data_root, scale):
    from shelfstats.sources.tables import workbook_files

    files = workbook_files(spark, os.path.join(data_root, scale))
    expected = []
    for r in files.collect():
        expected += _brute_force_rows(r["path"], r["content"], r["modified_at"])
    got = [tuple(r) for r in decode_workbooks(files).collect()]

    def key(row):
        return tuple("" if v is None else str(v) for v in row)

    assert sorted(got, key=key) == sorted(expected, key=key)


def _latest_brute_force(files):
    newest = {}
    for r in files.select("path", "modified_at").collect():
        newest[r["path"]] = max(newest.get(r["path"], r["modified_at"]), r["modified_at"])
    rows = []
    for r in files.collect():
        if r["modified_at"] == newest[r["path"]]:
            rows += _brute_force_rows(r["path"], r["content"], r["modified_at"])
    return rows
