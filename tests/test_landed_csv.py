"""Landed CSV parsing against a brute-force parse with Python's csv module.

All file bodies below are made up for the test; they carry the dirt that
stores produce: byte-order marks, CRLF, quoted line breaks and commas,
doubled quotes, missing-value tokens, malformed numbers, short and long
records, reordered headers, header-only files and no final newline.
"""

import csv
import datetime as dt
import io
import os

import pytest

from shelfstats.sources import landed

MISSING = set(landed.MISSING_TOKENS) | {""}

BODIES = {
    "landing/store=000001/sales/a.csv": "\ufeffproduct,price,quantity\r\nChair,50,4\r\nTable,150,2\r\n\r\nLamp,30,5",
    "landing/store=000001/sales/b.csv": 'product,price,quantity\n"Walnut Table, 6-seat",1609,4\n"14"" Frame",12,NA\n'
    '"Gift Box\n(assorted)",5,3\n" Sprout Bin ",848,7\n,10,1\n',
    "landing/store=000002/sales/c.csv": "quantity,product,price\n3,Crib,1200\nn/a,Toy,150\n2,Toy ,<NA>\n",
    "landing/store=000002/sales/d.csv": "product,price,quantity\nPan,12O,1\nPot,$45,2\nCedar Puzzle,1,200,1\nShort,5\n"
    "Big,99999999999999999999,1\nNeg,10,-3\nSpace, 7,1\nBoth,x,y\nHuge,100000,100000\n",
    "landing/store=000003/sales/e.csv": "product,price,quantity",
    "landing/store=000003/sales/e_copy.csv": "product,price,quantity\r\n",
    "landing/store=000003/notes/r.txt": "Revenue: 1200\nRevenue: 1500\nRevenue: 900",
    "landing/store=000004/notes/s.txt": "Revenue: 5\n",
}


def _records(body):
    if body.startswith("\ufeff"):
        body = body[1:]
    return [r for r in csv.reader(io.StringIO(body, newline="")) if r]


def _number(text):
    if text is None or text in MISSING:
        return True, None
    neg = text.startswith("-")
    digits = text[1:] if neg else text
    if not digits.isdigit() or not digits.isascii():
        return False, None
    v = int(text)
    return (-(2**63) <= v < 2**63), v


def brute_lines():
    valid, rejects = [], []
    for path, body in BODIES.items():
        if not path.endswith(".csv"):
            continue
        recs = _records(body)
        header = recs[0]
        for no, rec in enumerate(recs[1:], start=1):
            def get(name, rec=rec, header=header):
                return rec[header.index(name)] if name in header and header.index(name) < len(rec) else None

            ok_p, price = _number(get("price"))
            ok_q, qty = _number(get("quantity"))
            count_ok = len(rec) == len(header)
            if count_ok and ok_p and ok_q:
                product = get("product")
                valid.append((path, no, product if product != "" else None, price, qty))
            else:
                if not count_ok:
                    rejects.append((path, no, "line", None))
                if not ok_p:
                    rejects.append((path, no, "price", get("price")))
                if not ok_q:
                    rejects.append((path, no, "quantity", get("quantity")))
    return valid, rejects


@pytest.fixture(scope="module")
def landed_df(spark):
    rows = [(p, b, dt.datetime(2024, 1, 1, 0, 0, i)) for i, (p, b) in enumerate(BODIES.items())]
    return spark.createDataFrame(rows, "path string, body string, modified_at timestamp_ntz")


def test_valid_lines_match_brute_force(landed_df):
    valid, _ = brute_lines()
    got = sorted(tuple(r) for r in landed.sales_lines(landed_df).collect())
    assert got == sorted(valid)


def test_rejected_fields_match_brute_force(landed_df):
    _, rejects = brute_lines()
    def key(r):
        return tuple("" if x is None else str(x) for x in r)

    got = sorted((tuple(r) for r in landed.rejected_fields(landed.parse_sales_lines(landed_df)).collect()), key=key)
    assert got == sorted(rejects, key=key)
    assert {f for _, _, f, _ in got} == {"line", "price", "quantity"}


def test_quoted_fields_survive(landed_df):
    products = {r["product"] for r in landed.sales_lines(landed_df).collect()}
    assert {"Walnut Table, 6-seat", '14" Frame', "Gift Box\n(assorted)", " Sprout Bin ", "Toy "} <= products


def test_large_values_do_not_overflow(landed_df):
    rows = landed.with_line_revenue(landed.sales_lines(landed_df)).where("product = 'Huge'").collect()
    assert rows[0]["total"] == 10_000_000_000


def test_positional_records_include_header(landed_df):
    got = sorted(tuple(r) for r in landed.positional_records(landed_df).collect())
    expected = []
    for path, body in BODIES.items():
        if path.endswith(".csv"):
            for no, rec in enumerate(_records(body), start=1):
                expected.append((path, no, *[rec[i] if i < len(rec) else None for i in range(3)]))
    assert got == sorted(expected)


def test_named_records_keep_raw_text(landed_df):
    got = {(r["path"], r["line_no"]): (r["product"], r["price"]) for r in landed.named_records(landed_df).collect()}
    assert got[("landing/store=000001/sales/b.csv", 2)] == ('14" Frame', "12")
    assert got[("landing/store=000002/sales/d.csv", 4)] == ("Short", "5")


def test_note_lines(landed_df):
    got = [tuple(r) for r in landed.text_lines(landed.whole_text(landed_df)).orderBy("path", "line_no").collect()]
    assert got == [
        ("landing/store=000003/notes/r.txt", 1, "Revenue: 1200"),
        ("landing/store=000003/notes/r.txt", 2, "Revenue: 1500"),
        ("landing/store=000003/notes/r.txt", 3, "Revenue: 900"),
        ("landing/store=000004/notes/s.txt", 1, "Revenue: 5"),
    ]


def test_product_summary_is_written_in_parts_unless_asked(spark, scratch_dir):
    from shelfstats.reports import product_sales_summary

    # A sales file made up for the test.
    body = "product,price,quantity\n" + "\n".join(f"P{k:03},{k},1" for k in range(200))
    df = spark.createDataFrame([("landing/store=000001/sales/a.csv", body, dt.datetime(2024, 1, 1))], "path string, body string, modified_at timestamp_ntz")
    df.write.parquet(os.path.join(scratch_dir, "landed_files.parquet"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts, single = product_sales_summary(spark, scratch_dir), product_sales_summary(spark, scratch_dir, single_file=True)
        assert len(parts.inputFiles()) > 1 and len(single.inputFiles()) == 1
        expected = [(f"P{k:03}", k, 1) for k in reversed(range(200))]
        assert [tuple(r) for r in parts.collect()] == [tuple(r) for r in single.collect()] == expected
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_real_landed_files_match_brute_force(spark, data_root):
    from shelfstats.sources.tables import landed_files

    base = os.path.join(data_root, "sf0.01")
    df = landed_files(spark, base)
    global BODIES
    saved = BODIES
    try:
        BODIES = {r["path"]: r["body"] for r in df.collect()}
        valid, rejects = brute_lines()
    finally:
        BODIES = saved
    got = sorted(tuple(r) for r in landed.sales_lines(df).collect())
    assert got == sorted(valid)
    got_rej = landed.rejected_fields(landed.parse_sales_lines(df)).count()
    assert got_rej == len(rejects)


def test_csv_sink_round_trip(spark, scratch_dir):
    from shelfstats.sources.sinks import write_csv

    # Made-up values with edge spaces, quotes, commas and an empty string.
    rows = [(" a ", 'x"y', "1,2", "")]
    df = spark.createDataFrame(rows, "p string, q string, r string, s string")
    out = os.path.join(scratch_dir, "csv")
    write_csv(df, out, single_file=True)
    back = (
        spark.read.option("header", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(out)
    )
    assert [tuple(r)[:3] for r in back.collect()] == [rows[0][:3]]
    text = open([os.path.join(out, f) for f in os.listdir(out) if f.endswith(".csv")][0]).read()
    assert text.splitlines()[1] == ' a ,"x""y","1,2",""'


def test_long_file_and_long_quoted_field(spark):
    # A made-up file far longer than any sample: many lines and one huge quoted field.
    n = 50_000
    long_name = "ab,c\n" * 4_000
    body = "product,price,quantity\n" + "".join(f"item{i},{i % 97},{i % 13}\n" for i in range(n))
    body += '"' + long_name + '",5,5'
    df = spark.createDataFrame([("s/big.csv", body, dt.datetime(2024, 1, 1))], "path string, body string, modified_at timestamp_ntz")
    lines = landed.sales_lines(df)
    assert lines.count() == n + 1
    assert lines.where(f"line_no = {n + 1}").first()["product"] == long_name


def test_numbers_end_where_the_field_does(spark):
    # Made-up lines: a line break inside a quoted number is no digit.
    body = 'product,price,quantity\nA,"12\n",1\nB,12,1\n'
    files = spark.createDataFrame([("s/a.csv", body)], "path string, body string")
    assert [r["valid"] for r in landed.parse_sales_lines(files).orderBy("line_no").collect()] == [False, True]
