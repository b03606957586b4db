"""Property test: landed CSV records split exactly as Python's csv module splits them.

Files are generated (made-up values) and written with ``csv.writer``, so
fields holding commas, quotes, CR, LF or nothing get quoted by convention.
"""

import csv
import datetime as dt
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfstats.sources import landed

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\r\n1-é☆')), max_size=8)
RECORD = st.lists(FIELD, min_size=1, max_size=4).filter(lambda r: r != [""])
FILE = st.tuples(
    st.lists(RECORD, min_size=1, max_size=6),
    st.booleans(),  # CRLF line ends
    st.booleans(),  # byte-order mark
    st.booleans(),  # final line end
)


def _render(records, crlf, bom, final):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\r\n" if crlf else "\n").writerows(records)
    text = buf.getvalue()
    if not final:
        text = text[: -2 if crlf else -1]
    return ("\ufeff" if bom else "") + text


@settings(max_examples=15, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(FILE, min_size=1, max_size=8))
def test_records_match_python_csv(spark, files):
    rows, expected = [], []
    for i, (records, crlf, bom, final) in enumerate(files):
        path = f"p/{i}.csv"
        body = _render(records, crlf, bom, final)
        rows.append((path, body, dt.datetime(2024, 1, 1)))
        parsed = [r for r in csv.reader(io.StringIO(body[1:] if bom else body, newline="")) if r]
        expected += [(path, n, r) for n, r in enumerate(parsed, start=1)]
    df = spark.createDataFrame(rows, "path string, body string, modified_at timestamp_ntz")
    got = [(r["path"], r["record_no"], list(r["fields"])) for r in landed.csv_records(df).collect()]
    assert sorted(got) == sorted(expected)
