"""Landed store files: sales CSV files and revenue note files.

Stores drop files into a landing area; each arrives as one row
``(path, body, modified_at)``.  Sales files (``.csv``) are parsed here with
built-in Spark expressions, so parsing runs inside the JVM, per row, in
whole-stage generated code, and every file is parsed by whichever task
holds its row.  No file is ever split, so a quoted line break inside a field
is handled exactly.

CSV rules: an optional leading byte-order mark is dropped; records end at
LF or CRLF outside quotes; fields split at commas; a double-quoted field
keeps commas, line breaks and doubled quotes (read as one quote); empty
records are skipped.  The first record is the header and names the columns,
so files may order ``product``, ``price`` and ``quantity`` as they like.

A sales line is valid when it has as many fields as the header and both
numbers parse: a number is empty or a missing-value token (read as NULL),
or an optional minus and digits that fit in 64 bits.  Anything else -- for
example ``12O``, ``$45`` or an unquoted ``1,200`` that splits into an
extra field -- makes the line invalid; invalid lines keep their line number
so they can be reported and quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One CSV record: fields between commas, up to LF or CRLF.  A quote opens a
# quoted section only at the start of a field (a missing closing quote runs to
# the end of the file).  Possessive quantifiers keep the Java regex engine
# iterative on long files.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"?+)?+[^,\n]*+'
RECORD_PATTERN = rf"(?=[^\r\n]|\r[^\n]){_FIELD}(?:,{_FIELD})*+"
# One field of a record: a quoted section or text up to the next comma.
FIELD_PATTERN = r'(?<=^|,)(?:"[^"]*+(?:""[^"]*+)*+"?|[^,]*+)'
BYTE_ORDER_MARK = "\ufeff"

# Text that stands for a missing number in the landed files.
MISSING_TOKENS = ("NA", "N/A", "n/a", "null", "NULL", "NaN", "nan", "-nan", "-NaN", "#N/A", "#NA", "None", "<NA>")
INTEGER_PATTERN = r"^-?[0-9]+\z"


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.regexp_replace(field, r'^"|"$', ""), '""', '"')
    return F.when(field.startswith('"'), inner).otherwise(field)


def split_fields(record: Column) -> Column:
    """Array of a record's field texts, unquoted."""
    return F.transform(F.regexp_extract_all(record, F.lit(FIELD_PATTERN), 0), _unquote)


def csv_files(landed: DataFrame) -> DataFrame:
    return landed.where(F.col("path").endswith(".csv"))


def note_files(landed: DataFrame) -> DataFrame:
    return landed.where(F.col("path").endswith(".txt"))


def csv_records(landed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every non-empty record of every CSV file, header included.

    Columns: ``path``, ``record_no`` (1 = header), ``fields`` (array of
    unquoted texts), ``header`` (the file's header fields) and ``keep``.
    """
    body = F.regexp_replace(F.col("body"), "^" + BYTE_ORDER_MARK, "")
    recs = csv_files(landed).select(
        "path", *keep, F.regexp_extract_all(body, F.lit(RECORD_PATTERN), 0).alias("__recs")
    )
    recs = recs.withColumn("__recs", F.transform("__recs", lambda r: F.regexp_replace(r, r"\r\z", "")))
    recs = recs.withColumn("__header", split_fields(F.get(F.col("__recs"), 0)))
    return recs.select(
        "path", *keep, F.col("__header").alias("header"),
        F.posexplode("__recs").alias("__pos", "__rec"),
    ).select(
        "path", *keep, (F.col("__pos") + 1).cast("long").alias("record_no"),
        split_fields(F.col("__rec")).alias("fields"), "header",
    )


def field_by_name(fields: Column, header: Column, name: str) -> Column:
    """A record's field under header ``name``; NULL when absent."""
    return F.get(fields, F.array_position(header, F.lit(name)).cast("int") - 1)


def _number(raw: Column) -> tuple[Column, Column]:
    """(parsed bigint or NULL, whether the text is acceptable)."""
    missing = raw.isNull() | (raw == "") | raw.isin(*MISSING_TOKENS)
    digits = raw.rlike(INTEGER_PATTERN)
    value = F.when(~missing & digits, raw.try_cast("long"))
    ok = missing | (digits & value.isNotNull())
    return value, ok


def parse_sales_lines(landed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All data records of the sales files with parsed values and validity.

    Columns: path, line_no (1 = first record after the header), product,
    price, quantity, raw_price, raw_quantity, field_count_ok, price_ok,
    quantity_ok, valid, plus ``keep``.
    """
    recs = csv_records(landed, keep).where(F.col("record_no") > 1)
    raw_product = field_by_name(F.col("fields"), F.col("header"), "product")
    raw_price = field_by_name(F.col("fields"), F.col("header"), "price")
    raw_qty = field_by_name(F.col("fields"), F.col("header"), "quantity")
    price, price_ok = _number(raw_price)
    qty, qty_ok = _number(raw_qty)
    count_ok = F.size("fields") == F.size("header")
    return recs.select(
        "path",
        *keep,
        (F.col("record_no") - 1).alias("line_no"),
        F.nullif(raw_product, F.lit("")).alias("product"),
        price.alias("price"),
        qty.alias("quantity"),
        raw_price.alias("raw_price"),
        raw_qty.alias("raw_quantity"),
        count_ok.alias("field_count_ok"),
        price_ok.alias("price_ok"),
        qty_ok.alias("quantity_ok"),
        (count_ok & price_ok & qty_ok).alias("valid"),
    )


def sales_lines(landed: DataFrame) -> DataFrame:
    """Valid sales lines: path, line_no, product, price, quantity."""
    return parse_sales_lines(landed).where("valid").select("path", "line_no", "product", "price", "quantity")


def with_line_revenue(lines: DataFrame, name: str = "total") -> DataFrame:
    """Append price times quantity as a 64-bit integer; NULL when either is missing or it does not fit."""
    return lines.withColumn(name, F.try_multiply("price", "quantity"))


def rejected_fields(parsed: DataFrame) -> DataFrame:
    """One row per failing field of an invalid line: path, line_no, field, value.

    ``field`` is 'price', 'quantity', or 'line' when the record's field count
    differs from the header's (``value`` is then NULL).
    """
    checks = F.array(
        F.when(~F.col("field_count_ok"), F.struct(F.lit("line").alias("field"), F.lit(None).cast("string").alias("value"))),
        F.when(~F.col("price_ok"), F.struct(F.lit("price").alias("field"), F.col("raw_price").alias("value"))),
        F.when(~F.col("quantity_ok"), F.struct(F.lit("quantity").alias("field"), F.col("raw_quantity").alias("value"))),
    )
    return (
        parsed.where(~F.col("valid"))
        .select("path", "line_no", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("c"))
        .select("path", "line_no", "c.field", "c.value")
    )


def named_records(landed: DataFrame, names: tuple[str, ...] = ("product", "price")) -> DataFrame:
    """Data records as text keyed by header name (no missing-value tokens)."""
    recs = csv_records(landed).where(F.col("record_no") > 1)
    return recs.select(
        "path",
        (F.col("record_no") - 1).alias("line_no"),
        *[field_by_name(F.col("fields"), F.col("header"), n).alias(n) for n in names],
    )


def positional_records(landed: DataFrame, width: int = 3) -> DataFrame:
    """Every record, header included, as text fields ``_c0.._c{width-1}`` by position."""
    recs = csv_records(landed)
    return recs.select(
        "path", "record_no", *[F.get(F.col("fields"), i).alias(f"_c{i}") for i in range(width)]
    )


def whole_text(landed: DataFrame) -> DataFrame:
    """Each note file whole: path and value = the body, byte for byte."""
    return note_files(landed).select("path", F.col("body").alias("value"))


def text_lines(files: DataFrame, text_col: str = "value") -> DataFrame:
    """One row per LF-terminated line: path, line_no (1-based), line.

    A last line without LF counts; a final LF adds no empty line.
    """
    parts = F.split(F.col(text_col), "\n", -1)
    trimmed = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return files.select("path", F.posexplode(trimmed).alias("__pos", "line")).select(
        "path", (F.col("__pos") + 1).cast("long").alias("line_no"), "line"
    )
