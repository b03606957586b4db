"""Jobs over tables stored as folders of part files, their reruns, and row numbers that don't depend on plans."""

import datetime

import pytest
from pyspark.sql import functions as F

from shelfstats import reports, storage
from shelfstats.operators.aggregates import approx_count_distinct
from shelfstats.operators.ordering import number_rows
from shelfstats.operators.profiling import approx_numeric_summary, numeric_summary
from shelfstats.sources.landed import csv_records, parse_sales_lines, sales_lines, with_line_revenue

STREAMS = {
    "streaming_weekly_totals": "item_week_facts",
    "streaming_category_totals": "item_week_facts",
    "landed_sales_incremental_ingest": "landed_files",
}


def _rows(frame):
    return sorted((tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in frame.collect()), key=repr)


@pytest.mark.parametrize("name", STREAMS)
def test_streams_read_every_part_file_and_resume(spark, data_root, scratch_dir, name):
    table = STREAMS[name]
    single = f"{data_root}/sf0.001"
    spark.read.parquet(f"{single}/{table}.parquet").repartition(4).write.parquet(f"{scratch_dir}/{table}.parquet")
    job = getattr(reports, name)
    expected = _rows(job(spark, single, target=f"{scratch_dir}/single"))
    assert expected
    assert _rows(job(spark, scratch_dir)) == expected
    assert _rows(job(spark, scratch_dir)) == expected  # the same job again counts nothing twice


def test_stream_reads_facts_partitioned_by_week(spark, data_root, scratch_dir):
    single = f"{data_root}/sf0.001"
    facts = spark.read.parquet(f"{single}/item_week_facts.parquet").where("week_end is null or week_end >= '2025-10-01'")
    facts.coalesce(1).write.parquet(f"{scratch_dir}/plain/item_week_facts.parquet")
    facts.write.partitionBy("week_end").parquet(f"{scratch_dir}/weeks/item_week_facts.parquet")
    plain, weeks = (_rows(reports.streaming_weekly_totals(spark, f"{scratch_dir}/{d}")) for d in ("plain", "weeks"))
    assert plain and plain == weeks


def test_row_numbers_hold_without_exchange_reuse(spark):
    rows = spark.range(200_000).select(F.xxhash64("id").alias("key"), F.lit("x").alias("extra"), "id")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        numbered = number_rows(rows, [F.col("key")]).agg(F.min("row_no"), F.max("row_no"), F.count_distinct("row_no")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(numbered) == (1, 200_000, 200_000)


def test_quartiles_hold_without_exchange_reuse(spark):
    rows = spark.range(100_000).select((F.xxhash64("id") % 1_000_003).cast("double").alias("v"), F.lit(None).cast("double").alias("none"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = {r["column"]: r for r in numeric_summary(rows, ["v", "none"]).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    exact = rows.agg(F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))).first()[0]
    assert [found["v"][q] for q in ("q25", "q50", "q75")] == pytest.approx(exact)
    assert found["none"]["count"] == 0 and found["none"]["q50"] is None
    assert {r["column"]: r["count"] for r in approx_numeric_summary(rows, ["v", "none"]).collect()} == {"v": 100_000, "none": 0}


def test_empty_strings_count_in_sketches(spark):
    rows = spark.createDataFrame([("k", ""), ("k", "a"), ("k", "b"), ("k", None)], "g string, v string")
    assert approx_count_distinct(rows, ["g"], "v", "n").first()["n"] == 3


def _landed(spark, body):
    return spark.createDataFrame([("landing/x.csv", body, datetime.datetime(2025, 1, 1))], "path string, body string, modified_at timestamp_ntz")


def test_quotes_and_carriage_returns_inside_fields(spark):
    body = 'product,price,quantity\r\n5" pipe,10,2\r\n\r\na\rb,1,1\r\n"x, ""y""",3,4\n6" pipe,10,2\n1,200,3,4'
    lines = sales_lines(_landed(spark, body)).orderBy("line_no").collect()
    assert [(r.line_no, r["product"], r.price, r.quantity) for r in lines] == [
        (1, '5" pipe', 10, 2), (2, "a\rb", 1, 1), (3, 'x, "y"', 3, 4), (4, '6" pipe', 10, 2),
    ]
    assert csv_records(_landed(spark, "\r\n\n")).count() == 0


def test_extra_fields_make_a_line_invalid_everywhere(spark):
    landed = _landed(spark, "product,price,quantity\na,1,200,3\nb,5,2\n")
    assert [tuple(r) for r in parse_sales_lines(landed).select("line_no", "valid").orderBy("line_no").collect()] == [(1, False), (2, True)]
    assert with_line_revenue(sales_lines(landed)).agg(F.sum("total")).first()[0] == 10


def test_revenue_beyond_64_bits_is_missing(spark):
    landed = _landed(spark, "product,price,quantity\na,9000000000000000000,9\nb,5,2\n")
    assert [r.total for r in with_line_revenue(sales_lines(landed)).orderBy("line_no").collect()] == [None, 10]


def test_cluster_session_needs_a_shared_folder():
    class Context:
        master = "yarn"

        def getCheckpointDir(self):
            return None

    class Conf:
        def get(self, key, default=None):
            return default

    class Session:
        sparkContext, conf = Context(), Conf()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.shared_dir(Session())


def test_category_report_keeps_its_order_in_several_files(spark, data_root, scratch_dir):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sales = [r.dtc_netsales for r in reports.weekly_category_analysis(spark, f"{data_root}/sf0.001", target=scratch_dir).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    present = [s for s in sales if s is not None]
    assert present == sorted(present, reverse=True)
