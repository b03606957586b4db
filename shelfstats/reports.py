"""Report jobs: each reads the tables under ``base_dir`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Each takes a
``SparkSession`` and the folder holding the Parquet tables
(``item_week_facts``, ``landed_files``, ``workbook_files``,
``sales_snapshots``) and returns a lazy DataFrame, except jobs whose purpose
is to write tables: those write to the folder ``target``, or else under the session's
shared checkpoint folder, and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstats.operators import aggregates as agg
from shelfstats.operators import cleaning, ordering, periods, profiling
from shelfstats.plans import channels, demand, exports, families, forecast, history, items, quality, sales, snapshots, weekly
from shelfstats.plans import workbook_jobs
from shelfstats.schema import CATEGORY, NUMERIC_MEASURES, SKU, WEEK_END, WEEK_START
from shelfstats.sources import landed as landed_src
from shelfstats.sources import tables
from shelfstats.sources.sinks import (
    read_csv,
    read_parquet,
    read_text_lines,
    write_csv,
    write_parquet,
    write_text_lines,
)
from shelfstats.sources.workbooks import decode_workbooks, latest_versions
from shelfstats.storage import is_folder, job_dir, source_run
from shelfstats.streaming import landed_stream, weekly_stream

# Weekly facts -----------------------------------------------------------------


def _job_target(spark: SparkSession, job: str, base_dir: str, target: str | None) -> str:
    """Folder that a job resumes from or replaces: ``target``, or one of its own per tables folder."""
    return target.rstrip("/") if target else job_dir(spark, job, source_run(base_dir))


def _stream_source(spark: SparkSession, base_dir: str, table: str) -> tuple[str, str | None]:
    """Folder and file filter that stream a table, be it a folder of part files or a single file."""
    path = f"{base_dir.rstrip('/')}/{table}.parquet"
    return (path, None) if is_folder(spark, path) else (base_dir, f"{table}.parquet")


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_weekly_facts(tables.weekly_facts(spark, base_dir))


def clean_weekly_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows with department, SKU and item; ``metrics`` dropped."""
    return _clean(spark, base_dir)


def drop_missing_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw fact rows that name their department, SKU and item; all columns kept."""
    return cleaning.drop_missing_keys(tables.weekly_facts(spark, base_dir))


def drop_optional_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw fact rows without the ``metrics`` column (dropped only if present)."""
    return cleaning.drop_optional_columns(tables.weekly_facts(spark, base_dir))


def select_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Week start and week end of every raw fact row."""
    return cleaning.select_columns(tables.weekly_facts(spark, base_dir), (WEEK_START, WEEK_END))


MEASURE_NAMES = {
    "dtc_netsales": "net_sales",
    "dtc_netsales_ly": "net_sales_ly",
    "dtc_gross_demand": "gross_demand",
    "dtc_gross_demand_units": "gross_demand_units",
    "Total": "revenue",
}


def rename_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures renamed to plain names; mapped names that are absent are ignored."""
    return cleaning.rename_columns(tables.weekly_facts(spark, base_dir), MEASURE_NAMES)


def latest_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: the latest week present among cleaned rows."""
    return periods.latest_period(_clean(spark, base_dir))


def prior_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: the previous week present before the latest week."""
    return periods.prior_period(_clean(spark, base_dir))


def latest_period_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned rows of the latest week."""
    return periods.latest_period_rows(_clean(spark, base_dir))


def rows_before_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned rows of every week before the latest week."""
    return periods.rows_before_period(_clean(spark, base_dir))


def prior_period_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned rows of the previous week present before the latest week."""
    return periods.prior_period_rows(_clean(spark, base_dir))


def distinct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (week_start, week_end) pairs of the latest week's rows."""
    return agg.distinct_rows(periods.latest_period_rows(_clean(spark, base_dir)), (WEEK_START, WEEK_END))


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: number of cleaned rows and of their columns."""
    return profiling.table_shape(_clean(spark, base_dir))


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw column: position, name, type and count of present values."""
    return profiling.column_profile(tables.weekly_facts(spark, base_dir))


def numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per numeric measure: count, mean, standard deviation, min, exact quartiles and max."""
    return profiling.numeric_summary(tables.weekly_facts(spark, base_dir), NUMERIC_MEASURES)


def approx_numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per numeric measure: count, min, approximate quartiles and max, for very large tables."""
    return profiling.approx_numeric_summary(tables.weekly_facts(spark, base_dir), NUMERIC_MEASURES)


def group_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales per exact (sku, item) over all weeks."""
    return weekly.item_net_sales(_clean(spark, base_dir))


def group_named_agg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category over all weeks: net, last-year net, demand units and distinct SKUs."""
    return weekly.category_named_totals(_clean(spark, base_dir))


def group_count_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: exact number of distinct SKUs."""
    return agg.group_count_distinct(_clean(spark, base_dir), CATEGORY, SKU, "sku_count")


def approx_sku_count_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: estimated number of distinct SKUs from a mergeable sketch."""
    return agg.approx_count_distinct(_clean(spark, base_dir), CATEGORY, SKU, "sku_count_est")


def sort_desc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned rows numbered by net sales descending, missing last."""
    return weekly.sorted_fact_rows(_clean(spark, base_dir))


def category_latest_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest-week category totals with year-over-year change, highest sales first."""
    return weekly.category_latest_yoy(_clean(spark, base_dir))


def category_overall_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-weeks category totals (demand in units) with year-over-year change."""
    return weekly.category_overall_yoy(_clean(spark, base_dir))


def category_prior_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category net sales in the previous week present."""
    return weekly.category_prior_sales(_clean(spark, base_dir))


def left_join_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest-week category summary with prior-week net sales attached by a join."""
    return weekly.latest_with_prior_sales(_clean(spark, base_dir))


def category_wow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest-week category summary with year-over-year and week-over-week change."""
    return weekly.category_wow(_clean(spark, base_dir))


def category_wow_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every week: category net sales with year-over-year and week-over-week change."""
    return weekly.category_wow_history(_clean(spark, base_dir))


def category_weekly_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category sales per week with calendar year-to-date totals."""
    return weekly.category_weekly_rollup(_clean(spark, base_dir))


def top_items_latest(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-selling items of the latest week."""
    return weekly.top_items_latest(_clean(spark, base_dir), k)


def top_items_overall(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-selling items over all weeks."""
    return weekly.top_items_overall(_clean(spark, base_dir), k)


def top_items_by_category_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category, the ten best-selling items of the latest week."""
    return weekly.top_items_by_category_latest(_clean(spark, base_dir))


def head_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five categories of the latest-week ranking by net sales."""
    return weekly.head_categories(_clean(spark, base_dir), 5)


def sort_by_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales per department, numbered in ascending department order."""
    return weekly.dept_net_in_key_order(_clean(spark, base_dir))


def format_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest-week category net sales with whole-number display text."""
    return weekly.formatted_latest_category_net(_clean(spark, base_dir))


def column_arithmetic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-level difference, ratio, scaling and demand gap of the measures."""
    return weekly.row_measure_arithmetic(tables.weekly_facts(spark, base_dir))


def zero_to_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last-year net sales with zero and NaN replaced by NULL."""
    return weekly.last_year_without_zeros(tables.weekly_facts(spark, base_dir))


def pct_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-over-year percent change of net sales on every cleaned row."""
    return weekly.row_yoy(_clean(spark, base_dir))


def weekly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per week: cleaned rows, net and last-year net sales, year-over-year change."""
    return weekly.weekly_totals(_clean(spark, base_dir))


def dept_latest_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest-week department totals with year-over-year change."""
    return weekly.dept_latest_yoy(_clean(spark, base_dir))


def sku_rename_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """SKUs sold under two or more item names, with the names and active weeks."""
    return weekly.sku_rename_audit(_clean(spark, base_dir))


def conflicting_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item-weeks reported with two or more different net sales values."""
    return weekly.conflicting_restatements(_clean(spark, base_dir))


# Landed sales files -------------------------------------------------------------


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return landed_src.sales_lines(tables.landed_files(spark, base_dir))


def csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid sales lines of every landed CSV file, typed."""
    return _lines(spark, base_dir)


def csv_scan_named(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data records of every landed CSV file as text, product and price by header name."""
    return landed_src.named_records(tables.landed_files(spark, base_dir))


def csv_scan_positional(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of every landed CSV file, header included, as text by position."""
    return landed_src.positional_records(tables.landed_files(spark, base_dir))


def line_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid sales lines with price times quantity."""
    return landed_src.with_line_revenue(_lines(spark, base_dir))


def global_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: total revenue over all valid sales lines."""
    return sales.total_revenue(_lines(spark, base_dir))


def group_multi_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: summed line revenue and quantity."""
    return sales.product_revenue_and_units(_lines(spark, base_dir))


def revenue_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per product in ascending product order."""
    return sales.revenue_by_product(_lines(spark, base_dir))


def top_k(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the greatest revenue."""
    return sales.top_products(_lines(spark, base_dir), k)


def revenue_class_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's revenue classed High, Medium or Low."""
    return sales.revenue_classes(_lines(spark, base_dir))


def store_revenue_by_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, valid lines and files per store and landing week, from landed sales files."""
    parsed = landed_src.parse_sales_lines(tables.landed_files(spark, base_dir), keep=("modified_at",))
    return sales.store_revenue_by_week(parsed.where("valid"))


def landed_duplicate_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed files whose body repeats a file that landed earlier (re-uploads)."""
    return sales.duplicate_files(tables.landed_files(spark, base_dir))


def text_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed note file whole, one row per file."""
    return landed_src.whole_text(tables.landed_files(spark, base_dir))


def item_abc_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every SKU's rank by net sales and its class A, B or C, to tell which stock deserves attention."""
    return items.abc_classes(_clean(spark, base_dir))


def sku_sales_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weeks in which an SKU is missing between weeks that hold it: suspected stock-outs."""
    return items.sales_gaps(_clean(spark, base_dir))


def item_movers(
    spark: SparkSession,
    base_dir: str,
    now: items.Weeks = (dt.date(2025, 11, 29), dt.date(2025, 12, 27)),
    before: items.Weeks = (dt.date(2025, 10, 25), dt.date(2025, 11, 22)),
    k: int = 10,
) -> DataFrame:
    """The items whose net sales rose and fell most from one reporting period to another."""
    return items.movers(_clean(spark, base_dir), now, before, k)


def category_sales_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category's net sales forecast for the next eight weeks, and for the last eight beside what was sold."""
    return forecast.category_sales_forecast(_clean(spark, base_dir))


def product_sales_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store revenue and online net sales per product, whatever the case and edge spaces of its name."""
    return channels.product_sales_by_channel(_lines(spark, base_dir), _clean(spark, base_dir))


def workbook_vs_extract_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales per week and category in the delivered workbooks beside the extract's, to find restated weeks."""
    delivered = decode_workbooks(latest_versions(tables.read_table(spark, base_dir, "extract_workbooks")), keep=("path",))
    return channels.restated_weeks(cleaning.clean_weekly_facts(delivered), _clean(spark, base_dir))


def item_reorder_points(spark: SparkSession, base_dir: str, history: int = 26, lead_weeks: float = 4, safety: float = 1.65) -> DataFrame:
    """Stock level at which each item should be reordered, from the mean and the swings of its recent weekly demand."""
    return demand.reorder_points(_clean(spark, base_dir), history, lead_weeks, safety)


def category_demand_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category's change in demand against the year before by new items, dropped items, units and price."""
    return demand.demand_bridge(_clean(spark, base_dir))


def launch_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How new items sell week by week after their launch, per quarter of launch."""
    return demand.launch_cohorts(_clean(spark, base_dir))


def item_families(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every SKU's product, recognised through changes of SKU and of name, with the product's net sales."""
    return families.item_families(_clean(spark, base_dir))


def implausible_sales_lines(spark: SparkSession, base_dir: str, factor: float = 10) -> DataFrame:
    """Sales lines whose price or quantity is far above the product's usual one: likely typing errors."""
    return sales.implausible_lines(_lines(spark, base_dir), factor)


def reported_sales_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every net sales figure that workbooks reported for an item's week, with the time it was in force."""
    files = tables.read_table(spark, base_dir, "extract_workbooks")
    return history.reported_history(files, decode_workbooks(files))


def weekly_report_export(
    spark: SparkSession,
    base_dir: str,
    first: dt.date = dt.date(2025, 10, 4),
    last: dt.date = dt.date(2025, 12, 27),
    k: int = 10,
    target: str | None = None,
) -> DataFrame:
    """Write the category and top-item reports of the chosen weeks as CSV; returns a list of what was written."""
    return exports.export_weekly_reports(_clean(spark, base_dir), first, last, target or job_dir(spark, "weekly_report_export"), k)


# Snapshots ------------------------------------------------------------------------


def mapping_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per product entry of every snapshot, with its position."""
    return snapshots.snapshot_entries(tables.sales_snapshots(spark, base_dir))


def seller_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seller tier of every product entry of every snapshot."""
    return snapshots.seller_tiers(tables.sales_snapshots(spark, base_dir))


def sales_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per snapshot: total and average units sold."""
    return snapshots.snapshot_totals(tables.sales_snapshots(spark, base_dir))


def global_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: total and average units over all snapshot entries."""
    return snapshots.overall_totals(tables.sales_snapshots(spark, base_dir))


def threshold_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every snapshot entry labelled by each threshold rule set."""
    return snapshots.threshold_labels(tables.sales_snapshots(spark, base_dir))


def label_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display text "Product: tier" for every snapshot entry."""
    return snapshots.tier_labels(tables.sales_snapshots(spark, base_dir))


def store_tier_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per store and seller tier: number of entries and units sold."""
    return snapshots.store_tier_counts(tables.sales_snapshots(spark, base_dir))


def seller_tier_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every move of a product to another seller tier, from one snapshot of a store to the next that holds it."""
    return snapshots.tier_changes(tables.sales_snapshots(spark, base_dir))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-quality counts of the raw weekly facts (not stored)."""
    return quality.quality_counts(tables.weekly_facts(spark, base_dir))



# Jobs that write tables -------------------------------------------------------------


def text_sink(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write every non-null item name as a text line, then read the folder back."""
    out = target or job_dir(spark, "text_sink")
    items = tables.weekly_facts(spark, base_dir).where(F.col("item").isNotNull()).select(F.col("item").alias("value"))
    write_text_lines(items, "value", out)
    return read_text_lines(spark, out)


def revenue_notes_copy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split note files into lines and write them out as newline-terminated text."""
    lines = landed_src.text_lines(landed_src.whole_text(tables.landed_files(spark, base_dir)))
    write_text_lines(lines.orderBy("path", "line_no"), "line", job_dir(spark, "revenue_notes_copy"))
    return lines


def sales_file_totals(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Revenue per product in key order; the grand total is written beside it.

    Files are parsed once: revenue per product, with lines that name no
    product kept as one NULL group, is landed first, and both the grand total
    and the per-product table are derived from that small table.
    """
    out = target or job_dir(spark, "sales_file_totals")
    write_parquet(sales.revenue_per_product_and_unnamed(_lines(spark, base_dir)), f"{out}/per_product")
    per_product = read_parquet(spark, f"{out}/per_product")
    write_parquet(sales.grand_total(per_product), f"{out}/grand_total")
    write_parquet(per_product.where(F.col("product").isNotNull()).orderBy("product"), f"{out}/by_product")
    return read_parquet(spark, f"{out}/by_product").orderBy("product")


def sales_csv_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every failing field of every invalid sales line, written to a quarantine table."""
    out = job_dir(spark, "sales_csv_validation")
    parsed = landed_src.parse_sales_lines(tables.landed_files(spark, base_dir))
    write_parquet(landed_src.rejected_fields(parsed), f"{out}/quarantine")
    return read_parquet(spark, f"{out}/quarantine")


def weekly_facts_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts of the raw facts, stored together with the cleaned table."""
    out = job_dir(spark, "weekly_facts_quality")
    raw = tables.weekly_facts(spark, base_dir)
    write_parquet(cleaning.clean_weekly_facts(raw), f"{out}/clean")
    write_parquet(quality.quality_counts(raw), f"{out}/quality")
    return read_parquet(spark, f"{out}/quality")


def seller_tier_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seller tier of every snapshot entry, with per-snapshot totals written beside it."""
    out = job_dir(spark, "seller_tier_run")
    snaps = tables.sales_snapshots(spark, base_dir)
    write_parquet(snapshots.seller_tiers(snaps), f"{out}/tiers")
    write_parquet(snapshots.snapshot_totals(snaps), f"{out}/totals")
    return read_parquet(spark, f"{out}/tiers")


def excel_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-sheet rows of every delivered workbook version, with path and modified_at."""
    return decode_workbooks(tables.workbook_files(spark, base_dir))


def workbook_landing_to_parquet(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Land the current version of every workbook as Parquet partitioned by week."""
    out = _job_target(spark, "workbook_facts_by_week", base_dir, target)
    workbook_jobs.land_workbook_facts(tables.workbook_files(spark, base_dir), out)
    return workbook_jobs.read_landed_workbook_facts(spark, out)


def workbook_facts_upsert(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Apply every workbook delivery to a fact store; return the current rows."""
    store = _job_target(spark, "workbook_fact_store", base_dir, target)
    workbook_jobs.apply_workbook_deliveries(spark, tables.workbook_files(spark, base_dir), store)
    return workbook_jobs.current_workbook_facts(spark, store)


def weekly_category_analysis(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Weekly category reports from the current workbooks; returns the WoW report."""
    files = tables.workbook_files(spark, base_dir)
    return workbook_jobs.weekly_category_analysis(spark, files, _job_target(spark, "weekly_category_analysis", base_dir, target))


def streaming_weekly_totals(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Per-week totals kept by a stream over the fact table; the current totals."""
    state = _job_target(spark, "streaming_weekly_totals", base_dir, target)
    source, files = _stream_source(spark, base_dir, "item_week_facts")
    weekly_stream.run_weekly_totals(spark, source, state, files)
    return weekly_stream.current_weekly_totals(spark, state)


def streaming_category_totals(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """All-weeks category totals kept by a stream over the fact table."""
    state = _job_target(spark, "streaming_category_totals", base_dir, target)
    source, files = _stream_source(spark, base_dir, "item_week_facts")
    weekly_stream.run_category_totals(spark, source, state, files)
    return weekly_stream.current_category_totals(spark, state)


def landed_sales_incremental_ingest(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Stream the landing table into a sales-line table (and a quarantine table)."""
    out = _job_target(spark, "landed_sales_ingest", base_dir, target)
    source, files = _stream_source(spark, base_dir, "landed_files")
    landed_stream.run_landed_ingest(spark, source, out, files)
    return landed_stream.ingested_lines(spark, out)


def csv_sink(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write valid sales lines with revenue as CSV and read the folder back, typed."""
    lines = landed_src.with_line_revenue(_lines(spark, base_dir))
    out = target or job_dir(spark, "csv_sink")
    write_csv(lines, out)
    return read_csv(spark, out, lines.schema)


def product_sales_summary(spark: SparkSession, base_dir: str, single_file: bool = False, target: str | None = None) -> DataFrame:
    """Revenue and units sold per product, highest revenue first, exported as CSV.

    The summary is written as CSV part files with a header, or on request as a
    single file by a single task, and returned as read back from there. Files
    are read in any order, so the rows are sorted again.
    """
    summary = sales.product_sales_summary(_lines(spark, base_dir))
    out = target or job_dir(spark, "product_sales_summary")
    write_csv(summary, out, single_file=single_file)
    return ordering.sort_desc(read_csv(spark, out, summary.schema), "Revenue", ["product"])
