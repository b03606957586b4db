"""Weekly category and item reports over cleaned weekly facts.

Inputs are cleaned fact rows (see ``operators.cleaning``).  A category is
``(dept, class_name, subclass_name)`` compared exactly; rows with a NULL
category key belong to no category but still count in item and week
reports.  NaN measures count as missing; sums skip missing values and are
zero when nothing remains.  Percent changes divide by a signed baseline and
are NULL for a zero or missing baseline.

The latest week ``L`` and prior week ``P`` are resolved once per report
(see ``operators.periods``) and enter the plan as literals, so the fact scan
skips other weeks at the Parquet level; each report is then one scan of the
fact table plus a category-level aggregate, and nothing is joined at row
level.  Every report that uses the weeks accepts ``weeks`` to skip resolving them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.functions.measures import format_whole, nan_to_null, pct_change, sum_or_zero, zero_to_null
from shelfstats.operators.aggregates import category_summary, dealt_by, group_multi_sum, keys_present, sum_when
from shelfstats.operators.ordering import number_rows, top_k, top_k_per_group
from shelfstats.operators.periods import (
    ReportingWeeks,
    latest_period_rows,
    prior_period_rows,
    reporting_weeks,
    week_literal,
)
from shelfstats.schema import (
    CATEGORY,
    DEMAND,
    DEMAND_UNITS,
    DEPT,
    ITEM,
    NET,
    NET_LY,
    SKU,
    WEEK_END,
)

def _by_net() -> list:
    return [F.col("dtc_netsales").desc_nulls_last(), *[F.col(k).asc() for k in CATEGORY]]


def _ordered_by_net(df: DataFrame) -> DataFrame:
    return df.orderBy(*_by_net())


def category_latest_yoy(clean: DataFrame, weeks: ReportingWeeks | None = None) -> DataFrame:
    """Latest-week category totals (demand in currency) with YoY change, highest sales first."""
    summary = category_summary(latest_period_rows(clean, weeks), DEMAND)
    return _ordered_by_net(summary.withColumn("sales_yoy_pct", pct_change("dtc_netsales", "dtc_netsales_ly")))


def category_overall_yoy(clean: DataFrame) -> DataFrame:
    """All-weeks category totals (demand in units) with YoY change, highest sales first."""
    summary = category_summary(clean, DEMAND_UNITS)
    return _ordered_by_net(summary.withColumn("sales_yoy_pct", pct_change("dtc_netsales", "dtc_netsales_ly")))


def category_named_totals(clean: DataFrame) -> DataFrame:
    """All-weeks category totals: net, last-year net, demand units and distinct SKUs."""
    return category_summary(clean, DEMAND_UNITS)


def category_prior_sales(clean: DataFrame, weeks: ReportingWeeks | None = None) -> DataFrame:
    """Category net sales in the prior week present (no rows with a single week)."""
    rows = keys_present(prior_period_rows(clean, weeks), CATEGORY)
    return rows.groupBy(*CATEGORY).agg(sum_or_zero(nan_to_null(NET)).alias("dtc_netsales_pw"))


def attach_prior_sales(latest_summary: DataFrame, prior_sales: DataFrame) -> DataFrame:
    """Left join of prior-week sales onto a latest-week summary by category.

    Both sides are category-level aggregates, so the join is small; AQE
    broadcasts whichever side its runtime size allows.  Categories that sold
    only in the prior week drop out; no prior sales stays NULL, not 0.
    """
    return latest_summary.join(prior_sales, list(CATEGORY), "left")


def latest_with_prior_sales(clean: DataFrame, weeks: ReportingWeeks | None = None) -> DataFrame:
    """Latest-week category summary with prior-week net sales attached by a join."""
    weeks = weeks or reporting_weeks(clean)
    latest = category_summary(latest_period_rows(clean, weeks), DEMAND)
    return attach_prior_sales(latest, category_prior_sales(clean, weeks))


def category_wow(clean: DataFrame, weeks: ReportingWeeks | None = None) -> DataFrame:
    """Latest-week category summary with YoY, prior-week sales and WoW change.

    One scan restricted to weeks ``L`` and ``P`` and one aggregate with
    conditional sums: the same answer as joining the two weekly summaries,
    without a second scan of the fact table.
    """
    weeks = weeks or reporting_weeks(clean)
    latest, prior = week_literal(weeks.latest), week_literal(weeks.prior)
    week = F.col(WEEK_END)
    present = [week_literal(w) for w in (weeks.latest, weeks.prior) if w is not None]
    # An explicit IN on literal weeks reaches the Parquet scan as a pushed filter.
    in_weeks = week.isin(*present) if present else F.lit(False)
    rows = keys_present(clean.where(in_weeks), CATEGORY).select(
        *CATEGORY, SKU, NET, NET_LY, DEMAND,
        F.when(week == latest, F.lit(1)).when(week == prior, F.lit(2)).alias("__period"),
    )
    in_l, in_p = F.col("__period") == 1, F.col("__period") == 2
    summary = rows.groupBy(*CATEGORY).agg(
        F.max(in_l).alias("__has_l"),
        sum_or_zero(F.when(in_l, nan_to_null(NET))).alias("dtc_netsales"),
        sum_or_zero(F.when(in_l, nan_to_null(NET_LY))).alias("dtc_netsales_ly"),
        sum_or_zero(F.when(in_l, nan_to_null(DEMAND))).alias("dtc_demand"),
        F.count_distinct(F.when(in_l, F.col(SKU))).alias("sku_count"),
        F.max(in_p).alias("__has_p"),
        sum_when(in_p, nan_to_null(NET)).alias("__pw"),
    )
    out = summary.where("__has_l").select(
        *CATEGORY,
        "dtc_netsales",
        "dtc_netsales_ly",
        "dtc_demand",
        "sku_count",
        pct_change("dtc_netsales", "dtc_netsales_ly").alias("sales_yoy_pct"),
        F.when(F.col("__has_p"), F.coalesce(F.col("__pw"), F.lit(0.0))).alias("dtc_netsales_pw"),
    )
    return _ordered_by_net(out.withColumn("wow_pct", pct_change("dtc_netsales", "dtc_netsales_pw")))


def category_wow_history(clean: DataFrame) -> DataFrame:
    """For every week present: category net sales with YoY and WoW change.

    Facts are summed once per category and week. A category's previous row gives
    the prior figure if it is of the previous week *present* among all rows. That
    calendar has at most one row per date, so one task may order it and all get it.
    """
    dated = clean.where(F.col(WEEK_END).isNotNull())
    calendar = dated.select(WEEK_END).distinct().withColumn("__prev", F.lag(WEEK_END).over(Window.orderBy(WEEK_END)))
    sums = keys_present(dated, CATEGORY).groupBy(WEEK_END, *CATEGORY).agg(
        sum_or_zero(nan_to_null(NET)).alias("dtc_netsales"),
        sum_or_zero(nan_to_null(NET_LY)).alias("dtc_netsales_ly"),
    )
    before = F.lag(F.struct(F.col(WEEK_END).alias("week"), "dtc_netsales")).over(Window.partitionBy(*CATEGORY).orderBy(WEEK_END))
    rows = sums.withColumn("__before", before).join(F.broadcast(calendar), WEEK_END)
    rows = rows.withColumn("dtc_netsales_pw", F.when(F.col("__before.week") == F.col("__prev"), F.col("__before.dtc_netsales")))
    return rows.select(
        WEEK_END,
        *CATEGORY,
        "dtc_netsales",
        "dtc_netsales_ly",
        pct_change("dtc_netsales", "dtc_netsales_ly").alias("sales_yoy_pct"),
        "dtc_netsales_pw",
        pct_change("dtc_netsales", "dtc_netsales_pw").alias("wow_pct"),
    )


def item_net_sales(rows: DataFrame) -> DataFrame:
    """Net sales per exact ``(sku, item)`` pair; a renamed SKU gives two rows."""
    return group_multi_sum(rows, (SKU, ITEM), {"dtc_netsales": nan_to_null(NET)})


def _by_item_net() -> list:
    return [F.col("dtc_netsales").desc_nulls_last(), F.col(SKU).asc(), F.col(ITEM).asc()]


def top_items(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling items of ``rows`` with rank, ties by sku then item."""
    ranked = top_k(item_net_sales(rows), _by_item_net(), k)
    return ranked.select(F.col("rank").cast("int"), SKU, ITEM, "dtc_netsales")


def top_items_latest(clean: DataFrame, k: int = 10, weeks: ReportingWeeks | None = None) -> DataFrame:
    return top_items(latest_period_rows(clean, weeks), k)


def top_items_overall(clean: DataFrame, k: int = 10) -> DataFrame:
    return top_items(clean, k)


def top_items_by_category_latest(clean: DataFrame, k: int = 10, weeks: ReportingWeeks | None = None) -> DataFrame:
    """Per category, the ``k`` best-selling items of the latest week."""
    rows = keys_present(latest_period_rows(clean, weeks), CATEGORY)
    sums = rows.groupBy(*CATEGORY, SKU, ITEM).agg(sum_or_zero(nan_to_null(NET)).alias("net"))
    order = [F.col("net").desc_nulls_last(), F.col(SKU).asc(), F.col(ITEM).asc()]
    return top_k_per_group(sums, CATEGORY, order, k).select(
        *CATEGORY, F.col("rank").cast("int"), SKU, ITEM, "net"
    )


def latest_category_net(clean: DataFrame, weeks: ReportingWeeks | None = None) -> DataFrame:
    rows = keys_present(latest_period_rows(clean, weeks), CATEGORY)
    return rows.groupBy(*CATEGORY).agg(sum_or_zero(nan_to_null(NET)).alias("dtc_netsales"))


def head_categories(clean: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the latest-week category ranking by net sales."""
    ranked = top_k(latest_category_net(clean), _by_net(), n, rank_col="row_no")
    return ranked.select(*CATEGORY, "dtc_netsales", F.col("row_no").cast("int"))


def formatted_latest_category_net(clean: DataFrame) -> DataFrame:
    """Latest-week category net sales with a display text (whole numbers, commas)."""
    return latest_category_net(clean).withColumn("shown", format_whole("dtc_netsales"))


def dept_net_in_key_order(clean: DataFrame) -> DataFrame:
    """Net sales per department with its place in ascending department order."""
    sums = keys_present(clean, (DEPT,)).groupBy(DEPT).agg(sum_or_zero(nan_to_null(NET)).alias("dtc_netsales"))
    numbered = number_rows(sums, [F.col(DEPT).asc()], name="row_no")
    return numbered.select(F.col("row_no").cast("int"), DEPT, "dtc_netsales")


def dept_latest_yoy(clean: DataFrame, weeks: ReportingWeeks | None = None) -> DataFrame:
    """Latest-week department totals with YoY change and distinct SKUs."""
    rows = keys_present(latest_period_rows(clean, weeks), (DEPT,))
    sums = rows.groupBy(DEPT).agg(
        sum_or_zero(nan_to_null(NET)).alias("dtc_netsales"),
        sum_or_zero(nan_to_null(NET_LY)).alias("dtc_netsales_ly"),
        F.count_distinct(SKU).alias("sku_count"),
    )
    return sums.withColumn("sales_yoy_pct", pct_change("dtc_netsales", "dtc_netsales_ly"))


def weekly_totals(clean: DataFrame) -> DataFrame:
    """Per week: cleaned rows, net and last-year net sales, YoY change."""
    sums = clean.where(F.col(WEEK_END).isNotNull()).groupBy(WEEK_END).agg(
        F.count(F.lit(1)).alias("n_rows"),
        sum_or_zero(nan_to_null(NET)).alias("dtc_netsales"),
        sum_or_zero(nan_to_null(NET_LY)).alias("dtc_netsales_ly"),
    )
    return sums.withColumn("sales_yoy_pct", pct_change("dtc_netsales", "dtc_netsales_ly"))


def sorted_fact_rows(clean: DataFrame) -> DataFrame:
    """Cleaned rows by net sales descending (missing last), numbered 1..n.

    Ties break by sku, item and week ascending (missing last).  Numbering is
    distributed (see ``number_rows``), so no single task sees every row.
    """
    rows = clean.select(SKU, ITEM, WEEK_END, nan_to_null(NET).alias(NET))
    order = [
        F.col(NET).desc_nulls_last(),
        F.col(SKU).asc_nulls_last(),
        F.col(ITEM).asc_nulls_last(),
        F.col(WEEK_END).asc_nulls_last(),
    ]
    return number_rows(rows, order, name="row_no").select("row_no", SKU, ITEM, WEEK_END, NET)


def row_measure_arithmetic(facts: DataFrame) -> DataFrame:
    """Row-level difference, ratio, scaling and demand gap; missing operands give NULL."""
    net, ly, demand = nan_to_null(NET), nan_to_null(NET_LY), nan_to_null(DEMAND)
    return facts.select(
        SKU,
        WEEK_END,
        (net - ly).alias("delta"),
        F.try_divide(net, zero_to_null(NET_LY)).alias("ratio"),
        (net * F.lit(100.0)).alias("net_x100"),
        (demand - net).alias("demand_gap"),
    )


def last_year_without_zeros(facts: DataFrame) -> DataFrame:
    """Last-year net sales with zero (and NaN) replaced by NULL."""
    return facts.select(SKU, WEEK_END, zero_to_null(NET_LY).alias("ly"))


def row_yoy(clean: DataFrame) -> DataFrame:
    """YoY percent change of net sales on every cleaned row."""
    return clean.select(SKU, ITEM, WEEK_END, pct_change(nan_to_null(NET), nan_to_null(NET_LY)).alias("yoy_pct"))


def sku_rename_audit(clean: DataFrame) -> DataFrame:
    """SKUs that appear under two or more item names, with the names and active weeks.

    Rows are first reduced to distinct ``(sku, item)`` pairs by a partial
    aggregate, so a SKU's list holds its distinct names, never its rows.
    """
    pairs = clean.groupBy(SKU, ITEM).agg(F.min(WEEK_END).alias("__first"), F.max(WEEK_END).alias("__last"))
    return (
        pairs.groupBy(SKU)
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.sort_array(F.collect_list(ITEM)).alias("items"),
            F.min("__first").alias("first_week"),
            F.max("__last").alias("last_week"),
        )
        .where(F.col("n_items") >= 2)
    )


def conflicting_restatements(clean: DataFrame) -> DataFrame:
    """Item-weeks reported with two or more different net sales values."""
    net = nan_to_null(NET)
    dated = clean.where(F.col(WEEK_END).isNotNull()).select(SKU, WEEK_END, NET)
    return (
        dealt_by(dated, [SKU, WEEK_END])
        .groupBy(SKU, WEEK_END)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(net).alias("n_values"),
            F.min(net).alias("min_net"),
            F.max(net).alias("max_net"),
        )
        .where(F.col("n_values") >= 2)
    )


def category_weekly_rollup(clean: DataFrame) -> DataFrame:
    """Per week and category: net and last-year net sales, and their year-to-date totals.

    The year is the calendar year of ``week_end``.  Rows are aggregated to
    one per category and week first, so the running-total window sees at
    most 53 rows per category and year however the facts are skewed.
    """
    dated = keys_present(clean.where(F.col(WEEK_END).isNotNull()), CATEGORY)
    sums = dated.groupBy(WEEK_END, *CATEGORY).agg(
        sum_or_zero(nan_to_null(NET)).alias("dtc_netsales"),
        sum_or_zero(nan_to_null(NET_LY)).alias("dtc_netsales_ly"),
    )
    to_date = (
        Window.partitionBy(*CATEGORY, F.year(WEEK_END))
        .orderBy(WEEK_END)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sums.withColumn("ytd_netsales", F.sum("dtc_netsales").over(to_date))
        .withColumn("ytd_netsales_ly", F.sum("dtc_netsales_ly").over(to_date))
        .withColumn("ytd_yoy_pct", pct_change("ytd_netsales", "ytd_netsales_ly"))
        .select(WEEK_END, *CATEGORY, "dtc_netsales", "dtc_netsales_ly", "ytd_netsales", "ytd_netsales_ly", "ytd_yoy_pct")
    )
