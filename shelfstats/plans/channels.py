"""Comparing two sources of the same sales: stores with the online shop, delivered workbooks with the extract.

Each side is summed per key first and the two small results meet in a full outer join, so that a key
which only one side has stays apart from one whose sales are zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstats.functions.measures import nan_to_null, sum_or_zero
from shelfstats.operators.aggregates import keys_present
from shelfstats.schema import CATEGORY, ITEM, NET, WEEK_END


def product_key(name: str | Column) -> Column:
    """A product name without spaces, tabs and line breaks at its ends, in lower case. Accents and inner spaces stay."""
    return F.lower(F.regexp_replace(name, r"\A[ \t\r\n]+|[ \t\r\n]+\z", ""))


def product_sales_by_channel(lines: DataFrame, clean: DataFrame) -> DataFrame:
    """Store revenue of valid sales ``lines`` and net sales of ``clean`` facts per product, matched by ``product_key``."""
    stores = lines.where(F.col("product").isNotNull()).groupBy(product_key("product").alias("product"))
    stores = stores.agg(sum_or_zero(F.try_multiply("price", "quantity"), 0).cast("long").alias("store_revenue"))
    online = clean.groupBy(product_key(ITEM).alias("product")).agg(sum_or_zero(nan_to_null(NET)).alias(NET))
    total = F.coalesce(F.col("store_revenue").cast("double"), F.lit(0.0)) + F.coalesce(F.col(NET), F.lit(0.0))
    return stores.join(online, "product", "full").select("product", "store_revenue", NET, total.alias("total_sales"))


def restated_weeks(workbooks: DataFrame, extract: DataFrame) -> DataFrame:
    """Net sales per week and category in clean ``workbooks`` rows and in clean ``extract`` rows, and whether they differ."""
    keys = [WEEK_END, *CATEGORY]

    def sums(rows: DataFrame, name: str) -> DataFrame:
        return keys_present(rows, keys).groupBy(*keys).agg(sum_or_zero(nan_to_null(NET)).alias(name))

    both = sums(workbooks, "workbook_netsales").join(sums(extract, "extract_netsales"), keys, "full")
    difference = F.round(F.col("workbook_netsales") - F.col("extract_netsales"), 3)
    return both.select(*keys, "workbook_netsales", "extract_netsales", difference.alias("difference"), (difference != 0).alias("restated"))
