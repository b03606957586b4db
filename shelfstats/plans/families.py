"""Products recognised through changes of their SKU and of their name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.functions.measures import nan_to_null, sum_or_zero
from shelfstats.operators.aggregates import keys_present
from shelfstats.operators.links import linked_members
from shelfstats.schema import CATEGORY, ITEM, NET, SKU


def item_families(clean: DataFrame) -> DataFrame:
    """Every SKU with its product: the least SKU that shares an item name within a category with it, directly or over others.

    ``n_skus`` and ``product_netsales`` cover the whole product. Only distinct names, not fact rows, are searched for links.
    """
    skus = clean.groupBy(SKU).agg(sum_or_zero(nan_to_null(NET)).alias("net"))
    names = keys_present(clean, CATEGORY).select(SKU, F.struct(*CATEGORY, ITEM).alias("name")).distinct()
    products = skus.join(linked_members(names, SKU, "name"), SKU, "left")
    products = products.select(SKU, "net", F.coalesce("root", SKU).alias("product_id"))
    totals = products.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_skus"), (F.round(F.sum("net"), 3) + F.lit(0.0)).alias("product_netsales")
    )
    return products.join(totals, "product_id").select(SKU, "product_id", "n_skus", "product_netsales")
