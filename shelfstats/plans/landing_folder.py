"""Load a landing folder into tables, with a ledger of every file.

Sales files, revenue notes and weekly workbooks each go to one table; sales lines that do not parse go
to a quarantine. Every run writes a new folder ``v=...`` below the target, with the ledger last. Readers take the
newest run that has one, so a rerun replaces all tables at once and a failed run is never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstats.schema import WEEKLY_FACTS_SCHEMA
from shelfstats.sources.folders import file_names, folder_files, text_files
from shelfstats.sources.landed import parse_sales_lines, text_lines
from shelfstats.sources.workbooks import decode_workbooks
from shelfstats.storage import latest_version, new_version

#: Kind of a file by the end of its name; all others load nothing.
KINDS = {".csv": "sales", ".txt": "notes", ".xlsx": "workbook"}
_NUMBERS = "price long, quantity long, raw_price string, raw_quantity string"
_SALES = f"path string, line_no long, product string, {_NUMBERS}, field_count_ok boolean, price_ok boolean, quantity_ok boolean, valid boolean"
_NOTES = "path string, line_no long, line string"
_LEDGER = "path string, kind string, n_loaded long, n_invalid long"


def load_landing_folder(spark: SparkSession, folder: str, target: str) -> dict[str, DataFrame]:
    """Load every file below ``folder`` into new tables at ``target`` and return them as ``loaded_tables`` does.

    The ledger holds per file its ``path`` below the folder, ``kind``, ``n_loaded`` rows and ``n_invalid`` sales lines. Files
    are told apart by path alone, so copies count each. Workbooks are decoded where they are read.
    """
    run = new_version(target)
    sales = parse_sales_lines(text_files(spark, folder, "*.csv"))
    sales.write.partitionBy("valid").parquet(f"{run}/sales_lines")
    text_lines(text_files(spark, folder, "*.txt"), "body").write.parquet(f"{run}/note_lines")
    decode_workbooks(folder_files(spark, folder, "*.xlsx"), keep=("path",), spread=False).write.parquet(f"{run}/weekly_facts")

    lines = spark.read.schema("path string, valid boolean").parquet(f"{run}/sales_lines")
    counts = lines.groupBy("path").agg(F.count_if("valid").alias("n_loaded"), F.count_if(~F.col("valid")).alias("n_invalid"))
    for table in ("note_lines", "weekly_facts"):
        rows = spark.read.schema("path string").parquet(f"{run}/{table}")
        counts = counts.union(rows.groupBy("path").agg(F.count("*"), F.lit(0).cast("long")))
    kind = F.lit("other")
    for ending, name in KINDS.items():
        kind = F.when(F.col("path").endswith(ending), name).otherwise(kind)
    ledger = file_names(spark, folder).select("path", kind.alias("kind")).join(counts, "path", "left").na.fill(0)
    ledger.write.parquet(f"{run}/ledger")
    return loaded_tables(spark, target)


def loaded_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Tables of the newest complete run at ``target``, by name.

    ``sales_lines``, ``note_lines`` and ``weekly_facts`` hold what was loaded, each row with its file's path;
    ``quarantine`` holds invalid sales lines as they were written, with path and line number; ``ledger`` lists the files.
    """
    run = latest_version(spark, target, "ledger/_SUCCESS")
    if run is None:
        raise FileNotFoundError(f"No complete load at {target}")
    lines = spark.read.schema(_SALES).parquet(f"{run}/sales_lines")
    return {
        "sales_lines": lines.where("valid").select("path", "line_no", "product", "price", "quantity"),
        "quarantine": lines.where("not valid").select("path", "line_no", "product", "raw_price", "raw_quantity", "field_count_ok"),
        "note_lines": spark.read.schema(_NOTES).parquet(f"{run}/note_lines"),
        "weekly_facts": spark.read.schema(T.StructType([*WEEKLY_FACTS_SCHEMA, T.StructField("path", T.StringType())])).parquet(f"{run}/weekly_facts"),
        "ledger": spark.read.schema(_LEDGER).parquet(f"{run}/ledger"),
    }
