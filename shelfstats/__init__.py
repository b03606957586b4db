"""shelfstats: retail sales analytics as composable Spark DataFrame jobs.

The library turns raw retail extracts (weekly item facts, landed store CSV
files, weekly xlsx workbooks and product-to-sales snapshots) into reports:
category year-over-year and week-over-week change, top items, revenue per
product, seller tiers and data-quality checks.

Every operator is a plain function from DataFrame (or Column) to DataFrame
(or Column), so it composes with ``DataFrame.transform`` and leaves planning
to Catalyst.  Nothing collects rows to the driver.
"""

__version__ = "0.1.0"
