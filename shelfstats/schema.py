"""Column names of the tables the library reads, and the workbook labels.

The weekly fact extract arrives with human labels (``DTC Netsales $s``);
tables carry lower-case snake names.  ``SOURCE_LABELS`` maps one to the
other; it is the header vocabulary of the weekly workbooks.
"""

from pyspark.sql import types as T

DEPT = "dept"
CLASS = "class_name"
SUBCLASS = "subclass_name"
SKU = "sku"
ITEM = "item"
WEEK_START = "week_start"
WEEK_END = "week_end"
NET = "dtc_netsales"
NET_LY = "dtc_netsales_ly"
DEMAND = "dtc_gross_demand"
DEMAND_UNITS = "dtc_gross_demand_units"
METRICS = "metrics"

CATEGORY = (DEPT, CLASS, SUBCLASS)
KEY_COLUMNS = (DEPT, SKU, ITEM)
FLOAT_MEASURES = (NET, NET_LY, DEMAND)
NUMERIC_MEASURES = (NET, NET_LY, DEMAND, DEMAND_UNITS)

# Workbook header label -> table column name (the weekly extract's own labels).
SOURCE_LABELS = {
    "Dept": DEPT,
    "Class": CLASS,
    "Subclass": SUBCLASS,
    "SKU": SKU,
    "Item": ITEM,
    "Week Start": WEEK_START,
    "Week End": WEEK_END,
    "DTC Netsales $s": NET,
    "DTC Netsales $s LY": NET_LY,
    "DTC Gross Demand $s": DEMAND,
    "DTC Gross Demand Us": DEMAND_UNITS,
    "Metrics": METRICS,
}

WEEKLY_FACTS_SCHEMA = T.StructType(
    [
        T.StructField(DEPT, T.StringType()),
        T.StructField(CLASS, T.StringType()),
        T.StructField(SUBCLASS, T.StringType()),
        T.StructField(SKU, T.StringType()),
        T.StructField(ITEM, T.StringType()),
        T.StructField(WEEK_START, T.DateType()),
        T.StructField(WEEK_END, T.DateType()),
        T.StructField(NET, T.DoubleType()),
        T.StructField(NET_LY, T.DoubleType()),
        T.StructField(DEMAND, T.DoubleType()),
        T.StructField(DEMAND_UNITS, T.LongType()),
        T.StructField(METRICS, T.StringType()),
    ]
)
