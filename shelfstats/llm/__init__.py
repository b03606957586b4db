"""Preparing large text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames. Nothing
else in the library imports this subpackage. Its functions travel to the
executors with the tasks that call them, so executors need no copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
