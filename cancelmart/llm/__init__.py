"""Operators that prepare a text corpus for language model training. See this package's README.md.

They take DataFrames with the columns `doc_id` and `text`. Unless documented otherwise, an operator
returns one row per input row, including duplicates and null ids, passes other columns through, and
overwrites input columns that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
