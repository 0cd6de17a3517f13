"""Text preparation for language model training: archives, extraction, filters, mixing and packing.

The operators take and return DataFrames; ``queries`` applies each to a folder of tables. Their
Python code is pickled by value with each task, so executors do not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
