"""Record store access from within Spark tasks.

This is the only part of the sync that runs Python on the executors. It is pickled by value with
each task, so the package does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
