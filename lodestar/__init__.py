"""lodestar: analytics jobs written as Spark DataFrame, SQL, MLlib and Structured Streaming plans.

Functions shipped to Python workers (``mapInPandas``, ``applyInPandas``)
are pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Bumped whenever stored outputs or stream checkpoints change layout.
STORAGE_LAYOUT = 1

cloudpickle.register_pickle_by_value(sys.modules[__name__])
