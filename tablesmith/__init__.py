"""tablesmith: tabular preparation, modelling, clustering and route analytics on Spark.

Functions shipped to Python workers (Arrow batch operators) are pickled by value, so executors
need only PySpark, NumPy and pandas installed, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
