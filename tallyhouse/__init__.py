"""Workforce reports, model evaluation, share-ledger analytics and corpus preparation on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# The few functions that run in Python workers are pickled by value, so executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
