"""Inventory, purchasing and delivery analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

from stockledger.period import DEFAULT_PERIOD, Period

# Pickle the few NumPy kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["DEFAULT_PERIOD", "Period"]
