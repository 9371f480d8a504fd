"""Skyledger: load, validate and analyse daily weather station data on Spark."""

import sys

from pyspark import cloudpickle

from skyledger.session import build_session

__all__ = ["build_session"]
__version__ = "0.1.0"

# Pickle the few Python functions that run inside tasks by value, so this package does not need to
# be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
