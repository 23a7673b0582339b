"""Pointer-trajectory analytics on Apache Spark: statistics, heatmaps, gestures and archiving."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the NumPy helpers are serialised with the tasks that use them and the
# package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
