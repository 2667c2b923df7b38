"""Feature, training, scoring and monitoring jobs on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value, so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
