"""Rating statistics, charts and recommendations on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so the few NumPy functions that run on executors are serialised with their tasks,
# and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
