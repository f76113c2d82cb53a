"""Skyledger: a weather lakehouse on PySpark.

Weather API responses flow through landing, raw, trusted and refined layers. Reports, quality
checks, spatial analyses, forecast verification, models and streaming tables build on those layers.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python functions that run inside tasks by value, so this package does not need to
# be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
