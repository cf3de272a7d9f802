"""Wildfire-risk analytics on Spark: estimate fire probabilities from weather and fire records."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its numpy helpers are serialised with the tasks that use them.
# Executors then need numpy, pandas and pyarrow, but not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
