"""Social-listening analytics on Spark: from raw posts to features, trends and reports."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its helpers are serialized with each task. Executors then
# need only the package's dependencies, not an installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
