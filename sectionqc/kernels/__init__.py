"""NumPy kernels that Spark tasks apply to one bounded block, page or batch at a time."""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
