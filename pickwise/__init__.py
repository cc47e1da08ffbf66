"""Match analytics and champion recommendations for a whole player base, on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
