"""DataFrame -> DataFrame operators of the order warehouse."""

import sys

from pyspark import cloudpickle

# Functions go to the executors with their code, so only the driver needs this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
