"""Model training, scoring and evaluation as Spark jobs."""

import sys

from pyspark import cloudpickle

# Functions of this package run inside Python workers (pandas UDFs,
# mapInPandas, applyInPandas); ship them by value so workers need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules["ridecast"])
