"""Tallyloom: cleaning, statistics, forecasting, text mining and modelling jobs for Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
