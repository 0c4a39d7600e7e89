"""Enrich weather readings with hotel data by geohash and analyse the results with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few functions that run on Python workers are serialized with the
# task, and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
