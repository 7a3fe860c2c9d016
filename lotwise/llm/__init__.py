"""Preparation of training text: tokens, languages, duplicates, quality, mixing and sharding."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole; it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
