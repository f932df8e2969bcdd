"""Text preprocessing for language model training: filtering, deduplication, mixing and packing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value with task closures so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
