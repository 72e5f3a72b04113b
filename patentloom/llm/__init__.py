"""Prepare text corpora for language model training: filtering, deduplication, mixing and counting.

The operators take and return DataFrames; ``jobs`` applies them to the tables in a data directory. Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
