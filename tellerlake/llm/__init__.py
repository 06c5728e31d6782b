"""Prepare text corpora for language model training.

Each module implements one DataFrame operator, and `jobs` applies them to a data directory. Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
