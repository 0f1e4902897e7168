"""Consolidate, crawl, score and explore a roster of professors with PySpark."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few helpers used inside tasks are serialized with them, and executors
# do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
