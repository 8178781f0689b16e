"""Operators that turn a crawl into training data: filter, deduplicate, score, tokenize and pack.

Each module contains one operator or one of its building blocks, and ``jobs`` runs the operators on
a directory of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
