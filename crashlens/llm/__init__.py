"""Operators that turn crawled pages and documents into language-model training data."""

import sys

from pyspark import cloudpickle

# Functions of this package travel inside the tasks that call them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
