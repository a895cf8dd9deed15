"""Operators that turn a text corpus into training data for language models.

Spark partitions and shuffles the work, and tasks use numpy on Arrow batches. Nothing else in the
library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
