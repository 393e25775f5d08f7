"""Operators that prepare a text corpus for training language models.

Operators take DataFrames with `doc_id` and `text` columns. The `jobs` module runs them on the tables in a directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
