"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames and the names of its input columns. Output columns overwrite existing
columns of the same name, and all other columns are left unchanged. ``queries`` applies the operators
to a directory of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
