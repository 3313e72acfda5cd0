"""Operators that prepare text corpora for language model training.

Unless documented otherwise, an operator takes rows with `doc_id` and `text` columns, treats null
text as an empty string, preserves duplicate rows and other columns, and overwrites any column with
the same name as one of its outputs. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
