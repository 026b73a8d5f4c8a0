"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors need only NumPy and Arrow, not the library itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
