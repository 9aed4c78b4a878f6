"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. Its task code is pickled by value, so executors
need NumPy, PyArrow and ``tokenizers`` installed, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
