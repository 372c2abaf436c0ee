"""Operators that turn a text corpus into training data for language models.

Nothing else in claimlake imports this package. Its task code is pickled by value with each job,
so the executors need NumPy, PyArrow, xxhash and tokenizers, but not claimlake itself.

Operators that add columns overwrite input columns with the same name and preserve all other
input columns.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
