"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Its functions are pickled by value with each task, so the
executors need NumPy, PyArrow, zstandard and tiktoken, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
