"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Its executor-side code is pickled by value with each job, so
executors need numpy, PyArrow and tokenizers, but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
