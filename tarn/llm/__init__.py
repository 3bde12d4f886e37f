"""Operators that prepare a text corpus for training language models.

Nothing else in Tarn imports this package. Its task code is pickled by value, so executors need
the third-party libraries but do not need Tarn installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
