"""Operators that prepare text corpora for language-model training.

Functions that run inside tasks are sent along with them, so executors need Python with
numpy and pandas but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
