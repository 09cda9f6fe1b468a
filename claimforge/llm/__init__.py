"""Operators that prepare text corpora for training language models.

Functions that run inside Python workers are sent by value, so the package
need not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
