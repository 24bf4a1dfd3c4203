"""Operators that prepare a text corpus for training language models.

Functions of this package that run inside Python workers travel to the executors
by value, so a cluster needs no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
