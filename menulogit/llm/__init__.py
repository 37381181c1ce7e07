"""Operators that prepare text for training language models."""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks are sent whole, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
