"""Preparing text and vector collections for model training.

Each module holds one operator as plain functions over DataFrames; the
``queries`` module applies them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python tasks travel with the job, so executors need
# pyspark, numpy and pyarrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
