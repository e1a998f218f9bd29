"""Preparation of text corpora for language-model training.

Each module holds one operator on Spark DataFrames. Executors receive the
package's functions by value and need no copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
