"""Operators that prepare text corpora for training language models.

Each module holds one operator and the job that applies it to a folder of
tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Ship this package's code inside its Python functions, so executors need no install of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
