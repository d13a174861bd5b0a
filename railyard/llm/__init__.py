"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface: it takes DataFrames
and column names and returns DataFrames.  ``jobs`` applies the operators to a
folder of corpus tables.  Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so the executors' Python
# needs the libraries they use but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
