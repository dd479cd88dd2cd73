"""Operators that prepare text corpora for training language models.

No other part of the library imports this subpackage. Operators expect DataFrames with the column
names in `tables.SCHEMAS`. Operators that add columns preserve all input columns, except that an
output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
