"""Operators that prepare documents for language-model training.

Every operator takes DataFrames and returns DataFrames; the functions of
``(spark, root)`` in ``jobs`` apply them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with their code, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
