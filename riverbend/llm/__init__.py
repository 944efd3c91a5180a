"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames, with its own general interface, and the job
``(spark, tables_dir) -> DataFrame`` that applies it to a whole table. Python code that runs
inside tasks is shipped by value, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
