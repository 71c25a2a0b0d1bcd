"""Operators that prepare text corpora for training language models.

Each module holds one operator (or one helper several operators share);
``fareline.llm.queries`` applies every operator to the tables of a folder.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions travel to the executors whole, so the package need not be installed there.
register_pickle_by_value(sys.modules[__name__])
