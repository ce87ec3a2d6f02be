"""Preparing text collections for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies them to a
folder of tables. Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Python code of these modules travels with the tasks that run it, so the
# executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
