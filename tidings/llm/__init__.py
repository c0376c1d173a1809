"""Operators for preparing language-model training data.

Each module holds one operator as DataFrame-to-DataFrame functions with their
own parameters; :mod:`tidings.llm.queries` applies them to the tables of one
data folder. Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Batch functions run in executor Python workers, which need not have this
# package installed: ship them by value with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
