"""Steps that turn a text corpus into training data for language models.

Each module holds one step as functions from DataFrame to DataFrame; ``jobs`` binds them to the tables of a data
folder. The package is shipped to the executors by value, so workers need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
