"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Each module implements one DataFrame-to-DataFrame
operator; ``queries`` applies them to the tables in a data folder.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need numpy and pyarrow but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
