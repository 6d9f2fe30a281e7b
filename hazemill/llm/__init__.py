"""Operators that prepare text corpora for language-model training.

Documents are DataFrames with ``doc_id`` and ``text``. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
