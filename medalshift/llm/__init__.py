"""Operators that prepare text for training language models.

They take documents with the columns ``doc_id`` and ``text``. Their Python code is pickled by value, so
executors need the third-party dependencies installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
