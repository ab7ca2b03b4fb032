"""Operators for preparing language-model training data: documents, web pages, vectors and chats.

Every operator takes DataFrames and column names and returns DataFrames. Nothing else in the library
imports this subpackage. Functions that run in Python workers are sent by value, so executors need numpy,
pandas and pyarrow, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
