"""Operators that prepare text and vector data for training language models.

Tables of documents, embeddings and captured web pages go in as DataFrames and come out as
DataFrames; ``queries`` applies each operator to the tables of a folder. Nothing else in
the library imports this subpackage.

Functions that run inside tasks are sent by value, so executors need no installed copy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
