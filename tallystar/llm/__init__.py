"""Preparing text corpora for language-model training: filtering, deduplication, mixing,
tokenising and search over tables of documents, embeddings and conversations.

Operators take DataFrames and column names, use only the columns they are told about, and
treat a null text as an empty one. Where an operator needs Python in its tasks, the
functions of this package are shipped with the job, so executors need no copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
