"""Preparing text corpora for training language models.

Each module holds one operator over DataFrames of documents or web pages;
``recflow.llm.queries`` applies them to the stored tables.  Python code
that runs inside tasks works on Arrow batches.
"""

import sys

from pyspark import cloudpickle

# Functions take this package's code with them, so executors don't need an installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
