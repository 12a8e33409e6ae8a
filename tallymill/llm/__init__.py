"""Operators that turn a text corpus into training data for language models.

Some of them run Python on executors. That code is pickled by value with each task, so executors
need numpy, pyarrow and the tokenizer libraries, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
