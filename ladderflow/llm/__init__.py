"""Preparing text corpora for language-model training.

Documents go in as DataFrames and come out with languages, toxicity scores,
duplicates and benchmark passages marked, as token files or as packed
training sequences. Nothing else in the library depends on this subpackage.

Functions that run in tasks reach the workers by value, so executors need
numpy, pyarrow, xxhash and tokenizers, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
