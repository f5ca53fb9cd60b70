"""Corpus preparation for language model training: extraction, filtering, deduplication, mixing and packing.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` (bigint) and ``text`` columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
