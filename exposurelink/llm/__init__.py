"""Corpus preparation for language model training: filtering, scoring, deduplication, formatting and packing.

Operators take documents with ``doc_id`` and ``text`` columns. Unless documented otherwise, each row is a separate
document, even if it is a duplicate or has a null id; null text is treated as empty; texts are never truncated;
empty input produces empty output; and output columns overwrite input columns with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
