"""Text corpus preparation for LLM training: filtering, deduplication, mixing and packing.

Operators read only the columns they reference, so extra input columns never collide with their
internal ones. No operator requires ``doc_id`` to be present or unique: each input row is treated
as one document.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
