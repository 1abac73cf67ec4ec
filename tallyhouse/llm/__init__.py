"""Text corpus preparation for language model training: filtering, deduplication, search, tokenization and packing.

Nothing else in the library depends on this package. See ``README.md`` in this directory for its operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
