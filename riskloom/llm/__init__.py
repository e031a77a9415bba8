"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization and packing.

Nothing else in the library imports this package. See README.md in this directory for its operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
