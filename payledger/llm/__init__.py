"""Text preprocessing for language model training: filtering, deduplication, counting and packing.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
