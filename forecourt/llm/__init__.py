"""Text corpus preparation for language model training: filtering, deduplication, mixing and sharding.

Document operators take a DataFrame with ``doc_id`` (an integer) and ``text``. They read no other
columns unless documented, and any column they add replaces an existing column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
