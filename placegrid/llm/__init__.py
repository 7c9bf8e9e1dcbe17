"""Text corpus preparation for LLM training: cleaning, deduplication, auditing, formatting and sequence packing.

Nothing else in the library depends on this package. Its task code and models are pickled by value, so executors do
not need it installed. Larger models are broadcast by Spark.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
