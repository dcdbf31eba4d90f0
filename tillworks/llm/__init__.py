"""Text corpus preparation for LLM training: filtering, deduplication, mixing and packing.

Nothing outside this package depends on it. Its task functions are pickled by value, so executors
need numpy, pyarrow, xxhash and tokenizers installed, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
