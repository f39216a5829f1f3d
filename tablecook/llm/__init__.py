"""Text corpus preparation for language model training: cleaning, deduplication, mixing and packing.

The rest of the library never imports this package. Its task code is pickled by value, so executors need
NumPy, Arrow and the tokenizer libraries, but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
