"""Text corpus preprocessing for language model training: filtering, deduplication, tokenisation, packing.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's helpers by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
