"""Operators that prepare text corpora for LLM training. The rest of the library does not depend on them."""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
