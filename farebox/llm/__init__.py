"""Operators that prepare large text corpora for training language models.

Code that runs inside tasks travels with them, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
