"""Operators that prepare text for training language models.

Each module holds one operator; ``queries`` applies them to the stored tables.
Nothing else in the package imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with their code, so the package need not be
# installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
