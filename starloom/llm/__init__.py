"""Operators that prepare text corpora for language-model training.

Functions sent to executors carry their code with them, so that only the driver needs
this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
