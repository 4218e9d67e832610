"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Tasks carry the functions of this package with them, so executors need no
# installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
