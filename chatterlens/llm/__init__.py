"""Preparing text for language-model training: filtering, deduplication, packing, archives and tokens."""

import sys

from pyspark import cloudpickle

# Tasks receive this package's functions with their job, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
