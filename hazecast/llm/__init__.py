"""Operators that prepare text and embeddings for training language models."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed. Annotations in that
# code must not use aliases defined by a ``type`` statement, which can only be pickled by reference.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
