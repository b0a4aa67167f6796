"""Operators that prepare text corpora and embeddings for language-model training.

Nothing else in the library imports this package. All operators follow three conventions: null text is treated as
empty, unused columns pass through unchanged, and an output column overwrites any input column with the same
name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
