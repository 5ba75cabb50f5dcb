"""Select the terms that distinguish the categories of a labelled text corpus, using Spark."""

import sys

from pyspark import cloudpickle

from termsieve.operators.selection import select_terms

__all__ = ["select_terms"]
__version__ = "0.1.0"

# Pickle the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
