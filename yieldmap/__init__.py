"""Rank postcodes by income from long-term rentals and short stays."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python functions that run on executors are serialized with
# the task, and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
