"""Affiliation matching and reconciliation on Spark.

The library turns raw scholarly work records (JSON lines) into one row per
author-affiliation pair, resolves each distinct affiliation string to an
organisation identifier from logged lookup-service responses, reconciles the
matches with identifiers already present in the source, and publishes the
results with coverage statistics.  Every step is a DataFrame transformation
that Spark plans, partitions and shuffles.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions that run inside tasks (the fingerprint, fetch and batch
# functions) are shipped with the task by value, so executors need no
# installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
