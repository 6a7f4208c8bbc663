"""shopflow: Spark-native analytics for e-commerce shopper event logs.

The package reads raw comma-separated event logs and landed event tables,
validates and types them, and computes per-product and per-brand reports
(view counts, purchase averages, price extremes, deviation, exact median)
plus the wider set of shop analytics built on the same tables.  Every
operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions so that Catalyst plans, prunes and distributes the work.

Layout:

- ``sources``    readers for the tables and raw logs, line validation, text sinks
- ``functions``  column-level helpers (price usability, UTC calendar, formatting)
- ``operators``  reusable distributed building blocks (filters, exact quantiles,
                 top-k, sessionization, graph components, deduplication)
- ``plans``      the queries: one function per report or analysis
- ``streaming``  Structured Streaming versions of the running reports
"""

__version__ = "0.1.0"

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Python functions shipped to executors (pandas UDFs, grouped-map
    # functions) are serialized by value, so executors need not have this
    # package installed.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
