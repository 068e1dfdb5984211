"""Make executor-side Python independent of how the package is installed.

Functions that run on executors (``mapInPandas`` bodies, pandas UDFs, the
line sender) are pickled by value, with the helpers they call, so executors
need only PySpark, pandas and the standard library — not this package on
their path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark sends them to executors."""
    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:  # already registered
        pass
