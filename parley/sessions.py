"""Making this package's code available to Python workers.

Functions passed to ``mapInPandas`` and pandas UDFs are pickled on the
driver. By default a function is pickled as a reference to its module, which
every executor would then have to import. Registering the package for
pickling *by value* ships the code itself with each task, so executors need
nothing installed beyond PySpark and the libraries it uses.
"""

from __future__ import annotations

import sys
from types import ModuleType

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_modules(spark: SparkSession | None, *modules: ModuleType) -> None:
    """Ship this package, and any extra ``modules``, by value with every task."""
    for mod in (sys.modules["parley"], *modules):
        if mod.__name__ not in _shipped:
            cloudpickle.register_pickle_by_value(mod)
            _shipped.add(mod.__name__)
