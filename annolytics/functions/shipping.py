"""Shipping Python task code to executors.

Functions used by Arrow-batched Python tasks (``mapInPandas``,
``applyInPandas``) are pickled by value, so executors run them without
having this package installed.
"""

from __future__ import annotations

import sys


def pickle_by_value(module_name: str) -> None:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
