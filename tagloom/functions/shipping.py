"""Make pandas-backed task functions importable on Python workers.

Functions handed to ``mapInPandas``/``applyInPandas`` are pickled by
reference to their module when the module is importable on the driver.
Workers started from another folder, or executors without this package
installed, could not resolve that reference, so modules defining such
functions register themselves to be pickled by value.
"""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
