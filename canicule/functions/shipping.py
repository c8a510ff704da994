"""Ship a module's Python code to the executors with the task.

Functions handed to ``mapInPandas`` or ``applyInPandas`` are pickled and run in
Python workers on the executors.  By default they are pickled by reference,
which needs the package installed on every executor.  Registering the module
for pickling by value sends its code with the task instead, so a job runs on a
cluster where only the driver has the package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value from now on."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
