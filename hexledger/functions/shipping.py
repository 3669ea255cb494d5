"""Ship a module's code with the Python functions Spark sends to executors.

Modules whose functions run inside pandas UDFs register here, so executors
can run them without the package being installed on every node.
"""

from __future__ import annotations

import sys

try:
    from pyspark import cloudpickle
except ImportError:
    import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
