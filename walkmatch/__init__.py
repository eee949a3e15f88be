"""Sample, match and reconcile snapshots of large directed graphs on Spark.

A *baseline* snapshot records an earlier state of a network of machines, and an *observed* snapshot
records its current state. Machines are matched across snapshots by a stored value, not by id.

- ``functions`` contains column expressions and ``operators`` contains DataFrame transformations.
- ``sources`` and ``sinks`` read and write snapshots, tables and reports.
- ``plans`` contains the batch jobs, ``streaming`` the streaming jobs and ``models`` the ML models.
- ``runtime`` contains shared utilities: scratch tables, size limits and skew-safe joins.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python helpers that run inside tasks by value, so this package does not need to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
