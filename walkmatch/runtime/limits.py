"""Size limits, read from the session config so they can be tuned per cluster with ``--conf``.

A limit only selects between two exact execution strategies. It never drops rows.
"""

import re

from pyspark.sql import SparkSession

BROADCAST_ROWS_KEY = "spark.walkmatch.broadcastRows"
TASK_ROWS_KEY = "spark.walkmatch.taskRows"

_NARROW_ROW_BYTES = 20


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)\s*([kmgtp]?)b?", size.strip().lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow table. Larger tables are shuffled.

    Unless set explicitly, it is derived from Spark's auto-broadcast threshold, so disabling that
    disables these broadcasts too.
    """
    threshold_bytes = _parse_bytes(
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    return int(
        spark.conf.get(BROADCAST_ROWS_KEY, None) or threshold_bytes // _NARROW_ROW_BYTES
    )


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the row limit for processing a subgraph in one task. Larger subgraphs use joins."""
    return int(spark.conf.get(TASK_ROWS_KEY, "200000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
