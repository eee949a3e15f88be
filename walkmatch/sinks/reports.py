"""Text reports of success and failure counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walkmatch.runtime import files

# Downstream consumers depend on this file name and two-line format.
REPORT_FILE = "results.yaml"
REPORT_FORMAT = "Successful attacks: %d\nUnsuccessful attacks: %d\n"

_NUM_SHARDS = 13
_DOCUMENT_END = "...\n"


def format_report() -> Column:
    """Format the ``successes`` and ``failures`` columns as report text."""
    return F.format_string(REPORT_FORMAT, "successes", "failures")


def write_report(counts_df: DataFrame, folder: str) -> None:
    """Create or replace ``results.yaml`` in ``folder`` from the single row of ``counts``."""
    rows = counts_df.select(format_report()).take(2)
    if len(rows) != 1:
        raise ValueError("a report is made from exactly one row of counts")
    files.write_text(
        counts_df.sparkSession, files.join_path(folder, REPORT_FILE), rows[0][0]
    )


def write_reports(counts_df: DataFrame, key: str, folder: str) -> None:
    """Create or overwrite one report per run or site, identified by the integer column ``key``.

    One file per report would create millions of small files. Instead, reports are sharded as YAML
    documents, each with its key in a header comment. Use :func:`read_report` to look one up.
    """
    document = F.concat(F.format_string(f"--- # {key}=%d\n", key), format_report())
    sharded_df = counts_df.select(
        document.alias("value"), F.expr(f"pmod({key}, {_NUM_SHARDS}) AS shard")
    )
    writer = sharded_df.hint("rebalance", "shard").write.option(
        "partitionOverwriteMode", "static"
    )
    writer.mode("overwrite").partitionBy("shard").text(folder, lineSep=_DOCUMENT_END)


def read_reports(
    spark: SparkSession, folder: str, key: str, shard: int | str = "*"
) -> DataFrame:
    """Read ``key`` and ``report`` from one or all of the shards written by :func:`write_reports`."""
    shard_paths = files.glob(spark, files.join_path(folder, f"shard={shard}"))
    pattern = f"(?s)--- # {key}=(-?[0-9]+)\n(.*)"
    return spark.read.text(shard_paths, lineSep=_DOCUMENT_END).select(
        F.regexp_extract("value", pattern, 1).cast("bigint").alias(key),
        F.regexp_extract("value", pattern, 2).alias("report"),
    )


def read_report(spark: SparkSession, folder: str, key: str, value: int) -> str | None:
    """Return one report from :func:`write_reports`, or None if absent. Only its shard is scanned."""
    row = (
        read_reports(spark, folder, key, value % _NUM_SHARDS)
        .where(F.col(key) == value)
        .first()
    )
    return row.report if row else None
