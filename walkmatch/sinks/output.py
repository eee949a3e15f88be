"""Output folders for job results."""

import hashlib
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from walkmatch.runtime import files
from walkmatch.runtime.scratch import new_scratch_path
from walkmatch.runtime.session import run_concurrently


def get_default_output_folder(spark: SparkSession, job_name: str, *inputs: str) -> str:
    """Return a job's default output folder under the session's warehouse directory.

    The same inputs map to the same folder, so a rerun overwrites or resumes the previous run.
    """
    name = f"{job_name}-{hashlib.sha256(repr(list(map(str, inputs))).encode()).hexdigest()[:12]}"
    folder = files.join_path(
        spark.conf.get("spark.sql.warehouse.dir"), "walkmatch", name
    )
    logging.getLogger(__name__).warning(
        "no output folder given; %s writes to %s", job_name, folder
    )
    return folder


class OutputFolder:
    """A folder of named result tables. Uses a scratch path if ``folder`` is not given."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the path of the table or file ``name``."""
        return files.join_path(self.folder, name)

    def write(self, name: str, df: DataFrame, format: str = "parquet") -> DataFrame:
        """Create or overwrite the table ``name`` and return a DataFrame that reads from it."""
        df.write.mode("overwrite").format(format).save(self.path(name))
        return self.spark.read.schema(df.schema).format(format).load(self.path(name))

    def write_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write multiple Parquet tables concurrently using :meth:`write`."""
        write_tasks = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *write_tasks)))
