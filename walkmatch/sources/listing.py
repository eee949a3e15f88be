"""List input files and detect those that cannot be fully read.

Following Spark's convention, names starting with ``_`` or ``.`` are ignored.
"""

import bz2
import gzip
import re
import zlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walkmatch.runtime.scratch import store

_FAILED_FILE_PATTERN = re.compile(
    r"\[FAILED_READ_FILE\S* Encountered error while reading file (\S+)\. "
)
_CAUSE_PATTERN = re.compile(r"^Caused by: (.*)$", re.MULTILINE)

# Larger files skip the integrity check, so their corruption is only detected on read.
_CHECKED_BYTES = 1 << 28
_DECOMPRESSORS = {"gz": gzip.open, "bz2": bz2.open}


def _normalize_uri(path: Column) -> Column:
    """Normalize a URI to the form reported by a file scan."""
    return F.regexp_replace(path, "^([^:/]+):///", "$1:/").alias("path")


def _scan_files(spark: SparkSession, location: str) -> DataFrame:
    reader = spark.read.format("binaryFile")
    raw_df = reader.options(recursiveFileLookup=True, ignoreCorruptFiles=True).load(
        location
    )
    return raw_df.withColumn("path", F.col("_metadata.file_path"))


def _get_string_encoder(spark: SparkSession):
    return spark._jvm.org.apache.spark.sql.Encoders.STRING()


def _list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return Spark's file listing without leaving the JVM. Unlike a scan, it includes empty files."""
    spark = scan_df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    jvm_dataset = spark._jsparkSession.createDataset(paths, _get_string_encoder(spark))
    return DataFrame(jvm_dataset.toDF(), spark).select(_normalize_uri(F.col("value")))


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List the ``path`` of every file at a location (file, folder or glob), including empty files."""
    return _list_input_files(_scan_files(spark, location))


def read_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each file's ``path``, ``written_at`` and binary ``content`` from a file, folder or glob.

    Unreadable files can fail the scan; see :func:`store_readable`.
    """
    raw_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    non_empty_df = raw_df.selectExpr(
        "_metadata.file_path AS path", "modificationTime AS written_at", "content"
    )
    empty_files_df = _list_input_files(raw_df).join(
        non_empty_df.select("path"), "path", "anti"
    )
    return non_empty_df.unionByName(
        empty_files_df.selectExpr("path", "X'' AS content"), allowMissingColumns=True
    )


def _detect_corruption(path: str, content: pa.Buffer) -> str | None:
    try:
        if decompressor := _DECOMPRESSORS.get(path.rpartition(".")[2]):
            decompressor(pa.BufferReader(content)).seek(0, 2)
        else:
            pq.ParquetFile(pa.BufferReader(content)).scan_contents()
    except (OSError, EOFError, zlib.error, pa.ArrowInvalid) as error:
        return f"unreadable file: {error}"
    return None


def _find_corrupt_files(spark: SparkSession, location: str) -> DataFrame:
    """Find corrupt compressed and Parquet files in one pass and return their ``path, problem``."""

    def check_integrity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = zip(batch["path"].to_pylist(), batch["content"])
            problems = [
                _detect_corruption(path, content.as_buffer()) for path, content in files
            ]
            yield pa.record_batch(
                {"path": batch["path"], "problem": pa.array(problems, pa.string())}
            )

    is_checkable = F.col("path").rlike(
        rf"\.({'|'.join([*_DECOMPRESSORS, 'parquet'])})$"
    )
    files_df = _scan_files(spark, location).where(
        is_checkable & (F.col("length") <= _CHECKED_BYTES)
    )
    checked_df = files_df.select("path", "content").mapInArrow(
        check_integrity, "path string, problem string"
    )
    return store(checked_df.where("problem IS NOT NULL")).frame


def _build_path_filter(files_df: DataFrame) -> Column:
    """Build a ``path`` predicate that Spark uses to prune its listing before opening any file."""
    paths = getattr(files_df.select("path")._jdf, "as")(
        _get_string_encoder(files_df.sparkSession)
    ).collectAsList()
    return Column(F.col("path")._jc.isInCollection(paths))


def store_readable(
    df: DataFrame,
    location: str,
    decode: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> tuple[DataFrame, DataFrame]:
    """Decode and materialize the rows of ``df`` that come from fully readable files at ``location``.

    Returns those rows and the ``path, problem`` of the corrupt files, whose rows are all dropped.
    Spark's ``ignoreCorruptFiles`` option would silently keep the rows read before the failure.

    Valid input is read once. After a failure, compressed and Parquet files are checked in one pass
    and the read is retried without the corrupt ones. Any other corruption costs one retry per file.
    """
    spark, failed_paths = df.sparkSession, set()
    corrupt_files_df = spark.sql("SELECT '' AS path, '' AS problem LIMIT 0")
    while True:
        try:
            readable_df = (
                df.where(~_build_path_filter(corrupt_files_df)) if failed_paths else df
            )
            return store(decode(readable_df)).frame, corrupt_files_df
        except (Py4JJavaError, PySparkException) as error:
            path_match = _FAILED_FILE_PATTERN.search(str(error))
            if not path_match or path_match[1] in failed_paths:
                raise
            causes = _CAUSE_PATTERN.findall(str(error)) or ["unknown cause"]
            problem = f"unreadable file: {causes[-1]}"
        if not failed_paths:
            corrupt_files_df = _find_corrupt_files(spark, location)
        failed_paths.add(path_match[1])
        failure_df = spark.range(1).select(
            _normalize_uri(F.lit(path_match[1])), F.lit(problem)
        )
        corrupt_files_df = store(
            corrupt_files_df.union(
                failure_df.where(~_build_path_filter(corrupt_files_df))
            )
        ).frame


def first_readable(files_df: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Return the lowest readable ``path`` and its ``n_nodes`` per group, or nulls if there is none.

    The selected file may be empty or have no nodes; there is no fallback to a later file.
    """
    return files_df.groupBy(*group_columns).agg(
        F.expr("min(path) FILTER (WHERE readable) AS path"),
        F.expr("min_by(n_nodes, path) FILTER (WHERE readable) AS n_nodes"),
    )
