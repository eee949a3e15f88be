"""File utilities for any Hadoop file system accessible to the Spark session."""

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join_path(base_path: str, *parts: str) -> str:
    """Join ``parts`` onto ``base_path``, which may be a URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def is_same_path(spark: SparkSession, left_path: str, right_path: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    left, right = (resolve_path(spark, str(path)) for path in (left_path, right_path))
    return left[0].makeQualified(left[1]).equals(right[0].makeQualified(right[1]))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and directories that match ``pattern``, or an empty list if none do."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches ``pattern``."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file. Raises an error if the write fails."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
