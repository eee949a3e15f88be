"""Read Parquet tables using their declared schemas."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from walkmatch import schemas
from walkmatch.errors import SchemaError
from walkmatch.operators.graph import Snapshot, get_graph_ids, to_edges, to_vertices
from walkmatch.runtime import files

# Maps each declared type to the stored types that can be losslessly widened to it.
_WIDENS_FROM = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "double": ("float", "int", "smallint", "tinyint"),
}


def _find_schema_mismatches(
    schema: StructType, expected_schema: StructType, prefix: str = ""
) -> Iterator[str]:
    for field in expected_schema:
        field_path = prefix + field.name
        if field.name not in schema.names:
            yield f"{field_path} is missing"
            continue
        actual = schema[field.name].dataType
        expected = field.dataType
        if isinstance(actual, StructType) and isinstance(expected, StructType):
            yield from _find_schema_mismatches(actual, expected, f"{field_path}.")
            continue
        actual = actual.simpleString()
        expected = expected.simpleString()
        if actual != expected and actual not in _WIDENS_FROM.get(expected, ()):
            yield f"{field_path} is {actual}, not {expected}"


def check_schema(spark: SparkSession, path: str, expected_schema: StructType) -> None:
    """Raise :class:`SchemaError` if the table at ``path`` is incompatible with ``expected_schema``."""
    mismatches = list(
        _find_schema_mismatches(spark.read.parquet(path).schema, expected_schema)
    )
    if mismatches:
        raise SchemaError(f"{path}: {'; '.join(mismatches)}")


@dataclass(frozen=True)
class DataFolder:
    """Reader for the tables in ``schemas.TABLES``, each a file or directory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of table ``name``."""
        return files.join_path(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read table ``name`` using its declared schema."""
        return self.spark.read.schema(schemas.TABLES[name]).parquet(self.path(name))

    def check(self, name: str) -> None:
        """Raise :class:`SchemaError` if table ``name`` is incompatible with its declared schema."""
        check_schema(self.spark, self.path(name), schemas.TABLES[name])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read table ``name`` as a stream that picks up new files as they arrive."""
        reader = self.spark.readStream.schema(schemas.TABLES[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a directory or a glob. Use a glob to also support single-file tables.
        return reader.parquet(re.sub(r"(.)$", r"[\1]", self.path(name)))

    def snapshot(self, side: str) -> Snapshot:
        """Return the raw records of the ``baseline`` or ``observed`` snapshot."""
        return Snapshot(self.table(f"{side}_nodes"), self.table(f"{side}_actions"))

    def vertices(self, side: str) -> DataFrame:
        """Return the vertices declared in a snapshot."""
        return to_vertices(self.table(f"{side}_nodes"))

    def valuable(self, side: str) -> DataFrame:
        """Return the vertices flagged as valuable in a snapshot."""
        return self.vertices(side).where("valuable")

    def edges(self, side: str, keep: Sequence[str] = ()) -> DataFrame:
        """Return the edges of a snapshot, including the action columns listed in ``keep``."""
        return to_edges(self.table(f"{side}_actions"), keep)

    def ids(self, side: str) -> DataFrame:
        """Return all vertex ids in a snapshot, including undeclared ones."""
        return get_graph_ids(self.table(f"{side}_nodes"), self.edges(side))
