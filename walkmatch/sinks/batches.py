"""Parquet tables written incrementally in numbered batches.

Each batch has its own folder and becomes visible only after Spark writes its ``_SUCCESS`` marker.
Rewriting a batch overwrites it, so a job can replay its last batch after a restart without losing
or duplicating rows.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from walkmatch.runtime import files, ranges
from walkmatch.runtime.joins import lookup
from walkmatch.runtime.session import overridden

SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Parquet stores no min/max statistics for timestamps in Spark's default encoding.
_TIMESTAMP_MICROS_CONFIG = ("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


class AppendTable:
    """A table formed by the union of its batches. ``options`` are passed to the Parquet writer."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._options = {SUCCESS_MARKER_KEY: "true", **(options or {})}
        self._own: set[int] = set()

    def _folder(self, batch_id: int | str) -> str:
        return files.join_path(self.path, f"batch={batch_id}")

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = files.glob(self.spark, files.join_path(self._folder("*"), "_SUCCESS"))
        return sorted(
            int(re.search(r"batch=(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Create or overwrite one batch."""
        writer = df.to(self.schema).write.mode("overwrite").options(**self._options)
        with overridden(df.sparkSession, *_TIMESTAMP_MICROS_CONFIG):
            writer.parquet(self._folder(batch_id))
        self._own.add(batch_id)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        selected_ids = self.batches() if batch_ids is None else batch_ids
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*map(self._folder, selected_ids)).select(
            self.schema.names
        )

    def expire(self, batch_ids: Sequence[int]) -> None:
        """Delete the given batches, skipping any that this instance did not write."""
        for batch_id in self._own.intersection(batch_ids):
            fs, batch_path = files.resolve_path(self.spark, self._folder(batch_id))
            fs.delete(batch_path, True)
            self._own.remove(batch_id)


class UpsertTable:
    """A merge-on-read table with one current row per ``key``, updated by upserts and deletes.

    Each batch writes only its own rows; versions are resolved at read time. Every folder is sorted
    so that key lookups can skip unrelated data. Once a level has ``compact_every`` finalized
    folders, they are compacted into one folder at the next level, which keeps read and write
    amplification logarithmic. The source folders are deleted if this run wrote them, and otherwise
    are never read again. A later merge may therefore invalidate a DataFrame from :meth:`read`.

    Args:
        version: Columns that order rows with the same key; the highest version wins. On a tie, or
            if there are no version columns, the later batch wins.
        layout: Columns used for sorting and lookups, if different from the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        version: Sequence[str] = (),
        layout: Sequence[str] = (),
        compact_every: int = 8,
    ) -> None:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.spark, self._path = spark, path
        self._stored = (
            StructType(list(schema)).add("deleted", "boolean").add("written_in", "long")
        )
        self._levels: dict[int, AppendTable] = {}
        self._columns = schema.names
        self._key = list(key)
        self._order = list(dict.fromkeys([*layout, *key]))
        self._version = [*version, "written_in"]
        self._compact_every = compact_every

    def _level(self, level: int) -> AppendTable:
        if level not in self._levels:
            path = files.join_path(self._path, *["compacted"] * level or ["changes"])
            self._levels[level] = AppendTable(
                self.spark, path, self._stored, ranges.page_size_options()
            )
        return self._levels[level]

    def _live(self, before: int | None = None) -> dict[int, list[int]]:
        """Return the active folder IDs by level, covering each batch below ``before`` exactly once.

        A compacted folder takes the ID of the last batch it contains.
        """
        max_level = 0
        while files.exists(self.spark, self._level(max_level + 1).path):
            max_level += 1
        ids_by_level, last_covered_id = {}, -1
        for level in range(max_level, -1, -1):
            committed_ids = self._level(level).batches()
            if ids := [
                n
                for n in committed_ids
                if n > last_covered_id and (before is None or n < before)
            ]:
                ids_by_level[level], last_covered_id = ids, ids[-1]
        return ids_by_level

    def batches(self, before: int | None = None) -> list[int]:
        """Return the IDs of the folders covering all batches, or only those below ``before``."""
        return sorted(
            batch_id for ids in self._live(before).values() for batch_id in ids
        )

    def merge(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch with one row per key. Rows where ``deleted`` is true delete their key.

        ``batch_id`` defaults to the next ID. The latest batch may also be rewritten.
        """
        last_batch_id = max(self.batches(), default=-1)
        if batch_id is None:
            batch_id = last_batch_id + 1
        elif batch_id < last_batch_id:
            raise ValueError(
                f"batch {batch_id} is older than batch {last_batch_id} of {self._path}"
            )
        if "deleted" not in df.columns:
            df = df.selectExpr("*", "false AS deleted")
        versioned_df = df.selectExpr("*", f"{int(batch_id)}L AS written_in")
        self._level(0).write(versioned_df.sortWithinPartitions(*self._order), batch_id)
        level = 0
        while (
            len(finalized_ids := self._live(batch_id).get(level, []))
            >= self._compact_every
        ):
            compacted_df = self._winners(
                self._level(level).read(finalized_ids)
            ).repartitionByRange(*self._order)
            self._level(level + 1).write(
                compacted_df.sortWithinPartitions(*self._order), finalized_ids[-1]
            )
            self._level(level).expire(finalized_ids)
            level += 1

    def read(
        self,
        before: int | None = None,
        among: DataFrame | None = None,
        where: str = "true",
    ) -> DataFrame:
        """Read the current rows, or the table state ``before`` the latest or the next batch.

        ``among`` restricts the result to the given distinct values of the leading layout columns,
        and is evaluated more than once. ``where`` is an additional scan predicate. If either filter
        keeps a version of a row, it must also keep all later versions.
        """
        ids_by_level = self._live(before)
        if not ids_by_level:
            return self._level(0).read([]).select(self._columns)
        level_dfs = [
            self._level(level).read(ids) for level, ids in ids_by_level.items()
        ]
        df = reduce(DataFrame.unionByName, level_dfs).where(where)
        if among is not None:
            df = lookup(
                df.where(ranges.key_range_filter_sql(among)),
                among,
                among.columns,
                "semi",
            )
        if sum(map(len, ids_by_level.values())) > 1:
            df = self._winners(df)
        return df.where("NOT deleted").select(self._columns)

    def _winners(self, df: DataFrame) -> DataFrame:
        value_columns = ", ".join(
            column for column in df.columns if column not in self._key
        )
        latest_record = F.expr(
            f"max_by(struct({value_columns}), struct({', '.join(self._version)})) AS winner"
        )
        return df.groupBy(*self._key).agg(latest_record).select(*self._key, "winner.*")
