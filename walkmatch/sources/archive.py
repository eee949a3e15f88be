"""Multi-site archives of snapshot files, where each file is accepted or rejected as a whole.

An archive has one row per file (see ``schemas.SNAPSHOT_FILES``). Files are exploded into lines for
decoding, and only a few counts per file are shuffled to determine whether the file is readable.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walkmatch.runtime.joins import lookup
from walkmatch.runtime.scratch import store
from walkmatch.schemas import SNAPSHOT_FILES
from walkmatch.sources.components import is_blank_sql, decode_line_sql
from walkmatch.sources.listing import first_readable, read_files, store_readable

SITE_SIDE = ("site_id", "side")

_FILE_COLUMNS = ("path", *SITE_SIDE, "written_at")
_PATH_PATTERN = r"^.*/site-(-?\d+)/([^/]+)/.+$"

# Splitting on a single character avoids the regex engine and is several times faster.
_SPLIT_LINES_SQL = (
    "IF(contains(content, '\r'), split(content, '\r?\n'), split(content, '\n'))"
)


def read_archive(spark: SparkSession, path: str, format: str = "table") -> DataFrame:
    """Read an archive from a file, folder or glob.

    Use format ``table`` for Parquet with one row per file, or ``json`` for raw files at any depth
    under ``site-<id>/<side>`` folders. Every file produces a row. Files outside those folders have
    a null site, and unreadable files have null content.
    """
    if format == "table":
        return spark.read.schema(SNAPSHOT_FILES).parquet(path)
    if format != "json":
        raise ValueError(f"format must be 'table' or 'json', not {format!r}")
    contents_df, corrupt_files_df = store_readable(read_files(spark, path), path)
    site_id = F.regexp_extract("path", _PATH_PATTERN, 1).try_cast("bigint")
    side = F.when(site_id.isNotNull(), F.regexp_extract("path", _PATH_PATTERN, 2))
    return (
        contents_df.unionByName(corrupt_files_df, allowMissingColumns=True)
        .withColumns(
            {
                "site_id": site_id,
                "side": side,
                "content": F.col("content").cast("string"),
            }
        )
        .select(SNAPSHOT_FILES.names)
    )


def _ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition by path if the archive has fewer partitions than the default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, "path")
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


@dataclass(frozen=True)
class DecodedArchive:
    """An archive whose files have been decoded.

    Attributes:
        files: One row per file with ``readable``, ``problem`` (if unreadable), ``corrupt_lines``,
            ``first_corrupt_line`` and the accepted record counts ``n_nodes`` and ``n_edges``.
        components: One row per non-blank line, with its file's ``path``, ``site_id`` and ``side``.
    """

    files: DataFrame
    components: DataFrame

    @classmethod
    def decode(
        cls, archive_df: DataFrame, node_copies: bool = True
    ) -> "DecodedArchive":
        """Parse every line of ``archive_df`` once.

        If ``node_copies`` is false, nodes embedded in edge records are validated and then dropped.
        """
        lines_df = _ensure_parallelism(archive_df).selectExpr(
            *_FILE_COLUMNS, f"posexplode_outer({_SPLIT_LINES_SQL}) AS (line, raw)"
        )
        component_sql = f"IF(NOT {is_blank_sql('raw')}, {decode_line_sql('raw')}, NULL)"
        decoded_df = lines_df.selectExpr(
            *_FILE_COLUMNS, "line", f"inline(array({component_sql}))"
        )
        if not node_copies:
            decoded_df = decoded_df.withColumn(
                "edge", F.col("edge").dropFields("from_node", "to_node")
            )
        decoded_df = store(decoded_df).frame
        file_stats_df = decoded_df.groupBy(*_FILE_COLUMNS).agg(
            F.expr("count(line) AS lines"),
            F.expr("count(problem) AS corrupt_lines"),
            F.expr(
                "min(struct(line, problem)) FILTER (WHERE problem IS NOT NULL) AS first"
            ),
            *[
                F.expr(f"count_if(kind = '{kind}') AS {kind}s")
                for kind in ("node", "edge")
            ],
        )
        files_df = file_stats_df.selectExpr(
            *_FILE_COLUMNS,
            "corrupt_lines",
            "first.line + 1L AS first_corrupt_line",
            """CASE WHEN site_id IS NULL THEN 'not in a folder site-<id>/<side>'
                    WHEN lines = 0 THEN 'no content'
                    ELSE concat('line ', first_corrupt_line, ': ', first.problem) END AS problem""",
            "problem IS NULL AS readable",
            *[
                f"IF(readable, {count_column}, 0) AS n_{count_column}"
                for count_column in ("nodes", "edges")
            ],
        )
        components_df = decoded_df.where("kind IS NOT NULL OR problem IS NOT NULL")
        return cls(files_df, components_df.drop("written_at", "line"))

    def skipped(self) -> DataFrame:
        """Return the unreadable files, each with its ``problem``."""
        return self.files.where("NOT readable").select("path", *SITE_SIDE, "problem")

    def first_readable(self) -> DataFrame:
        """Return the lowest readable ``path`` and its ``n_nodes`` for each site and side."""
        return first_readable(self.files, SITE_SIDE)

    def components_of(self, selected_files_df: DataFrame) -> DataFrame:
        """Return the components of the files whose ``path`` is in ``selected_files_df``."""
        return lookup(self.components, selected_files_df.select("path"), "path", "semi")
