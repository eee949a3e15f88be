"""Persisted state of the observed network: its current vertices and their matches."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from walkmatch.operators import changes
from walkmatch.operators.matching import similarity_join
from walkmatch.runtime.scratch import store
from walkmatch.runtime.session import run_concurrently
from walkmatch.schemas import NODE, NODE_CHANGES
from walkmatch.settings import DEFAULT_THRESHOLD
from walkmatch.sinks.batches import UpsertTable
from walkmatch.sinks.output import OutputFolder

_VERSIONED_NODE_SCHEMA = StructType(
    [*NODE, NODE_CHANGES["change_id"], NODE_CHANGES["changed_at"]]
)
_PAIR_SCHEMA = "id bigint, match_id bigint, score double"


class VertexTable:
    """The current observed vertices, stored in ``<folder>/vertices``.

    The latest change per ID wins, so the change feed may contain out-of-order or duplicate events.
    """

    def __init__(self, folder: OutputFolder) -> None:
        spark = folder.spark
        self._versions = UpsertTable(
            spark,
            folder.path("vertices"),
            _VERSIONED_NODE_SCHEMA,
            ["id"],
            changes.VERSION_COLUMNS,
        )
        self.quarantine = UpsertTable(
            spark, folder.path("quarantine"), NODE_CHANGES, ["change_id"]
        )

    def initialize(self, vertices_df: DataFrame) -> None:
        """Initialize the table from a snapshot. Does nothing if it is already initialized."""
        if not self._versions.batches():
            self._versions.merge(changes.snapshot_to_versions(vertices_df))

    def apply(self, changes_df: DataFrame) -> None:
        """Merge a batch of changes. Rows with an invalid ``op`` go to ``<folder>/quarantine``."""
        run_concurrently(
            changes_df.sparkSession,
            lambda: self._versions.merge(changes.changes_to_versions(changes_df)),
            lambda: self.quarantine.merge(
                changes_df.where(f"NOT ({changes.VALID_CHANGE_PREDICATE})").distinct()
            ),
        )

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read vertices with their latest ``change_id``, optionally only the IDs in ``among``."""
        return self._versions.read(among=among).drop("changed_at")


class PairTable:
    """The current matches between observed and baseline vertices, stored in ``<folder>/pairs``."""

    def __init__(
        self,
        folder: OutputFolder,
        baseline: DataFrame,
        threshold: float = DEFAULT_THRESHOLD,
    ) -> None:
        self._pairs = UpsertTable(
            folder.spark, folder.path("pairs"), _PAIR_SCHEMA, ["id", "match_id"]
        )
        self._baseline = baseline.select("id", "stored_value")
        self._threshold = threshold

    def _match(self, vertices_df: DataFrame) -> DataFrame:
        values_df = vertices_df.select("id", "stored_value")
        return similarity_join(values_df, self._baseline, self._threshold)

    def initialize(self, vertices_df: DataFrame) -> None:
        """Initialize the table from a snapshot. Does nothing if it is already initialized."""
        if not self._pairs.batches():
            self._pairs.merge(self._match(vertices_df))

    def differences(
        self, changed_ids_df: DataFrame, current_vertices_df: DataFrame
    ) -> DataFrame:
        """Diff the stored pairs of the changed IDs against the matches of their current vertices."""
        old_pairs_df = self._pairs.read(among=changed_ids_df)
        return store(
            changes.diff_pairs(old_pairs_df, self._match(current_vertices_df))
        ).frame

    def merge(self, diff_df: DataFrame) -> None:
        """Apply the output of :meth:`differences` to the table. This operation is idempotent."""
        self._pairs.merge(
            diff_df.selectExpr(
                "*", "new_score AS score", "change = 'removed' AS deleted"
            )
        )

    def read(self) -> DataFrame:
        """Return ``id, match_id, score`` for all current pairs."""
        return self._pairs.read()
