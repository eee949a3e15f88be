"""Message passing over a fixed edge table for iterative graph algorithms.

Iterations run in *rounds*: several hops form one query, and only the result of each round is
materialized. This keeps lineage short without the cost of writing a table at every hop.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkmatch.runtime import limits
from walkmatch.runtime.joins import pinned
from walkmatch.runtime.scratch import Counted, Stored, store


@dataclass(frozen=True)
class Links:
    """An edge table (``src, dst, ...``) prepared by :func:`open_links` for repeated joins."""

    _table: DataFrame
    _hubs: DataFrame | None

    def salted(self, df: DataFrame) -> DataFrame:
        """Replicate each row whose ``id`` is a hub once per salt value, added as ``state_salt``.

        This is a no-op if there are no hubs. State grouped by ``id`` and ``state_salt`` is
        co-partitioned with the edges, so :meth:`leaving` does not need to shuffle it again.
        """
        if self._hubs is None or "state_salt" in df.columns:
            return df
        return df.join(self._hubs, F.expr("id = hub"), "left").selectExpr(
            *df.columns, "explode(sequence(0, coalesce(salts, 1) - 1)) AS state_salt"
        )

    def leaving(
        self, state: DataFrame, how: str = "inner", active: str = "true"
    ) -> DataFrame:
        """Join each ``active`` row of ``state`` (one row per ``id``) to its outgoing edges."""
        condition = f"id = src AND {active}"
        if self._hubs is not None:
            condition += " AND state_salt = salt"
        return self.salted(state).join(self._table, F.expr(condition), how)


def find_hubs(links: Counted, num_partitions: int) -> Stored:
    """Return each ``hub`` whose out-degree exceeds the average partition size, with its salt count."""
    avg_partition_size = links.rows // num_partitions + 1
    out_degrees = links.frame.groupBy("src").agg(F.expr("count(1) AS size"))
    return store(
        out_degrees.where(f"size > {avg_partition_size}").selectExpr(
            "src AS hub", f"CAST(ceil(4 * size / {avg_partition_size}) AS INT) AS salts"
        )
    )


@contextmanager
def open_links(links: Counted, cached: bool = True) -> Iterator[Links]:
    """Partition ``links`` once for repeated joins, salting the edges of hubs to reduce skew.

    A hub is a source with more edges than an average partition. There are fewer hubs than
    partitions, so the hub table is safe to broadcast.

    Spark does not reuse a shuffle downstream of a cached table. Pass ``cached=False`` if a round
    reads the result of a hop twice. The edges are then shuffled once per round.
    """
    hubs, partition_cols = None, ["src"]
    if not links.small:
        detected_hubs = find_hubs(
            links, limits.get_shuffle_partitions(links.frame.sparkSession)
        )
        if detected_hubs.rows:
            hubs = F.broadcast(detected_hubs.frame)
            partition_cols = ["src", "salt"]
            salted = links.frame.join(hubs, F.expr("src = hub"), "left").selectExpr(
                *links.frame.columns, "pmod(hash(dst), coalesce(salts, 1)) AS salt"
            )
            links = Counted(salted, links.rows)
    if not cached:
        yield Links(links.for_join(), hubs)
        return
    with pinned(links, *partition_cols) as table:
        yield Links(table, hubs)
