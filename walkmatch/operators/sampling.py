"""Uniform, reproducible sampling of vertices, out-edges and matches.

Each sampler indexes its candidates once, so that a row's candidates form a contiguous index range.
Sampling then takes one random draw and one equi-join, regardless of the number of candidates.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkmatch.functions.draws import draw_sql, pick_sql
from walkmatch.operators.ordering import add_row_numbers
from walkmatch.runtime import limits
from walkmatch.runtime.joins import lookup, probe, sparse_lookup
from walkmatch.runtime.scratch import Counted, store
from walkmatch.settings import DEFAULT_SEED


@dataclass(frozen=True)
class Adjacency:
    """Edges indexed by source and target, so each vertex has a contiguous range of ``slot`` values.

    Attributes:
        slots: ``src, dst, slot``, one row per edge. A hub's slots span many partitions.
        sources: ``id, first_slot, degree``, one row per vertex with outgoing edges.
        by: columns in both tables that identify the graph. Slots are unique across graphs.
    """

    slots: Counted
    sources: Counted
    by: tuple[str, ...]

    @classmethod
    def build(cls, edges: DataFrame, by: Sequence[str] = ()) -> "Adjacency":
        """Index ``edges``. An extra column such as ``seq`` lets parallel edges span partitions too."""
        keys = [*by, "src", "dst"]
        slots = add_row_numbers(
            edges, [*keys, *[c for c in edges.columns if c not in keys]], "slot"
        )
        slot_ranges = slots.frame.groupBy(*by, F.expr("src AS id")).agg(
            F.expr("min(slot) AS first_slot"), F.expr("count(1) AS degree")
        )
        return cls(
            Counted(slots.frame.select(*keys, "slot"), slots.rows),
            store(slot_ranges),
            tuple(by),
        )

    def pages(self, declared: DataFrame, page_size: int) -> DataFrame:
        """Paginate each id's targets, sorted ascending, into arrays of at most ``page_size``.

        A sink gets one empty page, whether it is ``declared`` or appears only as an edge target.
        """
        keys, slots = [*self.by, "id"], self.slots.frame
        endpoints = slots.selectExpr(
            *self.by, "stack(2, src, dst, slot, dst, NULL, NULL) AS (id, target, slot)"
        )
        vertex_rows = endpoints.unionByName(
            declared.select(keys), allowMissingColumns=True
        )
        paged = lookup(vertex_rows, self.sources, keys).selectExpr(
            "*", f"coalesce((slot - first_slot) DIV {int(page_size)}, 0) AS page"
        )
        return (
            paged.where("slot IS NOT NULL OR degree IS NULL")
            .groupBy(*keys, "page")
            .agg(
                F.expr("sort_array(collect_list(target)) AS neighbors"),
                F.expr("coalesce(max(degree), 0) AS out_degree"),
            )
        )


@dataclass(frozen=True)
class VertexIndex:
    """Distinct ids numbered in ascending order.

    Attributes:
        ids: each ``id`` and its row ``number``.
        groups: one row per graph, with its ``first`` row number and its ``size``.
    """

    ids: Counted
    groups: Counted
    by: tuple[str, ...]

    @classmethod
    def build(cls, vertices: DataFrame, by: Sequence[str] = ()) -> "VertexIndex":
        """Index the distinct ids of ``vertices``. Duplicates do not add sampling weight."""
        ids = add_row_numbers(
            vertices.select(*by, "id").distinct(), [*by, "id"], "number"
        )
        if not by:
            single_group = vertices.sparkSession.sql(
                f"SELECT 0L AS first, {ids.rows}L AS size"
            )
            return cls(ids, Counted(single_group, 1), ())
        range_aggs = F.expr("min(number) AS first"), F.expr("count(1) AS size")
        return cls(ids, store(ids.frame.groupBy(*by).agg(*range_aggs)), tuple(by))

    def sample(self, num_samples: int, seed: int = DEFAULT_SEED) -> Counted:
        """Sample exactly ``num_samples`` ids per graph, uniformly and with replacement.

        Each row has a zero-based ``walker`` index, the sampled ``id`` and the ``size`` of its graph.
        """
        spark = self.ids.frame.sparkSession
        num_samples = int(num_samples) if self.ids.rows else 0
        if self.by:
            groups = self.groups.frame.repartition(
                limits.get_shuffle_partitions(spark), *self.by
            )
            walkers = groups.selectExpr(
                "*", f"explode(sequence(0L, {num_samples})) AS walker"
            )
            walkers = walkers.where(f"walker < {num_samples}")
        else:
            walkers = spark.range(num_samples)
            walkers = walkers.selectExpr(
                "id AS walker", "0L AS first", f"{self.ids.rows}L AS size"
            )
        index_sql = pick_sql(draw_sql(seed, "seed", "walker", "0"), "first", "size")
        sampled_indices = walkers.selectExpr("walker", "size", f"{index_sql} AS number")
        total_samples = num_samples * self.groups.rows
        samples = probe(Counted(sampled_indices, total_samples), self.ids, "number")
        return Counted(samples.select(*self.by, "walker", "id", "size"), total_samples)


def sample_neighbor(table: Counted, adjacency: Adjacency, random_sql: str) -> DataFrame:
    """Add ``out_degree`` and ``next_id``: the target of a random out-edge, or ``id`` if there is none.

    ``random_sql`` is the SQL expression for the random draw. Parallel edges add sampling weight.
    """
    with_slot_ranges = probe(table, adjacency.sources, [*adjacency.by, "id"])
    sampled_slots = with_slot_ranges.selectExpr(
        "*", f"{pick_sql(random_sql, 'first_slot', 'degree')} AS slot"
    )
    targets = Counted(adjacency.slots.frame.select("slot", "dst"), adjacency.slots.rows)
    return probe(
        Counted(sampled_slots, table.rows), targets, "slot", sparse_lookup
    ).selectExpr(
        *table.frame.columns,
        "coalesce(degree, 0) AS out_degree",
        "coalesce(dst, id) AS next_id",
    )


def sample_match(
    table: Counted, ranked_baseline: Counted, random_sql: str
) -> DataFrame:
    """Add ``match_id`` and ``match_valuable`` from a uniformly sampled match, or nulls if none exists.

    Args:
        table: rows with ``first_match`` and ``n_matches`` from ``matching.index_matches``.
        ranked_baseline: the ranked baseline from the same index.
        random_sql: SQL expression for the random draw that selects the match.
    """
    sampled_ranks = table.frame.selectExpr(
        "*", f"{pick_sql(random_sql, 'first_match', 'n_matches')} AS rank"
    )
    matched = probe(
        Counted(sampled_ranks, table.rows), ranked_baseline, "rank", sparse_lookup
    )
    return matched.select(*table.frame.columns, "match_id", "match_valuable")
