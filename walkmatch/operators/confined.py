"""Task-local simulation of walks that are confined to a small region.

A trapped walker runs to the step limit, which with joins would cost one Spark job per step. A
*region* is a connected component of the subgraph that walkers can still reach, or the whole graph
of one site. If a region fits the task row limit, a single task simulates the remaining steps
instead. Disconnected components are separate regions, so the limit applies to each individually.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from walkmatch.operators.components import connected_components
from walkmatch.operators.paths import shortest_paths
from walkmatch.operators.sampling import Adjacency
from walkmatch.operators.stepping import LocalWalkSimulator
from walkmatch.operators.terrain import Hazards
from walkmatch.runtime import limits
from walkmatch.runtime.joins import lookup
from walkmatch.runtime.scratch import (
    Counted,
    Stored,
    store,
    store_and_release_intermediates,
)

_HAS_OUTCOME_SQL = "valuable AND n_matches > 0"
_NEEDS_SAMPLING_SQL = "n_valuable BETWEEN 1 AND n_matches - 1"


def _composite_key_sql(columns: Sequence[str]) -> str:
    """Return SQL that serializes any number of columns into a single string key."""
    return f"to_json(struct({', '.join(columns)}))" if columns else "''"


def _hash_key_sql(*columns: str) -> str:
    """Return SQL for the hash key of a vertex or graph. A collision only enlarges a region."""
    return f"xxhash64({', '.join(['0', *columns])})"


def _nest_fields(df: DataFrame, struct_name: str, *fields: str) -> DataFrame:
    """Select ``region`` and a struct of ``fields``, for a union with the other task inputs."""
    return df.selectExpr("region", f"struct({', '.join(fields)}) AS {struct_name}")


def _find_reachable_regions(
    walkers: DataFrame, adjacency: Adjacency, most_ids: int | None
) -> DataFrame:
    """Return the hash key (``name``) and ``region`` of each vertex reachable by ``walkers``."""
    src_key, dst_key, id_key = (
        _hash_key_sql(*adjacency.by, column) for column in ("src", "dst", "id")
    )
    edges = adjacency.slots.frame.selectExpr(
        f"{src_key} AS src", f"{dst_key} AS dst", "0 AS weight"
    )
    seeds = walkers.selectExpr(
        f"{id_key} AS id", "0 AS distance", "0L AS origin"
    ).distinct()
    paths = shortest_paths(Counted(edges, adjacency.slots.rows), seeds, most_ids)
    reachable = store(paths.selectExpr("id AS src"))
    components = connected_components(lookup(edges, reachable, "src", "semi"))
    labelled = reachable.frame.toDF("id").join(components, "id", "left")
    return labelled.selectExpr("id AS name", "coalesce(lowest, id) AS region")


@dataclass(frozen=True)
class Regions:
    """Walkers that are about to take ``step``, and the regions that they are confined to.

    Attributes:
        pieces: the output of ``_find_reachable_regions``. If None, each graph is one region.
    """

    walkers: Counted
    step: int
    adjacency: Adjacency
    hazards: Hazards | None
    pieces: Stored | None

    @classmethod
    def around(
        cls,
        walkers: Counted,
        step: int,
        adjacency: Adjacency,
        hazards: Hazards | None,
        most_ids: int | None = None,
    ) -> "Regions":
        """Build regions from whole graphs at step 0, and from reachable components afterwards.

        ``most_ids`` is passed to ``paths.shortest_paths``.
        """
        find_regions = partial(
            _find_reachable_regions, walkers.frame, adjacency, most_ids
        )
        return cls(
            walkers,
            step,
            adjacency,
            hazards,
            store_and_release_intermediates(find_regions) if step else None,
        )

    def located(self, df: DataFrame, vertex_column: str = "id") -> DataFrame:
        """Add the ``region`` of each row's vertex, dropping rows that are not in any region."""
        by = self.adjacency.by
        if not self.pieces:
            return df.selectExpr("*", f"{_hash_key_sql(*by)} AS region")
        keyed = df.selectExpr("*", f"{_hash_key_sql(*by, vertex_column)} AS name")
        return lookup(keyed, self.pieces, "name", "inner").drop("name")

    def _sizes(self) -> Iterator[DataFrame]:
        """Yield upper bounds on the rows that each vertex and walker adds to its region's task."""
        yield self.located(self.walkers.frame).selectExpr(
            "region", "1L AS size", "true AS walks"
        )
        yield self.located(self.adjacency.sources.frame).selectExpr(
            "region", "1 + degree", "false"
        )
        if self.hazards:
            hazard_vertices = self.located(
                self.hazards.vertices.frame.where(_HAS_OUTCOME_SQL)
            )
            yield hazard_vertices.selectExpr(
                "region", f"1 + IF({_NEEDS_SAMPLING_SQL}, n_matches, 0)", "false"
            )

    def split(self) -> tuple["Confined | None", Counted]:
        """Split walkers into those whose region fits the task row limit (or None) and the rest."""
        spark = self.walkers.frame.sparkSession
        max_task_rows = limits.get_max_task_rows(spark)
        sizes = reduce(DataFrame.union, self._sizes()).groupBy("region")
        totals = sizes.agg(
            F.expr("sum(size) AS size"), F.expr("count_if(walks) AS walkers")
        )
        regions = store(
            totals.selectExpr("*", f"size <= {max_task_rows} AND walkers > 0 AS fits"),
            fitting_rows="sum(IF(fits, size, 0))",
            others="count_if(NOT fits)",
            other_walkers="sum(IF(fits, 0, walkers))",
        )
        if not regions.metrics["fitting_rows"]:
            return None, self.walkers
        excluded_regions = Counted(
            regions.frame.where("NOT fits").select("region"), regions.metrics["others"]
        )
        num_tasks = max(
            ceil(regions.metrics["fitting_rows"] / max_task_rows),
            limits.get_shuffle_partitions(spark),
        )
        remaining_df = lookup(
            self.located(self.walkers.frame), excluded_regions, "region", "semi"
        ).drop("region")
        remaining_walkers = (
            store(remaining_df)
            if regions.metrics["other_walkers"]
            else Counted(remaining_df, 0)
        )
        return Confined(self, excluded_regions, num_tasks), remaining_walkers


@dataclass(frozen=True)
class Confined:
    """Walks in all ``regions`` except ``left_out``, hashed by region into ``tasks`` partitions."""

    regions: Regions
    left_out: Counted
    tasks: int

    def _rows(self, df: DataFrame, vertex_column: str = "id") -> DataFrame:
        with_region = self.regions.located(df, vertex_column)
        return (
            lookup(with_region, self.left_out, "region", "anti")
            if self.left_out.rows
            else with_region
        )

    @property
    def _carried(self) -> list[str]:
        return [
            name
            for name in self.regions.walkers.frame.columns
            if name not in ("step", "id")
        ]

    def _parts(self, max_step_sql: str) -> Iterator[DataFrame]:
        """Yield the task inputs: the walkers and the lookup tables needed to simulate them."""
        adjacency = self.regions.adjacency
        hazards = self.regions.hazards
        graph_key = f"{_composite_key_sql(adjacency.by)} AS graph"
        variant_key = f"{_composite_key_sql(hazards.by if hazards else ())} AS variant"
        walker_fields = (
            f"{_composite_key_sql(self._carried)} AS lane",
            f"{max_step_sql} AS cap",
            graph_key,
            variant_key,
        )
        passthrough_fields = [f"{name} AS carried_{name}" for name in self._carried]
        yield _nest_fields(
            self._rows(self.regions.walkers.frame),
            "walker",
            "id",
            *walker_fields,
            *passthrough_fields,
        )
        sources = self._rows(adjacency.sources.frame)
        yield _nest_fields(sources, "source", graph_key, "id", "first_slot", "degree")
        yield _nest_fields(
            self._rows(adjacency.slots.frame, "src"), "edge", "slot", "dst AS id"
        )
        if hazards:
            hazard_vertices = self._rows(hazards.vertices.frame.where(_HAS_OUTCOME_SQL))
            yield _nest_fields(
                hazard_vertices,
                "hazard",
                variant_key,
                "id",
                "first_match",
                "n_matches",
                "n_valuable",
            )
        if hazards and hazards.ranked:
            ranks_sql = (
                "explode(sequence(first_match, first_match + n_matches - 1)) AS rank"
            )
            candidates = hazard_vertices.where(_NEEDS_SAMPLING_SQL).selectExpr(
                "region", ranks_sql
            )
            non_valuable = hazards.ranked.frame.where("match_valuable IS NOT TRUE")
            candidates = lookup(
                candidates, Counted(non_valuable, hazards.ranked.rows), "rank", "semi"
            )
            yield _nest_fields(candidates, "decoy", "rank")

    def _finish(
        self,
        output_fn: Callable,
        output_ddl: str,
        max_step_sql: str,
        seed: int,
        stop_threshold: int,
    ) -> DataFrame:
        step = self.regions.step

        def simulate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if buffered := list(batches):
                yield from output_fn(
                    LocalWalkSimulator(
                        pa.Table.from_batches(buffered), step, seed, stop_threshold
                    )
                )

        inputs = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            self._parts(max_step_sql),
        )
        output_fields = StructType.fromDDL(output_ddl)
        schema = StructType([inputs.schema["walker"], *output_fields]).toNullable()
        results = (
            inputs.repartition(self.tasks, "region")
            .drop("region")
            .mapInArrow(simulate_partition, schema)
        )
        passthrough_fields = [
            f"walker.carried_{name} AS {name}" for name in self._carried
        ]
        return results.selectExpr(*passthrough_fields, *output_fields.names)

    def visits(self, max_step_sql: str, seed: int, stop_threshold: int) -> DataFrame:
        """Simulate the remaining visits, streamed in batches so long walks need little memory.

        Args:
            max_step_sql: SQL expression for a walker's last allowed step.
            stop_threshold: a walker stops voluntarily if its random stop draw is below this value.
        """
        output_ddl = "step int, id bigint, next_id bigint, stop_reason string"
        return self._finish(
            LocalWalkSimulator.visits, output_ddl, max_step_sql, seed, stop_threshold
        )

    def counts(self, max_step_sql: str, seed: int, stop_threshold: int) -> DataFrame:
        """Return per-task aggregates of :meth:`visits` for ``walks.MergingWalk.summary``."""
        output_ddl = "starts bigint, visits bigint, last_step int, successes bigint, failures bigint"
        return self._finish(
            LocalWalkSimulator.counts, output_ddl, max_step_sql, seed, stop_threshold
        )
