"""Match observed edges to baseline edges by their endpoint values.

This is a 2D range count. A baseline edge is a point (source value, target value). An observed edge
is a rectangle formed by the tolerance bands of its endpoints, and its support is the number of
points inside. The plane is partitioned into grid cells. Sparse cells use a direct join, while dense
cells use a sort-based count, so the cost never grows with the product of the two input sizes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkmatch.functions.similarity import (
    band_cells_sql,
    cell_sql,
    tolerance_sql,
    with_band,
)
from walkmatch.operators.matching import HAS_FINITE_VALUE
from walkmatch.operators.ordering import count_in_ranges, add_row_numbers
from walkmatch.runtime.joins import lookup
from walkmatch.runtime.scratch import store, store_all
from walkmatch.settings import DEFAULT_THRESHOLD

SPARSE_CELL_POINTS = 512

_CELL_COLUMNS = ["x_cell", "y_cell"]


def _join_endpoints(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Inner-join distinct edges to their source (``x_...``) and target (``y_...``) vertices."""
    pairs = edges.select("src", "dst").distinct()
    for endpoint, axis in (("src", "x"), ("dst", "y")):
        names = [
            endpoint if column == "id" else f"{axis}_{column}"
            for column in vertices.columns
        ]
        pairs = lookup(pairs, vertices.toDF(*names), endpoint, "inner")
    return pairs


def _edges_to_points(
    edges: DataFrame, vertices: DataFrame, threshold: float
) -> DataFrame:
    """Return each distinct point ``x, y`` with its grid cell and edge count (``support``)."""
    endpoints = _join_endpoints(
        edges, vertices.where(HAS_FINITE_VALUE).select("id", "stored_value")
    )
    values = endpoints.selectExpr("x_stored_value AS x", "y_stored_value AS y")
    points = values.groupBy("x", "y").agg(F.expr("count(1) AS support"))
    return points.selectExpr(
        "*", *[f"{cell_sql(axis, threshold)} AS {axis}_cell" for axis in "xy"]
    )


def _edges_to_rectangles(
    edges: DataFrame, vertices: DataFrame, threshold: float
) -> DataFrame:
    """Return each edge with the tolerance bands of both endpoints."""
    bands = with_band(
        vertices.where(HAS_FINITE_VALUE), "stored_value", tolerance_sql(threshold)
    )
    return _join_endpoints(edges, bands.select("id", "low", "high"))


def _explode_to_cells(rectangles: DataFrame, threshold: float) -> DataFrame:
    """Explode each rectangle into one row per overlapping grid cell (at most four)."""
    for prefix in ("x_", "y_"):
        cells = band_cells_sql(threshold, prefix)
        rectangles = rectangles.selectExpr("*", f"explode({cells}) AS {prefix}cell")
    return rectangles


def _count_by_sorting(
    rectangles: DataFrame, points: DataFrame, max_cell_size: int
) -> DataFrame:
    """Compute partial ``support`` counts for each rectangle, using O(n log n) rows.

    With points numbered by cell and x, a rectangle's x-range is a contiguous range of row numbers.
    Its dyadic decomposition has at most two aligned blocks of each size 1, 2, 4 and so on, which
    leaves a 1D range count on y within each block.
    """
    levels_sql = f"explode(sequence(0, {max_cell_size.bit_length() - 1})) AS level"
    ordered = add_row_numbers(points, [*_CELL_COLUMNS, "x", "y"], "number").frame
    block_points = ordered.selectExpr("*", levels_sql).selectExpr(
        "level",
        "shiftright(number, level) AS block",
        "y AS position",
        "support",
        "number",
    )
    row_ranges = count_in_ranges(
        rectangles.selectExpr(
            "src",
            "dst",
            *_CELL_COLUMNS,
            "y_low",
            "y_high",
            "x_low AS low",
            "x_high AS high",
        ),
        points.selectExpr(*_CELL_COLUMNS, "x AS position", "y", "1 AS run"),
        ["run"],
        by=_CELL_COLUMNS,
    )
    per_level = row_ranges.where("run > 0").selectExpr("*", levels_sql)
    block_bounds = per_level.selectExpr(
        "*",
        "shiftright(run_below - 1, level) + 1 AS first_block",
        "shiftright(run_below + run, level) - 1 AS last_block",
    )
    boundary_blocks_sql = """array_compact(array(IF(first_block % 2 = 1, first_block, NULL),
                                      IF(last_block % 2 = 0, last_block, NULL)))"""
    block_queries = block_bounds.where("first_block <= last_block").selectExpr(
        "src",
        "dst",
        "level",
        f"explode({boundary_blocks_sql}) AS block",
        "y_low AS low",
        "y_high AS high",
    )
    return count_in_ranges(
        block_queries, block_points, ["support"], by=["level", "block"]
    )


def confirm_edges(
    observed: DataFrame,
    observed_edges: DataFrame,
    baseline: DataFrame,
    baseline_edges: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    sparse_cell_points: int = SPARSE_CELL_POINTS,
) -> DataFrame:
    """Return one row per distinct observed ``src, dst`` with its support in the baseline.

    ``support`` counts the distinct baseline edges that match both endpoints by value.
    ``same_ids`` indicates whether the baseline has an edge with the same endpoint ids.
    """
    points, rectangles = store_all(
        _edges_to_points(baseline_edges, baseline, threshold),
        _edges_to_rectangles(observed_edges, observed, threshold),
    )
    rectangles = _explode_to_cells(rectangles, threshold)
    cell_sizes = points.groupBy(*_CELL_COLUMNS).agg(F.expr("count(1) AS size"))
    dense_cells = store(
        cell_sizes.where(f"size > {sparse_cell_points}"), largest="max(size)"
    )

    sparse_points = (
        lookup(points, dense_cells, _CELL_COLUMNS, "anti")
        if dense_cells.rows
        else points
    )
    in_bounds_sql = "x BETWEEN x_low AND x_high AND y BETWEEN y_low AND y_high"
    partial_counts = (
        rectangles.join(sparse_points, _CELL_COLUMNS)
        .where(in_bounds_sql)
        .select("src", "dst", "support")
    )
    if dense_cells.rows:
        dense_counts = _count_by_sorting(
            lookup(rectangles, dense_cells, _CELL_COLUMNS, "semi"),
            lookup(points, dense_cells, _CELL_COLUMNS, "semi"),
            dense_cells.metrics["largest"],
        )
        partial_counts = partial_counts.unionByName(
            dense_counts.select("src", "dst", "support")
        )

    for edges, side in ((observed_edges, "observed"), (baseline_edges, "baseline")):
        flagged = edges.selectExpr("src", "dst", f"true AS in_{side}")
        partial_counts = partial_counts.unionByName(flagged, allowMissingColumns=True)
    totals = partial_counts.groupBy("src", "dst").agg(
        F.expr("coalesce(sum(support), 0) AS support"),
        F.expr("count(in_baseline) > 0 AS same_ids"),
        F.expr("count(in_observed) > 0 AS in_observed"),
    )
    return totals.where("in_observed").drop("in_observed")
