"""Key range predicates for data skipping on sorted Parquet tables.

Parquet stores min/max statistics for each column in each row group and page. A predicate made of a
few ranges is pushed down to the reader, which skips the data between them without decoding it. The
predicate only prunes the scan: the subsequent join still determines which rows match.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A bounding box: one pair of inclusive (lower, upper) bounds per integer column.
Box = tuple[tuple[int, int], ...]

_MAX_BOXES = 128
# Keys are first bucketed into a grid with this many cells along each leading column.
_GRID = (2048, 8)


def page_size_options(rows_per_page: int = 1024) -> dict[str, str]:
    """Return Parquet writer options that cap the rows per page, for page-level data skipping."""
    return {"parquet.page.row.count.limit": str(rows_per_page)}


def coalesce_boxes(boxes: Sequence[Box]) -> list[Box]:
    """Merge ``boxes`` into at most ``_MAX_BOXES`` bounding boxes, splitting at the widest gaps."""
    sorted_boxes = sorted(boxes)
    gaps = [
        [b[0] - a[1] for a, b in zip(*box_pair)] for box_pair in pairwise(sorted_boxes)
    ]
    widest_gap_indices = sorted(range(len(gaps)), key=gaps.__getitem__, reverse=True)[
        : _MAX_BOXES - 1
    ]
    split_points = [
        0,
        *sorted(i + 1 for i in widest_gap_indices if max(gaps[i]) > 1),
        len(sorted_boxes),
    ]
    return [
        tuple(
            (min(r[0] for r in ranges), max(r[1] for r in ranges))
            for ranges in zip(*sorted_boxes[start:end])
        )
        for start, end in pairwise(split_points)
        if start < end
    ]


def compute_bounding_boxes(
    df: DataFrame, *dimensions: str | tuple[str, str]
) -> list[Box]:
    """Compute at most ``_MAX_BOXES`` bounding boxes that cover ``df``, scanning it twice.

    Each dimension is an integer SQL expression or a (lower, upper) pair of them. Rows where any
    expression is null are ignored.
    """
    bounds = [(dim, dim) if isinstance(dim, str) else dim for dim in dimensions]
    aliased_bounds = [
        f"{bound} AS {prefix}{i}"
        for i, pair in enumerate(bounds)
        for prefix, bound in zip("ab", pair)
    ]
    keys = df.selectExpr(*aliased_bounds).dropna()
    min_max_aggs = [F.expr(f"struct(min(a{i}), max(b{i}))") for i in range(len(bounds))]
    global_bounds = keys.agg(*min_max_aggs).first()
    if global_bounds[0][0] is None:
        return []
    cell_exprs = [
        F.expr(f"a{i} DIV {(high - low) // num_cells + 1}")
        for i, ((low, high), num_cells) in enumerate(zip(global_bounds, _GRID))
    ]
    cell_bounds = keys.groupBy(*cell_exprs).agg(*min_max_aggs).collect()
    return coalesce_boxes(
        [tuple(map(tuple, row[len(cell_exprs) :])) for row in cell_bounds]
    )


def any_sql(conditions: Sequence[str]) -> str:
    """Combine SQL conditions with OR, using a balanced tree to limit expression depth."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    mid = len(conditions) // 2
    return f"({any_sql(conditions[:mid])} OR {any_sql(conditions[mid:])})"


def inside_boxes_sql(boxes: Sequence[Box], literal_formats: Mapping[str, str]) -> str:
    """Build a SQL predicate that matches rows inside any box, given a literal format per column."""

    def build_range_predicates(box: Box) -> list[str]:
        return [
            f"{column} >= {template.format(low)} AND {column} <= {template.format(high)}"
            for (column, template), (low, high) in zip(literal_formats.items(), box)
        ]

    return any_sql([" AND ".join(build_range_predicates(box)) for box in boxes])


def key_range_filter_sql(keys: DataFrame) -> str:
    """Build a SQL range predicate that selects a superset of the rows matching ``keys``.

    Only integer and timestamp columns are used. The table should be sorted by the first of them.
    """
    formats_by_type = {
        "int": ("{}", "{}"),
        "bigint": ("{}", "{}L"),
        "timestamp": ("unix_micros({})", "timestamp_micros({}L)"),
    }
    column_formats = {
        name: formats_by_type[dtype]
        for name, dtype in keys.dtypes
        if dtype in formats_by_type
    }
    if not column_formats:
        return "true"
    boxes = compute_bounding_boxes(
        keys,
        *[int_format.format(name) for name, (int_format, _) in column_formats.items()],
    )
    return inside_boxes_sql(
        boxes,
        {name: literal_format for name, (_, literal_format) in column_formats.items()},
    )
