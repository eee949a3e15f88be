"""Skew-resistant row numbering, running aggregates and as-of joins over a global ordering.

A window partitioned by a key sends all rows for that key to one task. This module instead
range-partitions rows into buckets (``_slice``) on all ordering columns, so a hot key spans several
buckets. Each bucket is aggregated independently, then adjusted using summaries of the others. There
is one summary row per shuffle partition regardless of data size, so they are safe to broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkmatch.runtime import limits
from walkmatch.runtime.scratch import Counted, store

# An aggregate function (sum, min or max) and the SQL expression that it is applied to.
Aggregate = tuple[str, str]

_AGGREGATE_IDENTITY_SQL = {"sum": "0", "min": "NULL", "max": "NULL"}
_AGGREGATE_MERGE_SQL = {
    "sum": "{} + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_ROW_BITS = 33

# The sample used to compute bucket boundaries is the same size as in Spark's range partitioner.
_SAMPLE_PER_SLICE = 300
_LARGEST_SAMPLE = 3_000_000


def _preceding_window_sql(
    order_cols: Sequence[str], direction: str, partition_clause: str = ""
) -> str:
    ordering = ", ".join(f"{column} {direction}" for column in order_cols)
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"OVER ({partition_clause} ORDER BY {ordering} {frame})"


def add_row_numbers(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> Counted:
    """Add a zero-based row number as ``output_col``, ordered by ``order_cols`` ascending."""
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    bucketed = store(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            f"monotonically_increasing_id() % {2**_ROW_BITS} AS {output_col}",
        ),
        last_slice="max(_slice)",
    )
    if not bucketed.metrics["last_slice"]:
        return Counted(bucketed.frame.drop("_slice"), bucketed.rows)
    bucket_sizes = bucketed.frame.groupBy("_slice").agg(F.expr("count(1) AS size"))
    offsets = bucket_sizes.selectExpr(
        "_slice",
        f"coalesce(sum(size) {_preceding_window_sql(['_slice'], 'ASC')}, 0) AS _offset",
    )
    with_offsets = bucketed.frame.join(F.broadcast(offsets), "_slice", "left")
    return Counted(
        with_offsets.selectExpr(*df.columns, f"{output_col} + _offset AS {output_col}"),
        bucketed.rows,
    )


def _assign_range_buckets(
    df: DataFrame, order_cols: Sequence[str], size: int, num_buckets: int
) -> DataFrame:
    """Assign each row a ``_slice`` bucket by binary search over the quantiles of ``order_cols``.

    ``size`` is the approximate row count. Quantiles are sampled, which affects only bucket balance.
    """
    sort_key = F.struct(*order_cols)
    fraction = min(_SAMPLE_PER_SLICE * num_buckets, _LARGEST_SAMPLE, size) / max(
        size, 1
    )
    sample = df.sample(fraction, seed=0).select(sort_key.alias("key"))
    tiles = sample.selectExpr(
        "key", f"ntile({num_buckets}) OVER (ORDER BY key) AS tile"
    )
    lower_bounds = (
        tiles.where("tile > 1").groupBy("tile").agg(F.expr("min(key) AS key"))
    )
    boundaries = store(
        lower_bounds.selectExpr("sort_array(collect_list(key)) AS cuts")
    ).frame.scalar()
    bucketed = df.withColumn("_slice", F.lit(0))
    current_bucket = F.col("_slice")
    for bit in reversed(range(num_buckets.bit_length())):
        candidate = current_bucket + 2**bit
        meets_bound = F.get(boundaries, candidate - 1) <= sort_key
        bucketed = bucketed.withColumn(
            "_slice", F.when(meets_bound, candidate).otherwise(current_bucket)
        )
    return bucketed


def add_running_aggregates(
    df: DataFrame,
    order_cols: Sequence[str],
    before: Mapping[str, Aggregate] | None = None,
    after: Mapping[str, Aggregate] | None = None,
    size: int | None = None,
) -> DataFrame:
    """Add aggregates over all rows strictly ``before`` and strictly ``after`` each row.

    Both arguments map output column names to aggregates. An empty sum is 0. Rows that tie on
    ``order_cols`` share a bucket, so the last ordering column should be a tiebreaker.

    If ``df`` is deterministic and cheap to scan three times, pass its approximate row count as
    ``size``. It is then shuffled once, instead of being shuffled, materialized and shuffled again.
    """
    agg_specs = [
        (name, *aggregate, "ASC") for name, aggregate in (before or {}).items()
    ]
    agg_specs += [
        (name, *aggregate, "DESC") for name, aggregate in (after or {}).items()
    ]
    if size is None:
        stored = store(
            df.repartitionByRange(*order_cols).selectExpr(
                "*", "spark_partition_id() AS _slice"
            ),
            last_slice="max(_slice)",
        )
        bucketed = stored.frame
        num_buckets = (stored.metrics["last_slice"] or 0) + 1
    else:
        num_buckets = limits.get_shuffle_partitions(df.sparkSession)
        bucketed = _assign_range_buckets(df, order_cols, size, num_buckets)

    local_exprs = []
    summary_exprs = []
    offset_exprs = []
    merge_exprs = []
    for name, agg_func, value_sql, direction in agg_specs:
        window = _preceding_window_sql(order_cols, direction, "PARTITION BY _slice")
        local_exprs.append(
            f"coalesce({agg_func}({value_sql}) {window}, {_AGGREGATE_IDENTITY_SQL[agg_func]}) AS {name}"
        )
        summary_exprs.append(F.expr(f"{agg_func}({value_sql}) AS {name}"))
        offset_exprs.append(
            f"{agg_func}({name}) {_preceding_window_sql(['_slice'], direction)} AS _{name}"
        )
        merge_exprs.append(
            f"{_AGGREGATE_MERGE_SQL[agg_func].format(name, f'_{name}')} AS {name}"
        )

    local_aggs = bucketed.repartitionById(num_buckets, "_slice").selectExpr(
        "*", *local_exprs
    )
    if num_buckets == 1:
        return local_aggs.drop("_slice")
    offsets = (
        bucketed.groupBy("_slice")
        .agg(*summary_exprs)
        .selectExpr("_slice", *offset_exprs)
    )
    return local_aggs.join(F.broadcast(offsets), "_slice", "left").selectExpr(
        *df.columns, *merge_exprs
    )


def sweep_ranges(
    ranges: DataFrame,
    points: DataFrame,
    weight_cols: Sequence[str],
    by: Sequence[str],
    tie: str,
    size: int | None = None,
) -> DataFrame:
    """Sort range endpoints together with points and add running sums for :func:`count_in_ranges`.

    ``_side`` is -1 or 1 for an endpoint and 0 for a point. Each weight is summed over the preceding
    points, and a point retains its own weight as ``<weight>_own``. Ties between points are broken
    by the SQL expression ``tie``, retained as ``_tie``. Ties between endpoints are broken by the
    remaining range columns.
    """
    passthrough_cols = [
        column for column in ranges.columns if column not in ("low", "high")
    ]
    endpoints = ranges.selectExpr(
        *passthrough_cols, "stack(2, low, -1, high, 1) AS (position, _side)"
    )
    tagged_points = points.selectExpr(
        *by,
        "position",
        "0 AS _side",
        f"{tie} AS _tie",
        *[f"{w} AS {w}_own" for w in weight_cols],
    )
    return add_running_aggregates(
        endpoints.unionByName(tagged_points, allowMissingColumns=True),
        [
            *by,
            "position",
            "_side",
            "_tie",
            *[column for column in passthrough_cols if column not in by],
        ],
        before={weight: ("sum", f"{weight}_own") for weight in weight_cols},
        size=size,
    )


def compute_range_sums(
    sweep_df: DataFrame, group_cols: Sequence[str], weight_cols: Sequence[str]
) -> DataFrame:
    """Aggregate :func:`sweep_ranges` output into sums per range, identified by ``group_cols``."""
    range_sums = [F.expr(f"sum({w} * _side) AS {w}") for w in weight_cols]
    prefix_sums = [
        F.expr(f"sum({w}) FILTER (WHERE _side < 0) AS {w}_below") for w in weight_cols
    ]
    return (
        sweep_df.where("_side != 0").groupBy(*group_cols).agg(*range_sums, *prefix_sums)
    )


def count_in_ranges(
    ranges: DataFrame,
    points: DataFrame,
    weight_cols: Sequence[str],
    by: Sequence[str] = (),
    size: int | None = None,
) -> DataFrame:
    """Sum the weights of the points in each range without a range join.

    Range endpoints are sorted together with the points, and each result is the difference between
    the running sums at its two endpoints. This costs one sort, however many points a range holds.

    Args:
        ranges: distinct rows with inclusive bounds ``low`` and ``high``, both null for an empty
            range. Other columns pass through.
        points: rows with a non-null ``position``, the ``weight_cols`` and any tiebreaker columns.
        by: grouping columns on both sides; a range includes only points in the same group.
        size: approximate total count of endpoints and points; see :func:`add_running_aggregates`.

    Returns:
        ``ranges`` without its bounds, with each weight's sum and, as ``<weight>_below``, its sum
        over all points that precede the range when ordered by ``by`` and ``position``.
    """
    passthrough_cols = [
        column for column in ranges.columns if column not in ("low", "high")
    ]
    sweep_df = sweep_ranges(ranges, points, weight_cols, by, "hash(*)", size)
    return compute_range_sums(sweep_df, passthrough_cols, weight_cols)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    time_col: str,
    output_col: str,
    forward: bool = False,
) -> DataFrame:
    """Join each ``left`` row to the latest ``right`` row at or before it with the same ``on`` keys.

    With ``forward``, use the earliest row at or after it. Both sides must have a non-null
    ``time_col``. Ties are broken by the remaining ``right`` columns in column order, taking the
    highest values, or the lowest with ``forward``. The match is added as the struct ``output_col``,
    null if there is none. Exact duplicates cannot be split across tasks, so both sides should be
    deduplicated.
    """
    fields = [
        *on,
        time_col,
        *[column for column in right.columns if column not in (*on, time_col)],
    ]
    tagged_left = left.selectExpr("*", "0 AS _side", "hash(*) AS _tie")
    tagged_right = right.selectExpr(
        *on,
        time_col,
        f"{1 if forward else -1} AS _side",
        "hash(*) AS _tie",
        f"struct({', '.join(fields)}) AS _mark",
    )
    combined = tagged_left.unionByName(tagged_right, allowMissingColumns=True)
    order_cols = [*on, time_col, "_side", "_tie"]
    if forward:
        sweep_df = add_running_aggregates(
            combined, order_cols, after={output_col: ("min", "_mark")}
        )
    else:
        sweep_df = add_running_aggregates(
            combined, order_cols, before={output_col: ("max", "_mark")}
        )
    keys_match = (
        " AND ".join(f"{output_col}.{column} = {column}" for column in on) or "true"
    )
    return sweep_df.where("_side = 0").selectExpr(
        *left.columns, f"CASE WHEN {keys_match} THEN {output_col} END AS {output_col}"
    )
