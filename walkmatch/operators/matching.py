"""Match machines across snapshots by their stored value.

Inputs are vertex tables: one row per ``id`` with ``stored_value`` and ``valuable``. Only
:func:`similarity_join` enumerates all matching pairs, because they are its output. The other
operators are sort-based, so skew adds no cost even if a third of all machines share one value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkmatch.functions.similarity import (
    band_cells_sql,
    cell_sql,
    double_sql,
    is_finite_sql,
    score_sql,
    tolerance_sql,
    with_band,
)
from walkmatch.operators.ordering import (
    count_in_ranges,
    add_running_aggregates,
    compute_range_sums,
    sweep_ranges,
)
from walkmatch.runtime.joins import lookup
from walkmatch.runtime.scratch import Counted, store, store_and_release_intermediates
from walkmatch.settings import DEFAULT_THRESHOLD

HAS_FINITE_VALUE = is_finite_sql("stored_value")

# Cells with more right-side rows than this are salted across multiple join keys.
_ROWS_PER_SALT = 128
_MAX_SALTS = 2**16

_COUNT_COLUMNS = ("n_matches", "n_valuable")


def similarity_join(
    left: DataFrame,
    right: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    how: str = "inner",
) -> DataFrame:
    """Return all pairs of ``left`` and ``right`` vertices that score strictly above ``threshold``.

    Uses an equi-join on grid cells of the value, with skewed cells salted. The result has the
    columns of ``left``, those of ``right`` prefixed with ``match_``, and ``score``. With
    ``how="left"``, unmatched left vertices are kept with null match columns.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    column_mapping = {column: f"match_{column}" for column in right.columns}
    targets = right.where(HAS_FINITE_VALUE).withColumnsRenamed(column_mapping)
    targets = targets.selectExpr(
        "*", f"{cell_sql('match_stored_value', threshold)} AS _cell"
    )
    bands = with_band(
        left.where(HAS_FINITE_VALUE), "stored_value", tolerance_sql(threshold), "_"
    )
    probes = bands.selectExpr(
        "*", f"explode({band_cells_sql(threshold, '_')}) AS _cell"
    )

    salt_count_sql = (
        f"CAST(least(ceil(count(1) / {_ROWS_PER_SALT}), {_MAX_SALTS}) AS INT) AS _salts"
    )
    skewed_cells = store(
        targets.groupBy("_cell").agg(F.expr(salt_count_sql)).where("_salts > 1")
    )
    join_keys = ["_cell"]
    if skewed_cells.rows:
        join_keys.append("_salt")
        targets = lookup(targets, skewed_cells, "_cell").selectExpr(
            *targets.columns, "pmod(hash(match_id), coalesce(_salts, 1)) AS _salt"
        )
        probes = lookup(probes, skewed_cells, "_cell").selectExpr(
            *probes.columns, "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
        )
        targets = targets.hint("merge")

    matched = probes.join(targets, join_keys).where(
        "match_stored_value BETWEEN _low AND _high"
    )
    score_expr = f"{score_sql('stored_value', 'match_stored_value')} AS score"
    pairs = matched.selectExpr(*left.columns, *column_mapping.values(), score_expr)
    if how == "inner":
        return pairs
    unmatched = find_nearest_match(left, right).where(
        f"(score > {double_sql(threshold)}) IS NOT TRUE"
    )
    return pairs.unionByName(unmatched.select(*left.columns), allowMissingColumns=True)


def explode_thresholds_sql(thresholds: Sequence[float]) -> str:
    """Return SQL that generates one row per distinct ``threshold``, with its ``tolerance``."""
    structs = ", ".join(
        f"named_struct('threshold', {double_sql(t)}, 'tolerance', {tolerance_sql(t)})"
        for t in dict.fromkeys(thresholds)
    )
    return f"inline(array({structs}))"


def _vertices_to_points(vertices: DataFrame, by: Sequence[str]) -> DataFrame:
    return vertices.where(HAS_FINITE_VALUE).selectExpr(
        *by,
        "id",
        "stored_value AS position",
        "1 AS n_matches",
        "IF(valuable, 1, 0) AS n_valuable",
    )


def count_within_tolerance(
    left: DataFrame,
    right: DataFrame,
    tolerance: str = "tolerance",
    by: Sequence[str] = (),
    size: int | None = None,
) -> DataFrame:
    """Like :func:`count_matches`, but with a ``tolerance_sql`` expression or ``tolerance`` column.

    ``size`` is passed to ``count_in_ranges``: two per ``left`` row plus one per ``right`` row.
    """
    bands = with_band(left, "stored_value", tolerance).drop("tolerance")
    counts = count_in_ranges(
        bands, _vertices_to_points(right, by), _COUNT_COLUMNS, by, size
    )
    return counts.drop("n_matches_below", "n_valuable_below")


def count_matches(
    left: DataFrame,
    right: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the ``right`` vertices that match each distinct ``left`` row on ``stored_value``.

    Adds ``n_matches`` for all matches and ``n_valuable`` for the valuable ones.
    """
    return count_within_tolerance(left, right, tolerance_sql(threshold), by)


def index_matches(
    left: DataFrame,
    right: DataFrame,
    thresholds: Sequence[float],
    by: Sequence[str] = (),
) -> tuple[Counted, Counted]:
    """Build an index for sampling matches, using a single sort of both sides.

    Returns:
        First, the :func:`count_matches` result per ``left`` row and ``threshold``, without
        ``stored_value``. Its matches are the ``n_matches`` consecutive ranks from ``first_match``.
        Second, ``rank, match_id, match_valuable`` per ``right`` vertex, ranked by value, then id.
    """
    per_threshold = left.selectExpr("*", explode_thresholds_sql(thresholds))
    bands = with_band(per_threshold, "stored_value", "tolerance").drop(
        "tolerance", "stored_value"
    )
    prefix_sums = store_and_release_intermediates(
        lambda: sweep_ranges(
            bands, _vertices_to_points(right, by), _COUNT_COLUMNS, by, tie="id"
        ),
        points="count_if(_side = 0)",
    )
    ranked = prefix_sums.frame.where("_side = 0").selectExpr(
        "n_matches AS rank", "_tie AS match_id", "n_valuable_own = 1 AS match_valuable"
    )
    counts = compute_range_sums(
        prefix_sums.frame, bands.drop("low", "high").columns, _COUNT_COLUMNS
    )
    counts = counts.withColumnRenamed("n_matches_below", "first_match").drop(
        "n_valuable_below"
    )
    return store(counts), Counted(ranked, prefix_sums.metrics["points"])


def reconcile(
    observed: DataFrame, baseline: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Classify each valuable observed vertex by the fraction of its matches that are valuable."""
    valuable_observed = observed.where("valuable").select("id", "stored_value")
    return count_matches(valuable_observed, baseline, threshold).selectExpr(
        "id",
        "n_matches",
        "n_valuable",
        "try_divide(n_matches - n_valuable, n_matches) AS failure_chance",
        """CASE WHEN n_matches = 0 THEN 'unmatched'
                WHEN n_valuable = n_matches THEN 'confirmed'
                WHEN n_valuable = 0 THEN 'refuted'
                ELSE 'ambiguous' END AS verdict""",
    )


def sweep_thresholds(
    observed: DataFrame, baseline: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Return one row per threshold with counts of pairs and of unmatched and ambiguous vertices.

    Values and thresholds that cannot match are excluded from the sort and counted as unmatched.
    """
    thresholds_sql = explode_thresholds_sql(thresholds)
    per_value = observed.groupBy("stored_value").agg(F.expr("count(1) AS vertices"))
    value_counts = store(per_value, vertices="sum(vertices)")
    baseline_values = store(baseline.select("id", "stored_value", "valuable"))
    per_threshold = value_counts.frame.where(HAS_FINITE_VALUE).selectExpr(
        "*", thresholds_sql
    )
    size = 2 * len(set(thresholds)) * value_counts.rows + baseline_values.rows
    counts = count_within_tolerance(
        per_threshold.where("tolerance.radius IS NOT NULL"),
        baseline_values.frame,
        size=size,
    )
    zero_counts = observed.sparkSession.sql(
        f"SELECT {thresholds_sql}, 0L AS vertices, 0L AS n_matches"
    )
    total_vertices = value_counts.metrics["vertices"] or 0
    return (
        counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("threshold")
        .agg(
            F.expr("sum(n_matches * vertices) AS pairs"),
            F.expr(
                f"{total_vertices}L - sum(IF(n_matches > 0, vertices, 0)) AS unmatched"
            ),
            F.expr("sum(IF(n_matches = 1, vertices, 0)) AS single"),
            F.expr("sum(IF(n_matches > 1, vertices, 0)) AS ambiguous"),
            F.expr("max(n_matches) AS max_matches"),
        )
    )


def _deduplicate_by_value(vertices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep the lowest id per distinct finite value, and add the row as the struct ``_holder``."""
    deduplicated = (
        vertices.where(HAS_FINITE_VALUE)
        .groupBy(*by, "stored_value")
        .agg(F.expr("min(id) AS id"))
    )
    return deduplicated.selectExpr("*", "struct(*) AS _holder")


def _nearest_candidate_sql(below: str, above: str) -> str:
    """Return SQL for the candidate struct closer to ``stored_value``. Ties go to ``below``."""
    return f"""CASE WHEN {above}.stored_value - stored_value < stored_value - {below}.stored_value
                    THEN {above} ELSE coalesce({below}, {above}) END"""


def find_nearest_match(
    left: DataFrame, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``match_id`` and ``score`` for the ``right`` vertex nearest in value, at any distance.

    Ties go to the lower value and then the lowest id. Only vertices with equal ``by`` keys are
    compared. Both columns are null if there is no candidate.
    """
    combined = left.unionByName(
        _deduplicate_by_value(right, by), allowMissingColumns=True
    )
    with_candidates = add_running_aggregates(
        combined.selectExpr("*", "_holder IS NULL AS _asks"),
        [*by, "stored_value", "_asks", "id"],
        before={"below": ("max", "_holder")},
        after={"above": ("min", "_holder")},
    )

    def valid_candidate_sql(side: str) -> str:
        conditions = [
            HAS_FINITE_VALUE,
            *[f"{side}.{column} <=> {column}" for column in by],
        ]
        return f"CASE WHEN {' AND '.join(conditions)} THEN {side} END AS {side}"

    return (
        with_candidates.where("_asks")
        .selectExpr(
            *left.columns, valid_candidate_sql("below"), valid_candidate_sql("above")
        )
        .selectExpr(
            *left.columns, f"{_nearest_candidate_sql('below', 'above')} AS nearest"
        )
        .selectExpr(
            *left.columns,
            "nearest.id AS match_id",
            f"{score_sql('stored_value', 'nearest.stored_value')} AS score",
        )
    )


def find_mutual_matches(
    left: DataFrame, right: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the mutual nearest neighbours ``id, match_id`` that score above ``threshold``.

    One sort of both sides finds each value's nearest match. A pair that appears twice is mutual.
    """
    left_values = _deduplicate_by_value(left).selectExpr("*", "true AS is_left")
    right_values = _deduplicate_by_value(right).selectExpr("*", "false AS is_left")
    left_candidate = "IF(is_left, _holder, NULL)"
    right_candidate = "IF(is_left, NULL, _holder)"
    with_candidates = add_running_aggregates(
        left_values.unionByName(right_values),
        ["stored_value", "is_left"],
        before={
            "left_below": ("max", left_candidate),
            "right_below": ("max", right_candidate),
        },
        after={
            "left_above": ("min", left_candidate),
            "right_above": ("min", right_candidate),
        },
    )
    nearest_pairs = with_candidates.selectExpr(
        f"IF(is_left, _holder, {_nearest_candidate_sql('left_below', 'left_above')}) AS a",
        f"IF(is_left, {_nearest_candidate_sql('right_below', 'right_above')}, _holder) AS b",
    ).selectExpr(
        "a.id AS id",
        "b.id AS match_id",
        f"{score_sql('a.stored_value', 'b.stored_value')} AS score",
    )
    pair_counts = nearest_pairs.groupBy("id", "match_id").agg(
        F.expr("max(score) AS score"), F.expr("count(1) AS named")
    )
    return pair_counts.where(f"named = 2 AND score > {double_sql(threshold)}").drop(
        "named"
    )


def group_similar_vertices(
    vertices: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Group transitively matching vertices and flag groups with ``mixed`` values of ``valuable``.

    This is a gaps-and-islands problem: in value order, a group ends exactly where two adjacent rows
    do not match, so a running count of those gaps identifies groups of any size.
    """
    sort_columns = ["stored_value", "id"]
    finite_vertices = vertices.where(HAS_FINITE_VALUE).select(*sort_columns, "valuable")
    matches_previous_sql = (
        f"{score_sql('previous', 'stored_value')} > {double_sql(threshold)}"
    )
    gaps = add_running_aggregates(
        finite_vertices, sort_columns, before={"previous": ("max", "stored_value")}
    ).selectExpr(*sort_columns, "valuable", f"IF({matches_previous_sql}, 0, 1) AS gap")
    members = add_running_aggregates(
        gaps, sort_columns, before={"gaps": ("sum", "gap")}
    ).selectExpr("id", "valuable", "gaps + gap AS chain")
    groups = members.groupBy("chain").agg(
        F.expr("min(id) AS group_id"),
        F.expr("count(1) AS group_size"),
        F.expr("min(valuable) != max(valuable) AS mixed"),
    )
    singletons = vertices.where(f"{HAS_FINITE_VALUE} IS NOT TRUE").selectExpr(
        "id", "id AS group_id", "1L AS group_size", "false AS mixed"
    )
    return (
        lookup(members, groups, "chain")
        .select(*singletons.columns)
        .unionByName(singletons)
    )
