"""The similarity score ``1 - |b - a|`` and the exact range (band) of values matching a value.

Whether two values match depends on floating-point rounding: at threshold 0.999, 0.01 and 0.011
do not. However, the score is non-increasing in distance, so a value's matches form one closed
interval of doubles. Computing its exact bounds reduces matching to counting over sorted values.
"""

import math
import struct
import sys
from bisect import bisect_left

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# c + |c| * _NEXT_FLOAT_FACTOR + _MIN_POSITIVE_DOUBLE is the next double after c (Rump, Zimmermann,
# Boldo and Melquiond, BIT Numerical Mathematics 49, 2009).
_NEXT_FLOAT_FACTOR = 2.0**-53 * (1 + 2.0**-52)
_MIN_POSITIVE_DOUBLE = math.ulp(0.0)
_MAX_DOUBLE = sys.float_info.max
_INFINITY_BITS = 0x7FF0000000000000

# Grid cells are more than twice as wide as a band, so a band overlaps at most two cells, even when
# dividing a very large value by the width loses precision.
_CELL_WIDTH_IN_RADII = 4.5


def double_sql(value: float | None) -> str:
    """Return a SQL literal that represents this double exactly."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def is_finite_sql(value: str) -> str:
    """Return a SQL predicate that is true only if ``value`` is not null, NaN or infinite."""
    return f"({value} BETWEEN {double_sql(-_MAX_DOUBLE)} AND {double_sql(_MAX_DOUBLE)})"


def score_sql(a: str, b: str) -> str:
    """Return SQL for the similarity score of two values.

    The score is at most 1, is not clamped, and is null unless both values are finite.
    """
    return f"CASE WHEN {is_finite_sql(a)} AND {is_finite_sql(b)} THEN 1D - abs({b} - {a}) END"


def similarity_score(a: str, b: str) -> Column:
    """Return :func:`score_sql` for two columns as a Column."""
    return F.expr(score_sql(a, b))


def match_radius(threshold: float, inclusive: bool = False) -> float | None:
    """Return the largest computed distance whose score passes ``threshold``, or None if 0 fails."""
    if math.isnan(threshold):
        raise ValueError("threshold must be a number")

    def bits_to_double(bits: int) -> float:
        return struct.unpack("<d", struct.pack("<q", bits))[0]

    def fails_threshold(bits: int) -> bool:
        score = 1.0 - bits_to_double(bits)
        return score < threshold if inclusive else score <= threshold

    first_failing_bits = bisect_left(
        range(_INFINITY_BITS + 1), True, key=fails_threshold
    )
    return bits_to_double(first_failing_bits - 1) if first_failing_bits else None


def tolerance_sql(threshold: float, inclusive: bool = False) -> str:
    """Return SQL for the tolerance struct that :func:`with_band` uses to apply ``threshold``.

    A difference of up to ``radius + slack`` still rounds to ``radius``.
    """
    radius = match_radius(threshold, inclusive)
    slack = None if radius is None else math.ulp(radius) / 2
    return f"named_struct('radius', {double_sql(radius)}, 'slack', {double_sql(slack)})"


def _upper_bound_sql(value: str, estimate: str) -> str:
    """Return SQL for the exact upper bound of the band around ``value``.

    This is the largest double near ``estimate`` whose computed distance is at most ``_radius``.
    """

    def adjacent_double_sql(x: str, sign: str) -> str:
        return f"({x} {sign} (abs({x}) * {double_sql(_NEXT_FLOAT_FACTOR)} + {double_sql(_MIN_POSITIVE_DOUBLE)}))"

    predecessor = adjacent_double_sql(estimate, "-")
    candidates = [
        adjacent_double_sql(estimate, "+"),
        estimate,
        predecessor,
        adjacent_double_sql(predecessor, "-"),
    ]
    cases = " ".join(f"WHEN {x} - {value} <= _radius THEN {x}" for x in candidates)
    return f"CASE {cases} END"


def with_band(df: DataFrame, value: str, tolerance: str, prefix: str = "") -> DataFrame:
    """Add ``low`` and ``high``, the exact inclusive bounds of the finite values matching ``value``.

    Both are null if nothing can match. ``tolerance`` is the result of :func:`tolerance_sql`, or
    the name of a column of such structs for per-row thresholds.
    """

    def estimate_bound_sql(center: str) -> str:
        bound = f"least({center} + {tolerance}.radius + {tolerance}.slack, {double_sql(_MAX_DOUBLE)})"
        return f"CASE WHEN {is_finite_sql(value)} THEN {bound} END"

    with_estimates = df.selectExpr(
        "*",
        f"{tolerance}.radius AS _radius",
        f"{estimate_bound_sql(value)} AS _up",
        f"{estimate_bound_sql(f'-{value}')} AS _down",
    )
    return with_estimates.selectExpr(
        *df.columns,
        f"-({_upper_bound_sql(f'(-{value})', '_down')}) AS {prefix}low",
        f"{_upper_bound_sql(value, '_up')} AS {prefix}high",
    )


def cell_sql(value: str, threshold: float) -> str:
    """Return SQL for the grid cell of a value.

    Cell ids are doubles so that very large values do not collapse into a single cell.
    """
    width = min(_CELL_WIDTH_IN_RADII * (match_radius(threshold) or 1.0), _MAX_DOUBLE)
    return (
        "0D" if width == _MAX_DOUBLE else f"(rint({value} / {double_sql(width)}) + 0D)"
    )


def band_cells_sql(threshold: float, prefix: str = "") -> str:
    """Return SQL for an array of the one or two cells that a :func:`with_band` band overlaps."""
    low = cell_sql(f"{prefix}low", threshold)
    high = cell_sql(f"{prefix}high", threshold)
    return f"IF({low} = {high}, array({low}), array({low}, {high}))"
