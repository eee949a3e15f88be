"""Resample sources to target mixture weights by entropy balancing (Hainmueller, 2012).

Every document starts with a sampling rate of 1. Among the rates up to ``max_copies`` that meet each
source's target word count, those that minimise relative entropy to the initial rates are
exponential tilts, ``min(max_copies, exp(tilt * size))``, with one multiplier per source. The
multipliers minimise a convex dual whose gradient and curvature are sums over the corpus. Rates are
then rounded to integer copy counts in a way that preserves those sums.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walkmatch.llm.columns import (
    named,
    make_temp_column_name,
    sanitize_text,
    word_count,
)
from walkmatch.llm.words import GOLDEN_RATIO_64, mix
from walkmatch.operators.ordering import add_row_numbers
from walkmatch.runtime.joins import lookup
from walkmatch.runtime.scratch import Stored, store, store_and_release_intermediates

Weights = Mapping[str | None, float] | Sequence[float]

_MAX_NEWTON_STEPS = 200
# Approximate words per rounding bucket. Each document adds a fixed overhead of _ROW_WORDS.
_BUCKET_WORDS = 1 << 19
_ROW_WORDS = 1 << 10
_BUCKET_TOLERANCE = 2e-4
_MAX_ROUNDING_ATTEMPTS = 8


@dataclass(frozen=True)
class MixSettings:
    """Output size and resampling constraints for source mixing.

    Attributes:
        scale: target word count, as a multiple of the corpus word count.
        max_copies: maximum number of copies per document.
        length_power: exponent applied to document size when tilting rates. At 1, entropy is
            computed over documents, so the longest absorb most of the adjustment and the fewest
            documents are affected. At 0, it is computed over words, and all documents in a source
            get the same rate.
    """

    scale: float = 1.5
    max_copies: int = 2
    length_power: float = 1.0

    def __post_init__(self) -> None:
        if self.scale < 0 or self.max_copies < 1 or not 0 <= self.length_power <= 1:
            raise ValueError(
                f"need scale >= 0, max_copies >= 1, 0 <= length_power <= 1: {self}"
            )


def _with_source_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("key.source").eqNullSafe(s), float(w))
            for s, w in weights.items()
        ]
        return sources_df.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    weight_array = F.array(*[F.lit(float(weight)) for weight in weights])
    ranked_df = add_row_numbers(sources_df, ["key"], "place").frame
    return ranked_df.withColumn(
        "weight", weight_array[F.col("place") % len(weights)]
    ).drop("place")


def _targets(sources_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from capped sources."""
    stored = store(sources_df, words="sum(source_size)", weight="sum(weight)")
    word_budget = settings.scale * (stored.metrics["words"] or 0)
    cap = F.col("source_size") * float(settings.max_copies)
    num_capped = 0
    capped_words = 0.0
    uncapped_weight = stored.metrics["weight"]
    words_per_weight = 0.0
    while uncapped_weight:
        words_per_weight = max(
            words_per_weight, (word_budget - capped_words) / uncapped_weight
        )
        over_cap = F.col("weight") * words_per_weight > cap
        prev_num_capped = num_capped
        num_capped, capped_words, uncapped_weight = stored.frame.agg(
            F.count_if(over_cap),
            F.sum(F.when(over_cap, cap)),
            F.sum(F.when(~over_cap, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped:
            break
    return stored.frame.withColumn(
        "target", F.least(cap, F.col("weight") * words_per_weight)
    ).drop("weight")


def _length_factor(settings: MixSettings) -> Column:
    return F.pow("size", F.lit(settings.length_power))


def _sampling_rate(settings: MixSettings) -> Column:
    exponent = F.col("tilt") * _length_factor(settings)
    return (
        F.when((F.col("size") == 0) | (F.col("target") == 0), 0.0)
        .when(exponent >= log(settings.max_copies), float(settings.max_copies))
        .otherwise(F.exp(exponent))
    )


def _solve_tilts(
    histogram_df: DataFrame, targets_df: DataFrame, settings: MixSettings
) -> DataFrame:
    """Solve the dual for each source's ``tilt``, with one aggregation per Newton step.

    Sources are disjoint, so the Hessian is diagonal. The cap makes the gradient non-smooth, so the
    solver falls back to bisection when a step would leave the interval that brackets the root.
    """
    ratio = F.try_divide("target", "source_size")
    max_tilt = F.lit(log(settings.max_copies))
    initial_cols = {
        "low": F.least(F.log(ratio), F.lit(0.0)),
        "high": max_tilt,
        "tilt": F.when(ratio >= settings.max_copies, max_tilt).otherwise(0.0),
    }
    state = store(targets_df.withColumns(initial_cols))
    expected_words = F.col("count") * F.col("size") * _sampling_rate(settings)
    derivative = F.when(
        F.col("tilt") * _length_factor(settings) <= max_tilt,
        expected_words * _length_factor(settings),
    )
    newton_tilt = F.expr("tilt - try_divide(gradient, curvature)")
    bracketed = F.when(newton_tilt.between(F.col("low"), F.col("high")), newton_tilt)
    # Round to 12 significant digits so that distributed summation order does not affect the result.
    next_tilt = F.format_string(
        "%.11e", bracketed.otherwise(F.expr("(low + high) / 2"))
    ).cast("double")
    for _ in range(_MAX_NEWTON_STEPS):
        updated_df = (
            lookup(histogram_df, state, "key", "inner")
            .groupBy(*state.frame.columns)
            .agg(
                F.sum(expected_words).alias("words"),
                F.sum(derivative).alias("curvature"),
            )
            .withColumn("gradient", F.expr("words - target"))
            .withColumn("low", F.expr("if(gradient < 0, tilt, low)"))
            .withColumn("high", F.expr("if(gradient > 0, tilt, high)"))
            .withColumn("unmet", F.expr("abs(gradient) > 0.01 + 1e-6 * target"))
            .withColumn(
                "tilt", F.when(F.col("unmet"), next_tilt).otherwise(F.col("tilt"))
            )
            .select(*targets_df.columns, *initial_cols, "unmet")
        )
        prev_state = state
        state = store(updated_df, unmet="any(unmet)")
        prev_state.release()
        if not state.metrics["unmet"]:
            return state.frame.select(*targets_df.columns, "tilt")
    raise ArithmeticError(
        f"the rates did not meet their targets in {_MAX_NEWTON_STEPS} steps"
    )


def _build_source_plan(
    sized_df: DataFrame, weights: Weights, settings: MixSettings
) -> Stored:
    """Return one row per source with its document count, word count, target and tilt."""

    def build() -> DataFrame:
        histogram_df = store(sized_df.groupBy("key", "size").count()).frame
        sources_df = histogram_df.groupBy("key").agg(
            F.sum("count").alias("documents"),
            F.expr("sum(count * size) AS source_size"),
        )
        return _solve_tilts(
            histogram_df,
            _targets(_with_source_weights(sources_df, weights), settings),
            settings,
        )

    return store_and_release_intermediates(build)


def _pivotal_sample(
    sizes: np.ndarray, probs: np.ndarray, draws: np.ndarray
) -> tuple[np.ndarray, int]:
    """Round all but one probability to 0 or 1, and return them with the unrounded one's index.

    Uses the pivotal method (Deville and Tillé, 1998): words are reallocated between two documents
    at a time until one is fully included or excluded, preserving each document's expected
    allocation and the pair's total.
    """
    capacity = sizes.tolist()
    allocated = (sizes * probs).tolist()
    pivot = 0
    for i in range(1, len(capacity)):
        gain = min(capacity[pivot] - allocated[pivot], allocated[i])
        loss = min(capacity[i] - allocated[i], allocated[pivot])
        dst, src = (pivot, i) if draws[i] * (gain + loss) < loss else (i, pivot)
        total = allocated[dst] + allocated[src]
        allocated[dst], allocated[src] = min(total, capacity[dst]), max(
            total - capacity[dst], 0
        )
        pivot = dst if total < capacity[dst] else src
    return allocated / sizes, pivot


def _sample_extra_copies(
    sizes: np.ndarray, probs: np.ndarray, draws: np.ndarray, tolerance: float
) -> np.ndarray:
    """Sample 0 or 1 extra copies of each document.

    Documents are processed longest first, so the one left fractional is usually small. If its
    rounding error is too large, it is fixed at the nearest integer and the others are resampled
    with probabilities adjusted to compensate.
    """
    extra = np.zeros(len(sizes), np.int32)
    indices = np.flatnonzero(probs)
    probs = probs[indices]
    while len(indices):
        outcome, pivot = _pivotal_sample(sizes[indices], probs, draws[indices])
        extra[indices], size = np.rint(outcome), sizes[indices[pivot]]
        if abs(outcome[pivot] - extra[indices[pivot]]) * size <= max(
            tolerance, sizes[indices[-1]] / 2
        ):
            break
        residual = (probs[pivot] - extra[indices[pivot]]) * size
        indices = np.delete(indices, pivot)
        probs = np.delete(probs, pivot)
        slack = 1 - probs if residual > 0 else probs
        probs = probs + slack * residual / max(
            sizes[indices] @ slack, abs(residual), 1e-9
        )
    return extra


def _round_bucket(lot: pa.Table) -> pa.Table:
    """Randomly round one bucket's rates to copy counts, preserving its total word count.

    A bucket with only a few long documents may miss that total. Sampling is then retried, and the
    attempt with the smallest error is used.
    """
    lot = lot.sort_by([("size", "descending"), ("hash", "ascending")])
    sizes, rates, hashes = (lot[name].to_numpy() for name in ("size", "rate", "hash"))
    base_copies = np.floor(rates).astype(np.int32)
    rng_state = hashes.view(np.uint64)
    tolerance = _BUCKET_TOLERANCE * (sizes @ rates)
    copies_by_error = {}
    for _ in range(_MAX_ROUNDING_ATTEMPTS):
        rng_state = mix(rng_state + GOLDEN_RATIO_64)
        copies = base_copies + _sample_extra_copies(
            sizes, rates - base_copies, rng_state / 2.0**64, tolerance
        )
        copies_by_error.setdefault(abs(sizes @ (copies - rates)), copies)
        if min(copies_by_error) <= max(tolerance, 0.5):
            break
    return lot.append_column("copies", pa.array(copies_by_error[min(copies_by_error)]))


def _assign_copy_counts(
    docs: DataFrame, weights: Weights, settings: MixSettings, size: str | None
) -> DataFrame:
    """Compute each document's rate and copy count, nesting its columns in the ``row`` struct."""
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0:
        raise ValueError(f"need at least one weight, and none below 0: {weights}")
    source = F.col("source").cast("string")
    doc_size = named(size) if size else word_count(sanitize_text("text"))
    sized_df = docs.select(
        F.struct("*").alias("row"),
        F.struct(source.isNull().alias("unnamed"), source.alias("source")).alias("key"),
        F.greatest(doc_size.cast("long"), F.lit(0)).alias("size"),
    ).withColumn("hash", F.xxhash64("row.doc_id", "size"))
    plan = _build_source_plan(sized_df, weights, settings)
    rates_df = lookup(sized_df, plan, "key", "inner").select(
        *("row", "key", "size", "hash", "source_size", "target"),
        _sampling_rate(settings).alias("rate"),
        F.expr(
            f"pmod(hash, ceil((source_size + {_ROW_WORDS} * documents) / {_BUCKET_WORDS})) AS lot"
        ),
    )
    schema = rates_df.withColumn("copies", F.lit(None).cast("int")).schema
    return rates_df.groupBy("key", "lot").applyInArrow(_round_bucket, schema)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    settings: MixSettings = MixSettings(),
    size: str | None = None,
) -> DataFrame:
    """Add the sampling plan columns to each document.

    Adds ``size``, ``source_size``, ``target``, ``rate``, ``copies`` and ``taken`` (the sampled word
    count), replacing existing columns with those names.

    ``weights`` is either a mapping from source to weight, with 0 for unlisted sources, or a
    sequence assigned cyclically to the sources in code-point order, nulls last. ``docs`` must have
    ``doc_id``, ``source`` and either ``text`` or a column named by ``size``, such as a token count.

    A null source is treated as a separate source. Null or empty text has size 0 and gets no copies.
    Documents are never split, so a source with only a few long documents may miss its target by up
    to half a document. Sampling is based on id hashes, so it is deterministic; rows with duplicate
    or null ids are still counted individually. Large sources are split into buckets for rounding.
    Empty input produces an empty DataFrame.
    """
    plan_col = make_temp_column_name()
    fields = ["size", "source_size", "target", "rate", "copies", "taken"]
    counts_df = _assign_copy_counts(docs, weights, settings, size).withColumn(
        "taken", F.expr("copies * size")
    )
    plan_df = counts_df.select("row.*", F.struct(*fields).alias(plan_col))
    return plan_df.withColumns({name: F.col(plan_col)[name] for name in fields}).drop(
        plan_col
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    settings: MixSettings = MixSettings(),
    size: str | None = None,
) -> DataFrame:
    """Return one row per copy assigned by :func:`plan_mix`, with a 1-based ``copy`` index."""
    sampled_df = _assign_copy_counts(docs, weights, settings, size).where("copies > 0")
    copy_col = make_temp_column_name()
    exploded_df = sampled_df.select(
        "row.*", F.explode(F.sequence(F.lit(1), "copies")).alias(copy_col)
    )
    return exploded_df.withColumn("copy", F.col(copy_col)).drop(copy_col)
