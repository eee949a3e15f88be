"""Join helpers that keep partitions balanced when join keys are skewed."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from walkmatch.runtime import limits
from walkmatch.runtime.scratch import Counted, store

_MAX_PARTITIONS = 2**31 - 1

# A Bloom filter with a false positive rate this high is not worth the extra scan.
_MAX_BLOOM_FILL_RATIO = 0.99


def _clear_partitioning(df: DataFrame) -> DataFrame:
    return df.coalesce(_MAX_PARTITIONS)


def lookup(
    facts: DataFrame,
    table: DataFrame | Counted,
    on: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to a lookup ``table`` with one row per key.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle and no downstream operator relies on the join's partitioning. An aggregation on
    the join key, before or after the join, silently disables that optimization. Clearing the
    partitioning of the lookup table and of the result keeps it available.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if isinstance(table, Counted):
        if table.small:
            return facts.join(table.for_join(), join_keys, how)
        table = table.frame
    return _clear_partitioning(facts.join(_clear_partitioning(table), join_keys, how))


def sparse_lookup(facts: DataFrame, table: DataFrame | Counted, on: str) -> DataFrame:
    """Run a left :func:`lookup` on a 64-bit key that is null in many rows of ``facts``.

    Null keys are salted with a row hash so they are not all shuffled to one partition.
    """
    if isinstance(table, Counted) and table.small:
        return lookup(facts, table, on)
    lookup_df = table.frame if isinstance(table, Counted) else table
    atomic_columns = [
        field.name for field in facts.schema if isinstance(field.dataType, AtomicType)
    ]
    null_flag_sql = f"{on} IS NULL AS _absent"
    salted_facts = facts.selectExpr(
        "*",
        f"coalesce({on}, xxhash64({', '.join(atomic_columns)})) AS _key",
        null_flag_sql,
    )
    keyed_lookup = lookup_df.selectExpr(
        f"* EXCEPT ({on})", f"{on} AS _key", null_flag_sql
    )
    return lookup(salted_facts, keyed_lookup, ["_key", "_absent"]).drop(
        "_key", "_absent"
    )


def probe(
    facts: Counted, table: Counted, on: str | Sequence[str], join_fn: Callable = lookup
) -> DataFrame:
    """Left join using ``join_fn``, without shuffling a large ``table`` when ``facts`` is small.

    The preserved side of an outer join cannot be broadcast, so its keys are broadcast instead to
    prefilter the table with a semi join. ``facts`` is read twice and must be deterministic.
    """
    if facts.small and not table.small:
        fact_keys = F.broadcast(facts.frame.select(on))
        table = Counted(table.frame.join(fact_keys, on, "semi"), facts.rows)
    return join_fn(facts.frame, table, on)


def add_exists_flag(facts: DataFrame, keys: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean column marking the facts that match a row of ``keys`` on all its columns."""
    flagged_keys = keys.distinct().selectExpr("*", f"true AS {flag_column}")
    return lookup(facts, flagged_keys, keys.columns).withColumn(
        flag_column, F.expr(f"{flag_column} IS NOT NULL")
    )


def split_by_bloom_filter(
    facts: DataFrame, keys: Counted, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``facts``, without a shuffle, into possible matches for ``keys`` and non-matches.

    The Bloom filter is a table of 64-bit words capped at the broadcast limit, so more keys only
    add false positives to the first result. ``facts`` is scanned once per result, unless the
    filter is too saturated to be selective. In that case the first result contains all rows.
    """
    num_words = min(keys.rows // 4 + 1, limits.broadcast_rows(facts.sparkSession))
    if num_words < 1:
        return facts, facts.where("false")
    word_index_sql = f"pmod(xxhash64({on}), {num_words}) AS _word"
    bitmask_sql = " | ".join(
        f"shiftleft(1L, hash({on}, {seed}) & 63)" for seed in range(3)
    )
    bloom_words = keys.frame.groupBy(F.expr(word_index_sql)).agg(
        F.expr(f"bit_or({bitmask_sql}) AS _bits")
    )
    bloom_filter = store(
        bloom_words, passing=f"sum(pow(bit_count(_bits) / 64, 3)) / {num_words}"
    )
    if (bloom_filter.metrics["passing"] or 0) >= _MAX_BLOOM_FILL_RATIO:
        return facts, facts.where("false")
    facts_with_bits = lookup(
        facts.selectExpr("*", word_index_sql), bloom_filter, "_word"
    )
    might_contain_sql = f"(({bitmask_sql}) & ~coalesce(_bits, 0L)) = 0"
    return (
        facts_with_bits.where(might_contain_sql).select(facts.columns),
        facts_with_bits.where(f"NOT ({might_contain_sql})").select(facts.columns),
    )


@contextmanager
def pinned(table: Counted, *keys: str) -> Iterator[DataFrame]:
    """Prepare ``table`` for repeated joins on ``keys`` within the block.

    A small table is broadcast. A large one is partitioned, sorted and cached once, so that each
    join shuffles only the other side. Lost cache blocks are recomputed from the table.
    """
    if table.small:
        yield table.for_join()
        return
    num_partitions = limits.get_shuffle_partitions(table.frame.sparkSession)
    cached_df = (
        table.frame.repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()
