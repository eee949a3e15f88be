"""Verify which texts in a candidate group are similar, using tasks of bounded size.

A *group* has *probes* and non-probe members. Each probe must be compared with every member of a
different class, while non-probe members need not be compared with each other. Groups have the
columns ``group, id, class_id, size, probe``, and texts have the columns ``id, text``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkmatch.llm.probminhash import Shingles
from walkmatch.llm.words import slice_batches, concat_ranges
from walkmatch.runtime.joins import lookup
from walkmatch.runtime.scratch import store

# Target shingles per probe block, and the minimum target per non-probe block.
PROBE_BLOCK = 1 << 17
MEMBER_BLOCK = 1 << 14
# A group with more probes than this is pruned first.
CROWD = 64

_BLOCK_COUNT_THRESHOLD = 4
_ROUNDING_TOLERANCE = 1e-9
_ENTRY_COLUMNS = ("keys", "ids", "classes", "masses")


def _find_tile_links(tile: pa.Table, shingle: int, threshold: float) -> pa.Table:
    """Return enough edges between the classes of a tile to connect all of its similar texts.

    An inverted index gives the masses a and b that two texts have on their shared shingles. Their
    similarity is at most ``1 / (1/a + 1/b - 1)``. The exact similarity is computed only if that
    upper bound reaches the threshold and the two texts are not already connected.
    """
    shingles = Shingles.of(tile["text"].combine_chunks(), shingle)
    block, low, high = (tile[name].to_numpy() for name in ("block", "low", "high"))
    classes = tile["class_id"].to_numpy().copy()
    index = np.flatnonzero((block == high)[shingles.owners])
    index = index[np.argsort(shingles.keys[index])]
    indexed_keys, edges = shingles.keys[index], []
    for probe in np.flatnonzero(block == low):
        if (classes[block == high] == classes[probe]).all():
            continue
        keys, masses = shingles.of_text(probe)
        starts = np.searchsorted(indexed_keys, keys)
        counts = np.searchsorted(indexed_keys, keys, "right") - starts
        entries = index[concat_ranges(starts, counts)]
        a = np.bincount(shingles.owners[entries], np.repeat(masses, counts))
        b = np.bincount(shingles.owners[entries], shingles.masses[entries])
        for candidate in np.flatnonzero(
            a * b > (threshold - _ROUNDING_TOLERANCE) * (a + b - a * b)
        ):
            disconnected = classes[candidate] != classes[probe]
            if (
                disconnected
                and shingles.similarity(probe, candidate)
                >= threshold - _ROUNDING_TOLERANCE
            ):
                edges.append((classes[probe], classes[candidate]))
                classes[classes == classes[candidate]] = classes[probe]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["src", "dst"])


def has_many_tiles(groups: DataFrame) -> bool:
    """Check if thorough :func:`links` would replicate any group's texts more than a few times."""
    sizes = groups.where("probe").groupBy("group").agg(F.sum("size").alias("size"))
    return sizes.where(F.col("size") > _BLOCK_COUNT_THRESHOLD * PROBE_BLOCK).count() > 0


def _partner_blocks_sql(thorough: bool) -> str:
    """Return a SQL expression for the blocks that share a tile with a row's ``block``."""
    if thorough:
        return "sequence(0, probe_blocks + IF(probe, others, 0) - 1)"
    return """CASE WHEN probe THEN array(block, probe_blocks + try_mod(block, others))
                   WHEN block < 2 * probe_blocks
                   THEN sequence(block - probe_blocks, probe_blocks - 1, others) END"""


def links(
    groups: DataFrame,
    texts: DataFrame,
    shingle: int,
    threshold: float,
    thorough: bool = True,
) -> DataFrame:
    """Return enough ``src, dst`` edges between classes to connect each probe to all similar texts.

    Each group is partitioned into blocks, probe blocks first. A task processes one *tile*: a probe
    block paired with itself or with one later block. It returns fewer edges than it has texts.
    Unless ``thorough`` is set, a probe block is paired only with itself and one non-probe block,
    which has linear cost but may miss edges.
    """
    sizes = groups.groupBy("group").agg(
        F.expr("count_if(probe) AS probes"),
        F.expr("sum(size) FILTER (WHERE probe) AS probe_size"),
        F.expr("coalesce(sum(size) FILTER (WHERE NOT probe), 0) AS other_size"),
    )
    block_size = (
        f"least(greatest(probe_size, other_size / 1024, {MEMBER_BLOCK}), {PROBE_BLOCK})"
    )
    block_counts = sizes.where("probes > 0").selectExpr(
        "group",
        "probes",
        f"ceil(probe_size / {PROBE_BLOCK}) AS probe_blocks",
        f"ceil(other_size / {block_size}) AS others",
    )
    assigned = lookup(groups, block_counts, "group", "inner").selectExpr(
        "*",
        "IF(probe, pmod(hash(id), probe_blocks), probe_blocks + pmod(hash(id), others)) AS block",
    )
    paired = assigned.selectExpr(
        "*", f"explode({_partner_blocks_sql(thorough)}) AS partner"
    ).where("partner IS NOT NULL AND (partner != block OR probes > 1)")
    tiles = lookup(paired, texts, "id", "inner").selectExpr(
        *("group", "class_id", "text", "block"),
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    )
    return tiles.groupBy("group", "low", "high").applyInArrow(
        lambda tile: _find_tile_links(tile, shingle, threshold),
        "src bigint, dst bigint",
    )


def _shard_shingles(members: pa.RecordBatch, shingle: int) -> pa.RecordBatch:
    """Shard the members' shingles by key, returning one row per group and shard."""
    shingles = Shingles.of(members["text"], shingle)
    group, shards, ids, classes, is_probe = (
        members[name].to_numpy(zero_copy_only=False)[shingles.owners]
        for name in ("group", "shards", "id", "class_id", "probe")
    )
    keys = shingles.keys.view(np.int64)
    order = np.lexsort((keys % shards, group))
    group = group[order]
    shard = (keys % shards)[order]
    starts = np.flatnonzero(
        np.r_[True, (group[1:] != group[:-1]) | (shard[1:] != shard[:-1])]
    )
    columns = {"group": group[starts], "shard": shard[starts]}
    for name, values in zip(
        _ENTRY_COLUMNS, (keys, ids, classes, shingles.masses * is_probe)
    ):
        columns[name] = pa.ListArray.from_arrays([*starts, len(order)], values[order])
    return pa.record_batch(columns)


def _compute_shared_masses(shard: pa.Table) -> pa.Table:
    """Sum each probe's mass over the shingles in a shard that occur in more than one class."""
    keys, ids, classes, masses = (
        pc.list_flatten(shard[name]).to_numpy() for name in _ENTRY_COLUMNS
    )
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    reference_class = np.zeros(len(unique_keys), np.int64)
    reference_class[inverse] = classes
    shared = (np.bincount(inverse, classes != reference_class[inverse]) > 0)[
        inverse
    ] & (masses > 0)
    probes, inverse = np.unique(ids[shared], return_inverse=True)
    group = np.full(len(probes), shard["group"][0].as_py(), np.int64)
    mass = np.bincount(inverse, masses[shared]).astype(np.float64)
    return pa.table({"group": group, "id": probes, "mass": mass})


def prune_unmatchable_probes(
    groups: DataFrame, texts: DataFrame, shingle: int, threshold: float
) -> DataFrame:
    """Drop probes from large groups when they provably have no match in the group.

    The similarity of two texts is bounded by the mass that either has on shared shingles. Texts
    that only share a licence or a footer have too much mass on shingles unique to their class
    within the group. One shuffle by shingle detects this, whereas the number of tiles would grow
    quadratically with the number of texts.
    """
    large_groups = store(
        groups.groupBy("group")
        .agg(F.expr("count_if(probe) AS probes"), F.expr("sum(size) AS size"))
        .where(f"probes > {CROWD}")
        .selectExpr("group", f"ceil(size / {PROBE_BLOCK}) AS shards")
    )
    if not large_groups.rows:
        return groups

    def shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _shard_shingles(batch, shingle) for batch in slice_batches(batches, "text")
        )

    members = lookup(
        lookup(groups, large_groups, "group", "inner"), texts, "id", "inner"
    )
    entry_schema = "keys array<bigint>, ids array<bigint>, classes array<bigint>, masses array<double>"
    matchable_probes = (
        members.mapInArrow(shard_batches, f"group bigint, shard bigint, {entry_schema}")
        .groupBy("group", "shard")
        .applyInArrow(_compute_shared_masses, "group bigint, id bigint, mass double")
        .groupBy("group", "id")
        .agg(F.sum("mass").alias("mass"))
        .where(F.col("mass") >= threshold - _ROUNDING_TOLERANCE)
    )
    joined = lookup(
        lookup(groups, large_groups, "group"), matchable_probes, ["group", "id"]
    )
    filtered = joined.where("NOT probe OR shards IS NULL OR mass IS NOT NULL")
    return store(filtered.select(*groups.columns)).frame
