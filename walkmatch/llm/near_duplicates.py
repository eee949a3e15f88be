"""Detect and remove exact and near-duplicate documents.

Texts with identical shingles are deduplicated first. The remaining texts share an LSH *bucket* if
a band of their ProbMinHash signatures matches. A candidate pair becomes an edge only once it is
verified against the full texts, and a *class* is a connected component of those edges.

Pairs within a bucket are never materialized. Each member is first compared with the bucket's lowest
id, which resolves most duplicate groups in linear time. If a bucket still spans several classes,
the members outside its largest class are then compared with all others. When there are many such
members, cheap passes over random blocks merge some classes first. The result matches verifying
every pair in every bucket, except that additional verified edges may merge classes further.
"""

from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkmatch.llm import verification
from walkmatch.llm.columns import map_texts, named, make_temp_column_name, sanitize_text
from walkmatch.llm.probminhash import Shingles, band_keys
from walkmatch.operators.components import connected_components
from walkmatch.runtime.joins import lookup
from walkmatch.runtime.scratch import (
    Counted,
    Stored,
    eager_shuffle_cleanup,
    store,
    store_and_release_intermediates,
)

# Fixed cost added to each text's shingle count, to limit the rows in a block of very short texts.
_TEXT_OVERHEAD = 64
# Cheap passes continue while each eliminates more than this fraction of the unresolved classes.
_MIN_PRUNING_SHARE = 0.1


@dataclass(frozen=True)
class DedupSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability ``(1 - s ** rows) ** bands``. With
    the defaults, that is 1 in 20,000 at the threshold and 1 in 2,000,000 at 0.85.

    Attributes:
        shingle: number of words per shingle.
        threshold: minimum probability Jaccard similarity for a pair to count as duplicates.
    """

    shingle: int = 5
    threshold: float = 0.8
    bands: int = 25
    rows: int = 5

    def __post_init__(self) -> None:
        if min(self.shingle, self.bands, self.rows) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"need sizes of at least 1, and 0 < threshold <= 1: {self}"
            )


def _compute_sketches(docs: DataFrame, settings: DedupSettings) -> DataFrame:
    """Return ``id, fingerprint, size, buckets``; all but ``id`` are null for text with no words."""

    def sketch_batch(texts: pa.Array) -> list[tuple | None]:
        shingles = Shingles.of(texts, settings.shingle)
        buckets = band_keys(
            shingles.signatures(settings.bands * settings.rows), settings.bands
        )
        rows = []
        for text_idx, text_buckets in enumerate(buckets):
            keys, weights = shingles.of_text(text_idx)
            fingerprint = xxhash.xxh3_128_digest(keys.tobytes() + weights.tobytes())
            rows.append(
                (fingerprint, len(keys) + _TEXT_OVERHEAD, text_buckets)
                if len(keys)
                else None
            )
        return rows

    schema = "fingerprint binary, size bigint, buckets array<bigint>"
    sketches_df = docs.select(
        "id", map_texts(F.col("text"), sketch_batch, schema).alias("sketch")
    )
    return sketches_df.select("id", "sketch.*")


def _get_bucket_members(unique_df: DataFrame) -> DataFrame:
    """Return ``bucket, id, size, lowest`` for members of buckets with multiple distinct ids."""
    entries_df = unique_df.selectExpr("explode(buckets) AS bucket", "id", "size")
    bounds_df = entries_df.groupBy("bucket").agg(
        F.min("id").alias("lowest"), F.max("id").alias("highest")
    )
    shared_buckets = store(bounds_df.where("lowest < highest").drop("highest"))
    return lookup(entries_df, shared_buckets, "bucket", "inner")


def _apply_merges(df: DataFrame, merges: list[Stored]) -> DataFrame:
    """Remap ``class_id`` by applying the mappings from :func:`_compute_merges` in order."""
    for table in merges:
        mapping = Counted(
            table.frame.selectExpr("id AS class_id", "lowest AS moved"), table.rows
        )
        joined_df = lookup(df, mapping, "class_id")
        df = joined_df.withColumn("class_id", F.coalesce("moved", "class_id")).drop(
            "moved"
        )
    return df


def _build_star_groups(members_df: DataFrame) -> DataFrame:
    """Build groups that compare each bucket's lowest id with its other members."""
    exprs = ["lowest AS group", "id", "id AS class_id", "size", "id = lowest AS probe"]
    return members_df.selectExpr(*exprs).distinct()


def _build_unresolved_groups(members_df: DataFrame, merges: list[Stored]) -> DataFrame:
    """Build groups from buckets that still span several classes, keyed by their largest class."""
    remaining_df = _apply_merges(
        members_df.where("id != lowest").withColumn("class_id", F.col("id")), merges
    )
    unresolved_df = (
        remaining_df.groupBy("bucket", "class_id")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("count(1) AS classes"),
            F.expr("min_by(class_id, (-count, class_id)) AS group"),
        )
        .where("classes > 1")
    )
    exprs = ["group", "id", "class_id", "size", "class_id != group AS probe"]
    return (
        lookup(remaining_df, store(unresolved_df), "bucket", "inner")
        .selectExpr(*exprs)
        .distinct()
    )


def _compute_merges(
    members_df: DataFrame, docs: DataFrame, settings: DedupSettings
) -> list[Stored]:
    """Return ``id, lowest`` mappings that, applied in order, map each document to its class."""
    star_groups = store(_build_star_groups(members_df))
    if not star_groups.rows:
        return []
    candidate_ids = store(star_groups.frame.select("id").distinct())
    texts_df = store(lookup(docs, candidate_ids, "id", "semi")).frame
    verification_args = (texts_df, settings.shingle, settings.threshold)

    def verify_and_merge(groups_df: DataFrame, exhaustive: bool = True) -> Stored:
        edges = verification.links(groups_df, *verification_args, exhaustive)
        return store_and_release_intermediates(
            lambda: connected_components(edges), merged="count_if(id != lowest)"
        )

    merges = [verify_and_merge(star_groups.frame)]
    keep_pruning = True
    while (unresolved := store(_build_unresolved_groups(members_df, merges))).rows:
        groups_df = verification.prune_unmatchable_probes(
            unresolved.frame, *verification_args
        )
        if not (keep_pruning and verification.has_many_tiles(groups_df)):
            return [*merges, verify_and_merge(groups_df)]
        merges.append(verify_and_merge(groups_df, exhaustive=False))
        num_classes = groups_df.select("class_id").distinct().count()
        keep_pruning = merges[-1].metrics["merged"] > _MIN_PRUNING_SHARE * num_classes
    return merges


def near_duplicate_classes(
    docs: DataFrame,
    settings: DedupSettings = DedupSettings(),
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's integer ``id`` and its ``class_id``, the lowest id in its class.

    Text is tokenized on ASCII whitespace, and A-Z is lowercased. Texts are compared in full
    regardless of length, and a text shorter than the shingle size forms a single shingle. A text
    that is null or has no words matches nothing and forms its own class. Rows with a null id are
    not compared and get a null class. Duplicate rows each produce an output row, and different
    texts that share an id may merge their classes. Empty input produces an empty DataFrame. Other
    columns are ignored.
    """
    input_df = docs.select(
        named(id).cast("long").alias("id"), sanitize_text(text).alias("text")
    )

    def build() -> DataFrame:
        sketches_df = store(_compute_sketches(input_df, settings)).frame
        is_comparable = F.expr("id IS NOT NULL AND fingerprint IS NOT NULL")
        aggs = [
            F.min("id").alias("id"),
            *[F.first(c).alias(c) for c in ("size", "buckets")],
        ]
        unique_df = store(
            sketches_df.where(is_comparable).groupBy("fingerprint").agg(*aggs)
        ).frame
        members_df = store_and_release_intermediates(
            lambda: _get_bucket_members(unique_df)
        ).frame
        merges = _compute_merges(members_df, input_df, settings)
        classes_df = _apply_merges(
            unique_df.selectExpr("fingerprint", "id AS class_id"), merges
        )
        assigned_df = lookup(
            sketches_df.where(is_comparable), classes_df, "fingerprint", "inner"
        )
        return assigned_df.select("id", "class_id").union(
            sketches_df.where(~is_comparable).select("id", "id")
        )

    with eager_shuffle_cleanup(docs.sparkSession):
        return store_and_release_intermediates(build).frame.select(
            F.col("id").alias(id), "class_id"
        )


def drop_near_duplicates(
    docs: DataFrame,
    settings: DedupSettings = DedupSettings(),
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the lowest id in each class from :func:`near_duplicate_classes`.

    All columns are preserved. Rows with the same id and text are deduplicated, and rows with a null
    id are always kept.
    """
    join_key = make_temp_column_name()
    keyed_df = docs.withColumn(join_key, named(id).cast("long"))
    status_df = (
        near_duplicate_classes(keyed_df, settings, join_key, text)
        .groupBy(join_key)
        .agg(
            F.expr(f"any({join_key} = class_id) AS stays"), F.expr("count(1) AS copies")
        )
    )
    duplicates = store(
        status_df.where("NOT stays OR (stays AND copies > 1)"), repeats="any(stays)"
    )
    deduped_df = lookup(
        keyed_df,
        Counted(duplicates.frame.select(join_key), duplicates.rows),
        join_key,
        "anti",
    )
    if duplicates.metrics["repeats"]:
        repeated_ids = Counted(
            duplicates.frame.where("stays").select(join_key), duplicates.rows
        )
        repeated_df = lookup(keyed_df, repeated_ids, join_key, "semi").withColumn(
            f"{join_key}_text", named(text)
        )
        deduped_df = deduped_df.union(
            repeated_df.dropDuplicates([join_key, f"{join_key}_text"]).drop(
                f"{join_key}_text"
            )
        )
    return deduped_df.drop(join_key)
