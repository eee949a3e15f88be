"""Apply a machine change feed to vertices, match pairs and historical visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkmatch.functions.records import attribute_with_default_sql
from walkmatch.operators.matching import count_matches, find_nearest_match
from walkmatch.operators.ordering import as_of_join
from walkmatch.runtime.joins import lookup
from walkmatch.schemas import ATTRIBUTES
from walkmatch.settings import DEFAULT_THRESHOLD

VALID_CHANGE_PREDICATE = "(op IN ('upsert', 'delete')) IS TRUE"
VALUABLE_UPSERT_FILTER = "op = 'upsert' AND valuable"

# Sort key for the versions of a vertex. The highest takes precedence, and nulls sort lowest.
VERSION_COLUMNS = ("changed_at", "change_id")


def snapshot_to_versions(vertices: DataFrame) -> DataFrame:
    """Convert snapshot vertices to initial versions that any change overrides."""
    return vertices.selectExpr(
        "id",
        *ATTRIBUTES,
        "CAST(NULL AS BIGINT) AS change_id",
        "CAST(NULL AS TIMESTAMP) AS changed_at",
        "false AS deleted",
    )


def changes_to_versions(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each id as a vertex version.

    Deletes are kept as tombstones, marked ``deleted``, so that an older upsert cannot undo them.
    """
    attributes_sql = ", ".join(
        f"{attribute_with_default_sql(name)} AS {name}" for name in ATTRIBUTES
    )
    version_sql = (
        f"struct({attributes_sql}, change_id, changed_at, op = 'delete' AS deleted)"
    )
    latest_version = F.expr(
        f"max_by({version_sql}, struct({', '.join(VERSION_COLUMNS)})) AS winner"
    )
    return (
        changes.where(VALID_CHANGE_PREDICATE)
        .groupBy("id")
        .agg(latest_version)
        .select("id", "winner.*")
    )


def diff_pairs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``id, match_id`` pairs added, removed or rescored between two pair tables."""
    before = old.selectExpr("id", "match_id", "score AS old_score")
    after = new.selectExpr("id", "match_id", "score AS new_score")
    joined = before.join(after, ["id", "match_id"], "full")
    return joined.where("NOT (old_score <=> new_score)").selectExpr(
        "id",
        "match_id",
        """CASE WHEN old_score IS NULL THEN 'added'
                WHEN new_score IS NULL THEN 'removed'
                ELSE 'rescored' END AS change""",
        "old_score",
        "new_score",
    )


def add_state_at_visit(
    visits: DataFrame, changes: DataFrame, vertices: DataFrame
) -> DataFrame:
    """Add the state of each visited ``id`` as of ``visited_at``, which must be non-null.

    ``state`` is ``changed`` or ``deleted`` if a change (``change_id``) applies, and otherwise
    ``snapshot`` or ``undeclared``. ``stored_value`` and ``valuable`` come from that state.
    """
    values_sql = "struct(stored_value, coalesce(valuable, false) AS valuable)"
    history = changes.where(VALID_CHANGE_PREDICATE).selectExpr(
        "id",
        "changed_at AS visited_at",
        "change_id",
        f"IF(op = 'upsert', {values_sql}, NULL) AS new",
    )
    with_changes = as_of_join(
        visits, history.distinct(), ["id"], "visited_at", "change"
    )
    enriched = lookup(
        with_changes, vertices.selectExpr("id", f"{values_sql} AS original"), "id"
    )
    effective_sql = "IF(change IS NULL, original, change.new)"
    return enriched.selectExpr(
        *visits.columns,
        """CASE WHEN change.new IS NOT NULL THEN 'changed'
                WHEN change IS NOT NULL THEN 'deleted'
                WHEN original IS NOT NULL THEN 'snapshot'
                ELSE 'undeclared' END AS state""",
        "change.change_id AS change_id",
        f"{effective_sql}.stored_value AS stored_value",
        f"{effective_sql}.valuable AS valuable",
    )


def detect_decoy_alerts(
    claims: DataFrame, baseline: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Filter distinct ``claims`` of valuable data to those with only non-valuable baseline matches."""
    refuted = count_matches(claims, baseline, threshold).where(
        "n_matches > 0 AND n_valuable = 0"
    )
    return find_nearest_match(refuted, baseline).selectExpr(
        "change_id", "id", "changed_at", "n_matches", "score AS best_score"
    )
