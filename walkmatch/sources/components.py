"""Readers for component files, which mix node and edge records as JSON lines or Parquet rows.

A decoded component has ``seq``, ``kind``, ``node`` and ``edge``. A corrupt record has only its
``problem`` and raw ``text``. Decoding runs entirely in the JVM.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from walkmatch.errors import CorruptInputError
from walkmatch.schemas import COMPONENT, EDGE, NODE

FORMATS = ("json", "parquet")

_RECORD_SCHEMAS = {"node": NODE, "edge": EDGE}
_STRICT_JSON_OPTIONS = """map('columnNameOfCorruptRecord', 'rejected',
                      'allowSingleQuotes', 'false',
                      'allowNonNumericNumbers', 'false')"""


def is_blank_sql(text: str) -> str:
    """Build a SQL predicate that is true if a line is empty or has only spaces and tabs."""
    return f"({text} NOT RLIKE '[^ \t]')"


def _component_sql(record: str, kind: str, parse_error: str, text: str) -> str:
    """Build SQL converting ``record`` to a component, flagging parse errors and missing fields."""
    has_missing_field = f"""{record}.seq IS NULL OR {kind} IS NULL
        OR ({kind} = 'node' AND {record}.node.id IS NULL)
        OR ({kind} = 'edge' AND ({record}.edge.from_id IS NULL OR {record}.edge.to_id IS NULL))"""
    problem = f"coalesce({parse_error}, IF({has_missing_field}, 'missing field', NULL))"
    valid_struct = f"""named_struct('seq', {record}.seq, 'kind', {kind},
                             'node', IF({kind} = 'node', {record}.node, NULL),
                             'edge', IF({kind} = 'edge', {record}.edge, NULL),
                             'problem', NULL, 'text', NULL)"""
    corrupt_struct = f"""named_struct('seq', NULL, 'kind', NULL, 'node', NULL, 'edge', NULL,
                               'problem', {problem}, 'text', {text})"""
    return f"IF({problem} IS NULL, {valid_struct}, {corrupt_struct})"


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_sql(text: str, *kinds: str) -> str:
    """Build SQL that parses a line into ``items, rejected`` using the schemas for ``kinds``.

    Spark's JSON reader accepts any value for a string field and ignores content after the first
    object. To detect both cases, ``kind`` is read as a variant, and the line is wrapped in an
    envelope that must end with a sentinel the line cannot contain: its own hash.
    """
    envelope = (
        f"""concat('{{"items":[', {text}, ',{{"seq":', xxhash64({text}), '}}]}}')"""
    )
    record_fields = "".join(
        f", {kind}: {_RECORD_SCHEMAS[kind].simpleString()}" for kind in kinds
    )
    schema = f"items array<struct<seq: bigint, kind: variant{record_fields}>>, rejected string"
    return f"from_json({envelope}, '{schema}', {_STRICT_JSON_OPTIONS})"


def decode_line_sql(text: str) -> str:
    """Build SQL that decodes the non-blank JSON line ``text`` into a component struct.

    The ``node`` schema is enforced only on node lines, and the ``edge`` schema only on edge lines.
    """
    record = "get(parsed.items, 0)"
    kind_cases = " ".join(
        f"WHEN '{kind}' THEN {_parse_sql(text, kind)}.rejected"
        for kind in _RECORD_SCHEMAS
    )
    parse_error = f"""CASE
        WHEN (size(parsed.items) = 2 AND get(parsed.items, 1).seq = xxhash64({text})) IS NOT TRUE
          OR {record} IS NULL THEN 'not one JSON object'
        WHEN parsed.rejected IS NOT NULL
         AND CASE kind {kind_cases} ELSE {_parse_sql(text)}.rejected END IS NOT NULL
          OR schema_of_variant({record}.kind) NOT IN ('STRING', 'VOID') THEN 'mistyped field' END"""
    component_sql = _let_sql(
        "damage", parse_error, _component_sql(record, "kind", "damage", text)
    )
    return _let_sql(
        "parsed",
        _parse_sql(text, *_RECORD_SCHEMAS),
        _let_sql("kind", f"CAST({record}.kind AS STRING)", component_sql),
    )


def read_components(spark: SparkSession, path: str, format: str = "json") -> DataFrame:
    """Read components from a file, folder or glob, each with its source file ``path``.

    Large files are split across tasks. A corrupt record never affects other records. A file that
    cannot be opened or decompressed fails the read; ``snapshots.decode_location`` isolates those.
    """
    if format not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, not {format!r}")
    reader = spark.read.options(recursiveFileLookup=True, ignoreCorruptFiles=False)
    path_sql = "_metadata.file_path AS path"
    if format == "json":
        lines_df = reader.text(path, lineSep="\n").selectExpr(
            path_sql,
            "IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        )
        raw_df = lines_df.where(f"NOT {is_blank_sql('line')}")
        component_sql = decode_line_sql("line")
    else:
        raw_df = (
            reader.schema(COMPONENT)
            .parquet(path)
            .selectExpr(path_sql, "struct(*) AS record")
        )
        component_sql = _component_sql(
            "record", "record.kind", "NULL", "to_json(record)"
        )
    return raw_df.selectExpr("path", f"inline(array({component_sql}))")


def require_no_corrupt_records(components_df: DataFrame) -> None:
    """Raise :class:`CorruptInputError` if any component is corrupt."""
    corrupt_row = (
        components_df.where("problem IS NOT NULL").select("path", "problem").first()
    )
    if corrupt_row:
        raise CorruptInputError(f"{corrupt_row.path}: {corrupt_row.problem}")


class ComponentTables(NamedTuple):
    """Components split into nodes, actions and quarantine. Valid records of other kinds are dropped."""

    nodes: DataFrame
    actions: DataFrame
    quarantine: DataFrame


def split_components(components_df: DataFrame, *extra_columns: str) -> ComponentTables:
    """Split into flat node, action and quarantine tables, keeping ``path`` and ``extra_columns``."""
    common_columns = ["path", *extra_columns]
    return ComponentTables(
        components_df.where("kind = 'node'").select(*common_columns, "seq", "node.*"),
        components_df.where("kind = 'edge'").select(*common_columns, "seq", "edge.*"),
        components_df.where("problem IS NOT NULL").select(
            *common_columns, "problem", "text"
        ),
    )
