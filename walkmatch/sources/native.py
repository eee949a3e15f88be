"""Binary snapshots: one serialized JVM list of node and action objects per file.

The format is not splittable, so the unit of work is a file and archives are converted file by file.
"""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from walkmatch.schemas import COMPONENT
from walkmatch.sources.object_stream import StreamError, read_list

# Map node and action column names to their field names in the binary format.
NODE_FIELDS = {
    "id": "id",
    "children": "children",
    "props": "props",
    "current_depth": "currentDepth",
    "prop_value_range": "propValueRange",
    "max_depth": "maxDepth",
    "max_branching_factor": "maxBranchingFactor",
    "max_properties": "maxProperties",
    "stored_value": "storedValue",
    "valuable": "valuableData",
}
ACTION_FIELDS = {
    "action_type": "actionType",
    "from_node": "fromNode",
    "to_node": "toNode",
    "from_id": "fromId",
    "to_id": "toId",
    "resulting_value": "resultingValue",
    "cost": "cost",
}

_BATCH_ROWS = 10_000
_DECODED_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        *COMPONENT,
        StructField("problem", StringType()),
        StructField("text", StringType()),
    ]
)


def _node(fields: dict | None) -> dict | None:
    return fields and {column: fields.get(name) for column, name in NODE_FIELDS.items()}


def _parse_action(fields: dict) -> dict:
    action = {column: fields.get(name) for column, name in ACTION_FIELDS.items()}
    scala_option = action["resulting_value"] or {}
    action["resulting_value"] = (scala_option.get("value") or {}).get("value")
    action["from_node"], action["to_node"] = _node(action["from_node"]), _node(
        action["to_node"]
    )
    return action


def _parse_components(path: str, content: bytes) -> Iterator[dict]:
    for seq, fields in enumerate(read_list(content)):
        if "id" in fields and "storedValue" in fields:
            yield {"path": path, "seq": seq, "kind": "node", "node": _node(fields)}
        elif "fromId" in fields and "toId" in fields:
            yield {
                "path": path,
                "seq": seq,
                "kind": "edge",
                "edge": _parse_action(fields),
            }


def _decode_file(
    path: str, content: bytes | None, schema: pa.Schema
) -> list[pa.RecordBatch]:
    try:
        batches = batched(_parse_components(path, content or b""), _BATCH_ROWS)
        return [pa.RecordBatch.from_pylist(list(batch), schema) for batch in batches]
    except StreamError as error:
        problem = str(error)
    except (AttributeError, TypeError, OverflowError, pa.ArrowInvalid):
        problem = "mistyped field"
    return [pa.RecordBatch.from_pylist([{"path": path, "problem": problem}], schema)]


def decode_native(files: DataFrame) -> DataFrame:
    """Decode binary snapshots (``path, content``) into the schema returned by ``read_components``.

    ``seq`` is a record's position in its file. A file that fails to decode produces a single row
    with its ``problem``, and all of its records are dropped.
    """
    schema = to_arrow_schema(_DECODED_SCHEMA)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield from _decode_file(path.as_py(), content.as_py(), schema)

    return files.select("path", "content").mapInArrow(decode_batches, _DECODED_SCHEMA)
