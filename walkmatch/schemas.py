"""Explicit schemas for all inputs. The library never uses schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_ATTRIBUTE_FIELDS = {
    "children": IntegerType(),
    "props": IntegerType(),
    "current_depth": IntegerType(),
    "prop_value_range": IntegerType(),
    "max_depth": IntegerType(),
    "max_branching_factor": IntegerType(),
    "max_properties": IntegerType(),
    "stored_value": DoubleType(),
    "valuable": BooleanType(),
}
_NODE_FIELDS = {"id": LongType(), **_ATTRIBUTE_FIELDS}

ATTRIBUTES = tuple(_ATTRIBUTE_FIELDS)
INTEGER_ATTRIBUTES = tuple(
    name for name in ATTRIBUTES if _ATTRIBUTE_FIELDS[name] == IntegerType()
)

NODE = _struct(**_NODE_FIELDS)

_EDGE_FIELDS = {
    "action_type": IntegerType(),
    "from_node": NODE,
    "to_node": NODE,
    "from_id": LongType(),
    "to_id": LongType(),
    "resulting_value": IntegerType(),
    "cost": DoubleType(),
}

EDGE = _struct(**_EDGE_FIELDS)
COMPONENT = _struct(seq=LongType(), kind=StringType(), node=NODE, edge=EDGE)
NODE_ROWS = _struct(seq=LongType(), **_NODE_FIELDS)
ACTION_ROWS = _struct(seq=LongType(), **_EDGE_FIELDS)

SNAPSHOT_FILES = _struct(
    path=StringType(),
    site_id=LongType(),
    side=StringType(),
    written_at=TimestampType(),
    content=StringType(),
)
WALK_STARTS = _struct(walker_id=LongType(), id=LongType())
VISIT_LOG = _struct(
    event_id=LongType(),
    run_id=LongType(),
    walker_id=LongType(),
    step=IntegerType(),
    id=LongType(),
    next_id=LongType(),
    match_id=LongType(),
    visited_at=TimestampType(),
    arrived_at=TimestampType(),
)
NODE_CHANGES = _struct(
    change_id=LongType(),
    op=StringType(),
    **_NODE_FIELDS,
    changed_at=TimestampType(),
    arrived_at=TimestampType(),
)
NODE_LABELS = _struct(
    id=LongType(), decoy=BooleanType(), origin_id=LongType(), holdout=BooleanType()
)

SIDES = ("baseline", "observed")

TABLES = {
    "baseline_nodes": NODE_ROWS,
    "observed_nodes": NODE_ROWS,
    "baseline_actions": ACTION_ROWS,
    "observed_actions": ACTION_ROWS,
    "snapshot_files": SNAPSHOT_FILES,
    "watch_nodes": NODE,
    "walk_starts": WALK_STARTS,
    "visit_log": VISIT_LOG,
    "node_changes": NODE_CHANGES,
    "node_labels": NODE_LABELS,
}
