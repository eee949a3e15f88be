"""Builders for small test tables. All data is synthetic, including the corrupt lines."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from walkmatch.schemas import INTEGER_ATTRIBUTES, TABLES

START_TIME = datetime(2025, 3, 3, 23, tzinfo=UTC)

# Intentionally corrupt lines, each covering a different failure mode.
CORRUPT_LINES = [
    "export busy",
    "17",
    "null",
    "{}",
    '[{"seq":1,"kind":"note"}]',
    '{"seq":1,"kind":"note"} trailing',
    '{"seq":1,"kind":"note"},{"seq":2,"kind":"note"}',
    '{"seq":1,"kind":"note"},{"seq":2}]}',
    "{'seq':1,'kind':'note'}",
    '{"seq":1,"kind":"node","node":{"id":1',
    '{"SEQ":1,"kind":"note"}',
    '{"seq":"1","kind":"note"}',
    '{"seq":1.5,"kind":"note"}',
    '{"seq":1,"kind":5}',
    '{"seq":1,"kind":null}',
    '{"seq":1,"kind":"node"}',
    '{"seq":1,"kind":"node","node":[]}',
    '{"seq":1,"kind":"node","node":{"id":null}}',
    '{"seq":1,"kind":"node","node":{"id":1,"props":3000000000}}',
    '{"seq":1,"kind":"node","node":{"id":1,"stored_value":NaN}}',
    '{"seq":1,"kind":"node","node":{"id":1,"stored_value":"NaN"}}',
    '{"seq":1,"kind":"node","node":{"id":1,"valuable":"true"}}',
    '{"seq":1,"kind":"edge","edge":{"from_id":1}}',
    '{"seq":1,"kind":"edge","edge":{"from_id":1,"to_id":2,"to_node":{"id":"x"}}}',
    "\u00a0",
]

IGNORED_LINES = [
    "",
    " \t ",
    '{"seq":900,"kind":"Node","node":{"id":1}}',
    ' {"seq":901,"kind":"remark","note":"zeñu ルカネ \\n \u2028"}\t',
    '{"seq":902,"kind":"node","extra":[1,{}],"node":{"id":99,"stored_value":3,"ID":"x"}}',
    '{"seq":903,"kind":"remark","node":"rack 7"}',
    '{"node":[{"id":[]}],"edge":{"cost":{"a":[1]},"to_node":7},"kind":"remark","seq":904}',
]

_EDGE_CASE_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    1e-20,
    -0.001,
    1e29,
    -1e300,
    2.0**44,
]


def at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def frame(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def node(
    id: int, value: float | None = 0.01, valuable: bool | None = False, **others
) -> dict:
    attributes = dict.fromkeys(INTEGER_ATTRIBUTES, 1)
    return {
        "id": id,
        **attributes,
        "stored_value": value,
        "valuable": valuable,
        **others,
    }


def action(src: int, dst: int, **others) -> dict:
    return {"from_id": src, "to_id": dst, **others}


def make_event(event_id: int, id: int, minutes: float | None = 0, **others) -> dict:
    timestamps = {
        "visited_at": None if minutes is None else at(minutes),
        "arrived_at": at(minutes or 0),
    }
    walker = {"run_id": 1, "walker_id": 1, "step": 0}
    return {"event_id": event_id, "id": id, **walker, **timestamps, **others}


def change(change_id: int, op: str | None, record: dict, minutes: float = 0) -> dict:
    timestamps = {"changed_at": at(minutes), "arrived_at": at(minutes)}
    return {"change_id": change_id, "op": op, **record, **timestamps}


def make_component_lines(nodes: list[dict], actions: list[dict] = ()) -> list[str]:
    records = [("node", n) for n in nodes] + [("edge", a) for a in actions]
    return [
        json.dumps({"seq": i, "kind": kind, kind: r})
        for i, (kind, r) in enumerate(records)
    ]


def append_part_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Append a Parquet part file to a table. ``seq`` defaults to the row index."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [{"seq": i, **row} for i, row in enumerate(rows)]
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    temp_file = table_dir / "_unfinished"
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(TABLES[table])), temp_file
    )
    temp_file.rename(part_file)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table in TABLES:
        append_part_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


class _DirtyTableGenerator:
    """Generate random tables with ties, duplicates, nulls, boundary values and hot keys."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.ids = [*range(-3, 45), 2**40, 2**63 - 1, -(2**63)]

    def maybe(self, value, null_probability: float = 0.1):
        return None if self.random.random() < null_probability else value

    def hot_id(self) -> int:
        return (
            7
            if self.random.random() < 1 / 3
            else self.random.choice([*self.ids, 500, 501])
        )

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows, len(rows))

    def node(self, id: int) -> dict:
        values = [
            0.0,
            self.random.randrange(-4, 30) / 2000,
            self.random.choice(_EDGE_CASE_VALUES),
        ]
        (value,) = self.random.choices(values, [1, 3, 1])
        attributes = {
            name: self.maybe(self.random.randrange(1, 4)) for name in INTEGER_ATTRIBUTES
        }
        return node(id, value, self.maybe(self.random.random() < 0.35), **attributes)

    def like(self, record: dict) -> dict:
        field = self.random.choice(list(record))
        return {**record, field: self.node(record["id"])[field]}

    def actions(self, nodes: list[dict]) -> list[dict]:
        nodes_by_id = {record["id"]: record for record in nodes}

        def make_embedded_node(id: int) -> dict | None:
            source = self.maybe(nodes_by_id.get(id)) or self.node(
                self.random.choice([id, 1, None])
            )
            return self.maybe(self.like(source))

        edges = [
            (self.hot_id(), self.random.choice([*self.ids, 500, 7])) for _ in range(110)
        ]
        edges += [(3, 3), (600, 601), (601, 602), (602, 600), (603, 603), (604, 600)]
        costs = [None, math.nan, math.inf, -1.0, 0.0, 0.1, 0.2, 0.3, 0.5, 0.7, 2.0]
        return [
            action(
                src,
                dst,
                from_node=make_embedded_node(src),
                to_node=make_embedded_node(dst),
                cost=self.random.choice(costs),
            )
            for src, dst in self.with_repeats(edges)
        ]

    def visit_log(self, actions: list[dict]) -> list[dict]:
        rows = []
        event_ids = iter(self.random.sample(range(-5, 995), 1000))
        for _ in range(60):
            walker = {
                "run_id": self.random.choice([-1, 1, 1, 2**50]),
                "walker_id": len(rows) % 9,
            }
            current_id, minutes = self.hot_id(), self.random.randrange(0, 300, 5)
            for step in range(self.random.randrange(1, 8)):
                targets = [a["to_id"] for a in actions if a["from_id"] == current_id]
                next_id = self.random.choice([*targets, *targets, self.hot_id()])
                visit_fields = {
                    "next_id": self.maybe(next_id),
                    "match_id": self.maybe(self.hot_id()),
                }
                row = make_event(
                    next(event_ids),
                    current_id,
                    self.maybe(minutes),
                    step=step,
                    **walker,
                )
                row |= visit_fields | {
                    "arrived_at": at(minutes + self.random.choice([0, 10, 4000]))
                }
                rows += [row] * (self.random.random() < 0.9)
                current_id, minutes = next_id, minutes + self.random.choice(
                    [-5, 0, 5, 10, 10, 15]
                )
        return self.with_repeats(rows)

    def node_changes(self) -> list[dict]:
        ops = [*["upsert"] * 8, "delete", "delete", "UPSERT", "delete ", None]
        rows = [
            change(
                i, self.random.choice(ops), self.node(self.hot_id()), 25 * (i * 7 % 13)
            )
            for i in range(90)
        ]
        return self.with_repeats(rows)

    def file_content(self) -> str | None:
        size = self.random.choice([0, 1, 4, 6, 9, 9])
        nodes = [self.node(self.random.randrange(size)) for _ in range(size)]
        nodes = [n for n in nodes if math.isfinite(n["stored_value"] or 0)]
        edges = [self.random.choices(range(size + 1), k=2) for _ in range(2 * size)]
        lines = make_component_lines(
            nodes, [action(*e, to_node=self.maybe(node(e[1]))) for e in edges]
        )
        lines += self.random.sample(IGNORED_LINES, 2)
        lines += self.random.sample(CORRUPT_LINES, self.random.choice([0, 0, 0, 0, 2]))
        return self.maybe(
            self.random.choice(["\n", "\r\n"]).join(self.with_repeats(lines))
        )

    def snapshot_files(self) -> list[dict]:
        contents = [
            "",
            "\n".join(CORRUPT_LINES),
            *(self.file_content() for _ in range(60)),
        ]
        rows = []
        for i, content in enumerate(contents):
            site = self.random.choice([*range(-1, 12), 3, 3, 3, 3, 3])
            side = self.random.choice(["baseline", "observed"] * 5 + ["Baseline"])
            path = f"site-{site}/{side}/{self.random.choice('aZé～😀')}{i}.jsonl"
            file = {"path": path, "site_id": site, "side": side, "content": content}
            rows.append(file | {"written_at": self.maybe(at(i % 3), 0.3)})
        return rows


def write_dirty_tables(data_dir: Path, seed: int = 1) -> str:
    """Write dirty but schema-valid data for every table to ``data_dir`` and return its path."""
    generator = _DirtyTableGenerator(seed)
    baseline = [generator.node(id) for id in generator.with_repeats(generator.ids[2:])]
    observed = [generator.like(record) for record in baseline[4:]] + [
        generator.node(-3),
        generator.node(7),
    ]
    observed_actions = generator.actions(observed)
    starts = [604, 603, None, 9999, *(generator.hot_id() for _ in range(12))]
    labels = [
        {"id": id, "decoy": generator.maybe(id % 2 == 0), "holdout": id % 3 == 0}
        | {"origin_id": generator.random.choice([id, id, id, None, generator.hot_id()])}
        for id in [*generator.ids, 500]
    ]
    return write_tables(
        data_dir,
        baseline_nodes=baseline,
        observed_nodes=observed,
        baseline_actions=observed_actions[30:] + generator.actions(baseline)[:40],
        observed_actions=observed_actions,
        snapshot_files=generator.snapshot_files(),
        watch_nodes=generator.with_repeats(
            [generator.like(record) for record in baseline] + [node(500)]
        ),
        walk_starts=[
            {"walker_id": walker_id, "id": id} for walker_id, id in enumerate(starts)
        ],
        visit_log=generator.visit_log(observed_actions),
        node_changes=generator.node_changes(),
        node_labels=labels,
    )
