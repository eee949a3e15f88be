"""Brute-force reference implementations of the jobs that have no reference SQL."""

import hashlib
import json
import math
import re
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from walkmatch.schemas import COMPONENT


def load(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def draw(text: str, seed: int = 42) -> int:
    return int(hashlib.md5(f"{seed}:{text}".encode()).hexdigest()[:15], 16)


def pick(candidates: list, text: str, seed: int = 42):
    return candidates[draw(text, seed) % len(candidates)] if candidates else None


def is_match(a: float | None, b: float | None, threshold: float = 0.999) -> bool:
    both_finite = (
        a is not None and b is not None and math.isfinite(a) and math.isfinite(b)
    )
    return both_finite and 1.0 - abs(b - a) > threshold


def build_vertex_map(nodes: list[dict]) -> dict[int, dict]:
    return {node["id"]: node for node in sorted(nodes, key=lambda node: -node["seq"])}


class Network:
    """In-memory representation of an observed graph and its baseline."""

    def __init__(
        self, baseline: list[dict], observed: list[dict], actions: list[dict]
    ) -> None:
        self.baseline = build_vertex_map(baseline)
        self.observed = build_vertex_map(observed)
        self.actions = actions
        self.edges = sorted((action["from_id"], action["to_id"]) for action in actions)
        self.ids = sorted(
            {*self.observed, *(vertex for edge in self.edges for vertex in edge)}
        )
        self.targets = defaultdict(list)
        self.sources = defaultdict(list)
        for src, dst in self.edges:
            self.targets[src].append(dst)
            self.sources[dst].append(src)
        self._known = list(self.baseline.values())
        self._known_values = np.array(
            [node.get("stored_value") for node in self._known], float
        )
        self.matches = cache(self._matches)

    @classmethod
    def load(cls, data_dir: str) -> "Network":
        tables = ("baseline_nodes", "observed_nodes", "observed_actions")
        return cls(*(load(data_dir, table) for table in tables))

    def is_valuable(self, vertex: int) -> bool:
        return bool(self.observed.get(vertex, {}).get("valuable"))

    def _matches(self, vertex: int, threshold: float = 0.999) -> list[dict]:
        value = self.observed.get(vertex, {}).get("stored_value")
        with np.errstate(invalid="ignore", over="ignore"):
            scores = 1.0 - np.abs(self._known_values - np.array(value, float))
        matches = [self._known[i] for i in np.flatnonzero(scores > threshold)]
        return sorted(matches, key=lambda node: (node["stored_value"], node["id"]))

    def entry_points(self, walkers: int, seed: int = 42) -> set[int]:
        seed_ids = [
            pick(sorted(self.observed), f"seed:{w}:0", seed) for w in range(walkers)
        ]
        return {
            pick(self.targets[v] or [v], f"entry:{w}:{v}", seed)
            for w, v in enumerate(seed_ids)
        }

    def walk(self, starts, threshold=0.999, visit_multiple=2, seed=42) -> list[tuple]:
        """Return (step, id, match id, outcome, next id, stop reason) for each visit."""
        max_steps, frontier, visits = (
            visit_multiple * len(self.observed),
            set(starts) - {None},
            [],
        )
        for step in range(max_steps + 1):
            step_visits = [
                self._visit(step, vertex, max_steps, threshold, seed)
                for vertex in frontier
            ]
            visits += step_visits
            frontier = {visit[4] for visit in step_visits} - {None}
        return visits

    def _visit(
        self, step: int, vertex: int, max_steps: int, threshold: float, seed: int
    ) -> tuple:
        match = pick(self.matches(vertex, threshold), f"match:{step}:{vertex}", seed)
        if match and self.is_valuable(vertex) and not match.get("valuable"):
            return step, vertex, match["id"], "failure", None, "halt"
        outcome = "success" if self.is_valuable(vertex) else "not_valuable"
        target = pick(self.targets[vertex], f"hop:{step}:{vertex}", seed)
        reason = "sink" if target is None else "cap" if step == max_steps else None
        return (
            step,
            vertex,
            match and match["id"],
            outcome if match else "no_match",
            target,
            reason,
        )

    def run(
        self, threshold=0.999, walkers=100, visit_multiple=2, seed=42
    ) -> list[tuple]:
        return self.walk(
            self.entry_points(walkers, seed), threshold, visit_multiple, seed
        )


def count_outcomes(visits: list[tuple]) -> tuple[int, int]:
    outcomes = Counter(visit[3] for visit in visits)
    return outcomes["success"], outcomes["failure"]


def search(
    starts, *adjacency_maps: dict, limit: float = math.inf
) -> dict[int, tuple[int, int]]:
    """Map each vertex within ``limit`` hops to (hops, lowest nearest start id) using BFS."""
    visited, frontier, hops = {}, {start: start for start in starts}, 0
    while frontier and hops <= limit:
        visited.update((vertex, (hops, start)) for vertex, start in frontier.items())
        next_frontier = {}
        for vertex, start in frontier.items():
            for neighbor in (
                v for adj in adjacency_maps for v in adj[vertex] if v not in visited
            ):
                next_frontier[neighbor] = min(start, next_frontier.get(neighbor, start))
        frontier, hops = next_frontier, hops + 1
    return visited


def _starts(data_dir: str) -> list[int | None]:
    return [row["id"] for row in load(data_dir, "walk_starts")]


def walk_settings_sweep(data_dir: str):
    network = Network.load(data_dir)
    for threshold in (0.99, 0.999, 0.9999):
        for walkers in (10, 100, 1000):
            visits = network.run(threshold, walkers)
            steps = [visit[0] for visit in visits]
            stats = steps.count(0), len(steps), max(steps)
            yield threshold, walkers, *stats, *count_outcomes(visits)


def run_footprint(data_dir: str):
    visits_by_vertex = defaultdict(list)
    for visit in Network.load(data_dir).run():
        visits_by_vertex[visit[1]].append(visit)
    for vertex, visits in visits_by_vertex.items():
        forwarded = any(visit[0] == 0 or visit[4] is not None for visit in visits)
        step, *_, next_id, _ = visits[-1]
        yield vertex, len(visits), *count_outcomes(visits), step + 1, next_id, forwarded


def decoy_placement(data_dir: str):
    network = Network.load(data_dir)
    routes = defaultdict(dict)
    walkers_by_vertex = defaultdict(set)
    for row in sorted(load(data_dir, "visit_log"), key=lambda row: -row["event_id"]):
        routes[row["run_id"], row["walker_id"]][row["step"]] = (
            row["id"],
            row["match_id"],
        )
    num_successful, covered = 0, set()
    for walker, steps in routes.items():
        valuable_match_steps = [
            s
            for s, (_, m) in steps.items()
            if network.baseline.get(m, {}).get("valuable")
        ]
        success_step = min(
            (
                step
                for step in valuable_match_steps
                if network.is_valuable(steps[step][0])
            ),
            default=None,
        )
        num_successful += success_step is not None
        for step, (vertex, _) in steps.items() if success_step is not None else ():
            if (
                step < success_step
                and vertex in network.observed
                and not network.is_valuable(vertex)
            ):
                walkers_by_vertex[vertex].add(walker)
    for rank in range(1, 21):
        best = max(
            sorted(walkers_by_vertex),
            key=lambda vertex: len(walkers_by_vertex[vertex] - covered),
            default=None,
        )
        if newly_covered := walkers_by_vertex.get(best, set()) - covered:
            covered |= newly_covered
            yield rank, best, len(newly_covered), len(covered) / num_successful


def reachable_from_starts(data_dir: str):
    network = Network.load(data_dir)
    visited = search(set(_starts(data_dir)) & set(network.ids), network.targets)
    return [(vertex, *visited.get(vertex, (None, None))) for vertex in network.ids]


def trap_vertices(data_dir: str):
    network = Network.load(data_dir)
    visited = search(
        [v for v in network.ids if not network.targets[v]], network.sources
    )
    return [
        (v, visited[v][0] if v in visited else None, v not in visited)
        for v in network.ids
    ]


def cheapest_route_to_valuable(data_dir: str):
    network = Network.load(data_dir)
    valid_actions = [
        a
        for a in network.actions
        if a["cost"] is not None and 0 <= a["cost"] < math.inf
    ]
    costs = {v: 0.0 for v in network.ids if network.is_valuable(v)}
    previous_costs = None
    while costs != previous_costs:
        previous_costs = dict(costs)
        for action in valid_actions:
            cost = costs.get(action["to_id"], math.inf) + action["cost"]
            if cost < costs.get(action["from_id"], math.inf):
                costs[action["from_id"]] = cost
    return [(vertex, costs.get(vertex)) for vertex in network.ids]


def _iter_groups(network: Network, get_group):
    visited = set()
    for vertex in network.ids:
        if vertex not in visited:
            group = set(get_group(vertex))
            visited |= group
            yield vertex, group


def weak_components(data_dir: str):
    network = Network.load(data_dir)
    walker_counts = Counter(_starts(data_dir))
    for min_id, group in _iter_groups(
        network, lambda v: search([v], network.targets, network.sources)
    ):
        totals = (
            len(group),
            sum(map(network.is_valuable, group)),
            sum(walker_counts[v] for v in group),
        )
        yield from ((vertex, min_id, *totals) for vertex in group)


def cycle_groups(data_dir: str):
    network = Network.load(data_dir)

    def find_strong_component(vertex: int) -> set[int]:
        return set(search([vertex], network.targets)) & set(
            search([vertex], network.sources)
        )

    for min_id, group in _iter_groups(network, find_strong_component):
        is_cyclic = len(group) > 1 or min_id in network.targets[min_id]
        is_closed = all(group.issuperset(network.targets[vertex]) for vertex in group)
        yield from (
            (vertex, min_id, len(group), is_cyclic, is_closed) for vertex in group
        )


def expected_outcomes(data_dir: str, max_steps: int = 8):
    network = Network.load(data_dir)

    @cache
    def compute_expectation(vertex: int, steps_left: int) -> np.ndarray:
        matches = network.matches(vertex) if network.is_valuable(vertex) else []
        flags = [bool(match["valuable"]) for match in matches]
        p_success, p_failure = (
            flags.count(flag) / max(len(flags), 1) for flag in (True, False)
        )
        downstream = [
            compute_expectation(v, steps_left - 1)
            for v in network.targets[vertex]
            if steps_left
        ]
        return np.array([1, p_success, p_failure]) + (1 - p_failure) * (
            np.mean(downstream, axis=0) if downstream else 0
        )

    return [
        (vertex, *compute_expectation(vertex, max_steps).tolist())
        for vertex in network.ids
    ]


def outcome_rate_estimate(data_dir: str):
    network = Network.load(data_dir)
    if not network.observed:
        return [(None, None, None)]
    expectations = {
        vertex: values[::-1] for vertex, *values in expected_outcomes(data_dir)
    }
    entry_expectations = [
        [expectations[v] for v in network.targets[o] or [o]] for o in network.observed
    ]
    return [
        np.mean(
            [np.mean(entry, axis=0) for entry in entry_expectations], axis=0
        ).tolist()
    ]


def walk_rank(data_dir: str):
    network = Network.load(data_dir)
    if not network.observed:
        return []
    index = {vertex: i for i, vertex in enumerate(network.ids)}
    restart = np.array([v in network.observed for v in network.ids]) / len(
        network.observed
    )
    src, dst = (
        np.array([index[edge[end]] for edge in network.edges], int) for end in (0, 1)
    )
    out_degree = np.bincount(src, minlength=len(index))
    ranks = restart
    for _ in range(1000):
        contributions = np.bincount(
            dst, 0.85 * ranks[src] / out_degree[src], len(index)
        )
        ranks = contributions + (1 - contributions.sum()) * restart
    return zip(network.ids, ranks.tolist())


def _matches_type(value, data_type) -> bool:
    if value is None:
        return True
    if isinstance(data_type, StructType):
        return type(value) is dict and all(
            _matches_type(value.get(f.name), f.dataType) for f in data_type
        )
    type_name = data_type.simpleString()
    if bits := {"int": 31, "bigint": 63}.get(type_name):
        return type(value) is int and -(2**bits) <= value < 2**bits
    return (
        type(value)
        in {"double": (int, float), "boolean": (bool,), "string": (str,)}[type_name]
    )


def parse_line(line: str) -> dict | None:
    """Parse a JSON line into a component record, or return None if it is corrupt."""
    try:
        record = json.loads(line, parse_constant=int)
    except ValueError:
        return None
    if type(record) is not dict:
        return None
    kind = record.get("kind")
    if not _matches_type(
        {name: record[name] for name in record if name in ("seq", "kind", kind)},
        COMPONENT,
    ):
        return None
    keys = {"node": ["id"], "edge": ["from_id", "to_id"]}.get(kind, [])
    required = [
        record.get("seq"),
        kind,
        *((record.get(kind) or {}).get(key) for key in keys),
    ]
    return None if None in required else record


class SnapshotFile:
    """A parsed row of the snapshot archive."""

    def __init__(self, row: dict) -> None:
        self.path = row["path"]
        self.written_at = row["written_at"]
        self.place = row["site_id"], row["side"]
        lines = enumerate(re.split("\r?\n", row["content"] or ""), 1)
        parsed = {
            line_number: parse_line(line)
            for line_number, line in lines
            if line.strip(" \t")
        }
        self.corrupt = [
            line_number for line_number, record in parsed.items() if record is None
        ]
        self.readable = row["content"] is not None and not self.corrupt
        self.nodes, self.edges = (
            [
                {**r[kind], "seq": r["seq"]}
                for r in parsed.values()
                if r and r["kind"] == kind
            ]
            for kind in ("node", "edge")
        )


def load_archive(data_dir: str) -> list[SnapshotFile]:
    return sorted(
        map(SnapshotFile, load(data_dir, "snapshot_files")), key=lambda file: file.path
    )


def _get_first_readable_files(files: list[SnapshotFile]) -> dict[tuple, SnapshotFile]:
    return {file.place: file for file in reversed(files) if file.readable}


def _to_double(value: float | None) -> float | None:
    return None if value is None else float(value)


def component_scan(data_dir: str):
    for file in load_archive(data_dir):
        for n in file.nodes:
            depth = 1 if n.get("current_depth") is None else n["current_depth"]
            values = (
                n["id"],
                depth,
                _to_double(n.get("stored_value")),
                bool(n.get("valuable")),
            )
            yield file.path, "node", n["seq"], *values, *[None] * 7
        for e in file.edges:
            embedded_ids = [
                (e.get(endpoint) or {}).get("id")
                for endpoint in ("from_node", "to_node")
            ]
            edge_fields = e.get("action_type"), e["from_id"], e["to_id"], *embedded_ids
            payload = e.get("resulting_value"), _to_double(e.get("cost"))
            yield file.path, "edge", e["seq"], *[None] * 4, *edge_fields, *payload
        yield from ((file.path, "corrupt", *[None] * 12) for _ in file.corrupt)


def _cast_value(value, data_type):
    if value is not None and isinstance(data_type, StructType):
        return {
            field.name: _cast_value(value.get(field.name), field.dataType)
            for field in data_type
        }
    return _to_double(value) if data_type.simpleString() == "double" else value


def component_split(data_dir: str):
    node_schema, edge_schema = (COMPONENT[kind].dataType for kind in ("node", "edge"))
    for file in load_archive(data_dir):
        for n in file.nodes:
            yield file.path, "node", n["seq"], *_cast_value(n, node_schema).values(), *[
                None
            ] * len(edge_schema)
        for e in file.edges:
            yield file.path, "edge", e["seq"], *[None] * len(node_schema), *_cast_value(
                e, edge_schema
            ).values()


def scan_skip_corrupt(data_dir: str):
    for file in load_archive(data_dir):
        counts = (len(file.nodes), len(file.edges)) if file.readable else (0, 0)
        yield file.path, file.readable, len(file.corrupt), min(
            file.corrupt, default=None
        ), *counts


def first_snapshot(data_dir: str):
    for site_side, file in _get_first_readable_files(load_archive(data_dir)).items():
        network = Network([], file.nodes, file.edges)
        for vertex in network.ids:
            node = network.observed.get(vertex)
            values = node and (
                _to_double(node.get("stored_value")),
                network.is_valuable(vertex),
            )
            out_degree = len(network.targets[vertex])
            yield *site_side, vertex, file.path, node is None, *(
                values or (None, None)
            ), out_degree


def site_reports_from_files(data_dir: str):
    files = load_archive(data_dir)
    first_files = _get_first_readable_files(files)
    for site in {file.place[0] for file in files}:
        baseline = first_files.get((site, "baseline"))
        observed = first_files.get((site, "observed"))
        if not baseline or not observed:
            result = "missing", None, None
        elif not baseline.nodes or not observed.nodes:
            result = "invalid", None, None
        else:
            result = "ok", *count_outcomes(
                Network(baseline.nodes, observed.nodes, observed.edges).run()
            )
        yield site, baseline and baseline.path, observed and observed.path, *result


def stream_snapshot_ingest(data_dir: str):
    files_by_site_side = defaultdict(list)
    for file in load_archive(data_dir):
        files_by_site_side[file.place].append(file)
    for site_side, files in files_by_site_side.items():
        valid = [file for file in files if file.readable and file.nodes]
        latest = max(
            valid,
            key=lambda f: (bool(f.written_at), f.written_at, f.path),
            default=None,
        )
        summary = (
            (latest.path, len(latest.nodes), len(latest.edges))
            if latest
            else (None,) * 3
        )
        yield *site_side, len(files), len(files) - len(valid), *summary


# Relative tolerance for comparing doubles, for each job implemented in this module.
TOLERANCES = {
    "walk_settings_sweep": 0.0,
    "run_footprint": 0.0,
    "decoy_placement": 0.0,
    "reachable_from_starts": 0.0,
    "trap_vertices": 0.0,
    "cheapest_route_to_valuable": 1e-12,
    "weak_components": 0.0,
    "cycle_groups": 0.0,
    "expected_outcomes": 1e-12,
    "outcome_rate_estimate": 1e-12,
    "walk_rank": 0.01,
    "component_scan": 0.0,
    "component_split": 0.0,
    "scan_skip_corrupt": 0.0,
    "first_snapshot": 0.0,
    "site_reports_from_files": 0.0,
    "stream_snapshot_ingest": 0.0,
}
