"""Vectorized simulation of all walkers in a set of small regions within a single task.

The input is an Arrow table built by ``confined.Confined``, in which each row populates one of the
structs ``walker``, ``source``, ``edge``, ``hazard`` and ``decoy``. As in the join-based walk, paths
are sampled in batches of steps and then truncated at the first stop condition.
"""

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STOP_REASONS = (None, "halt", "sink", "random", "cap")
_GOES_ON, _HALT, _SINK, _RANDOM, _CAP = range(len(_STOP_REASONS))

# The number of steps per batch doubles until a batch reaches about this many visits.
_VISITS_PER_ROUND = 2**15


class _VisitBatch(NamedTuple):
    """Visits for one batch of steps. Walkers are merged only within the same ``lane``."""

    step: np.ndarray
    lane: np.ndarray
    vertex: np.ndarray
    target: np.ndarray
    reason: np.ndarray
    success: np.ndarray


class LocalWalkSimulator:
    """In-memory equivalent of ``walks.MergingWalk``. Vertex indices are unique across graphs."""

    def __init__(
        self, table: pa.Table, first_step: int, seed: int, stop_below: int
    ) -> None:
        self._first_step = first_step
        self._seed = seed
        self._stop_below = stop_below
        self._parts = {
            name: table[name].drop_null().combine_chunks()
            for name in table.schema.names
        }
        self._walkers = self._parts["walker"]
        lanes = pc.dictionary_encode(self._walkers.field("lane")).indices.to_numpy()
        _, self._leaders, self._lanes = np.unique(
            lanes, return_index=True, return_inverse=True
        )

        slot_order = np.argsort(self._field("source", "first_slot"))
        degrees = self._field("source", "degree")[slot_order]
        graphs = self._code("source", "graph")
        graphs = [
            self._code("walker", "graph"),
            graphs[slot_order],
            graphs[slot_order].repeat(degrees),
        ]
        ids = [self._field("walker", "id"), self._field("source", "id")[slot_order]]
        ids.append(self._field("edge", "id")[np.argsort(self._field("edge", "slot"))])
        self._ids, id_indices = np.unique(np.concatenate(ids), return_inverse=True)
        keys, vertices = np.unique(
            self._key(np.concatenate(graphs), id_indices), return_inverse=True
        )
        self._places = keys % len(self._ids)
        self._starts, sources, targets = np.split(
            vertices, np.cumsum([len(lanes), len(degrees)])
        )
        # Give each sink a self-loop so that all paths have the same length.
        self._targets = np.concatenate([np.arange(len(keys)), targets])
        self._first_slots = np.arange(len(keys))
        self._degrees = np.zeros(len(keys), np.int64)
        self._first_slots[sources] = len(keys) + np.cumsum(degrees) - degrees
        self._degrees[sources] = degrees

    def _field(self, struct_name: str, name: str) -> np.ndarray:
        if struct_name not in self._parts:
            return np.zeros(0, np.int64)
        return self._parts[struct_name].field(name).to_numpy()

    def _code(self, struct_name: str, name: str) -> np.ndarray:
        """Encode each value as its index in the walker field of the same name, or -1 if absent."""
        if struct_name not in self._parts:
            return np.zeros(0, np.int64)
        indices = pc.index_in(
            self._parts[struct_name].field(name), self._walkers.field(name)
        )
        return indices.fill_null(-1).to_numpy().astype(np.int64)

    def _key(self, group_codes: np.ndarray, id_indices: np.ndarray) -> np.ndarray:
        """Combine each group code and id index into a composite integer key."""
        return group_codes * len(self._ids) + id_indices

    def _draws(self, tag: str, steps: list[int], vertices: np.ndarray) -> np.ndarray:
        """Compute the same pseudorandom values as ``draws.draw_sql`` for the given visits."""
        ids = self._ids[self._places[vertices]].tolist()
        payloads = (
            f"{self._seed}:{tag}:{step}:{id}".encode() for step, id in zip(steps, ids)
        )
        digests = b"".join([hashlib.md5(payload).digest() for payload in payloads])
        return (np.frombuffer(digests, ">u8")[::2] >> 4).astype(np.int64)

    def _routes(self, vertices: np.ndarray, steps: range) -> np.ndarray:
        """Return walker positions at the start and after each step, ignoring stop conditions."""
        positions = [vertices]
        for step in steps:
            slots = self._first_slots[positions[-1]]
            degrees = self._degrees[positions[-1]]
            if len(branch_indices := (degrees > 1).nonzero()[0]):
                draws = self._draws(
                    "hop", [step] * len(branch_indices), positions[-1][branch_indices]
                )
                slots[branch_indices] += draws % degrees[branch_indices]
            positions.append(self._targets[slots])
        return np.array(positions)

    def _rules(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted hazard keys and their match statistics, ending in a no-hazard sentinel."""
        ids = self._field("hazard", "id")
        keys = self._key(self._code("hazard", "variant"), self._ids.searchsorted(ids))
        keys[~np.isin(ids, self._ids)] = -1
        order = np.argsort(keys)
        names = ("first_match", "n_matches", "n_valuable")
        match_stats = [
            np.append(self._field("hazard", name)[order], 0) for name in names
        ]
        return np.append(keys[order], np.iinfo(np.int64).max), np.array(match_stats)

    def _legs(self) -> Iterator[_VisitBatch]:
        (hazard_keys, match_stats), decoy_ranks = self._rules(), self._field(
            "decoy", "rank"
        )
        variants = self._code("walker", "variant")[self._leaders]
        step_limits = self._field("walker", "cap")[self._leaders]
        steps = range(self._first_step, self._first_step + 1)
        lanes, vertices = self._lanes, self._starts
        while len(lanes):
            paths = self._routes(vertices, steps)
            step, lane, vertex = np.broadcast_arrays(
                np.array(steps)[:, None], lanes, paths[:-1]
            )
            keys = self._key(variants[lane], self._places[vertex])
            indices = hazard_keys.searchsorted(keys)
            first_match, n_matches, n_valuable = match_stats[
                :, np.where(hazard_keys[indices] == keys, indices, -1)
            ]
            halted = n_valuable < n_matches
            needs_draw = halted & (n_valuable > 0)
            offsets = (
                self._draws("match", step[needs_draw].tolist(), vertex[needs_draw])
                % n_matches[needs_draw]
            )
            halted[needs_draw] = np.isin(first_match[needs_draw] + offsets, decoy_ranks)
            random_stops = np.full(halted.shape, self._stop_below > 0)
            stop_draws = self._draws(
                "stop", step[random_stops].tolist(), vertex[random_stops]
            )
            random_stops[random_stops.copy()] = stop_draws < self._stop_below
            stop_conditions = [
                halted,
                self._degrees[vertex] == 0,
                random_stops,
                step == step_limits[lane],
            ]
            reason = np.select(stop_conditions, [_HALT, _SINK, _RANDOM, _CAP], _GOES_ON)

            visit_indices = np.flatnonzero(np.cumsum(reason, axis=0) == reason)
            dedup_keys = ((step - steps.start) * len(step_limits) + lane) * len(
                self._places
            ) + vertex
            visit_indices = visit_indices[
                np.unique(dedup_keys.flat[visit_indices], return_index=True)[1]
            ]
            columns = step, lane, vertex, paths[1:], reason, (n_matches > 0) & ~halted
            batch = _VisitBatch(*(column.flat[visit_indices] for column in columns))
            yield batch
            active = (batch.step == steps[-1]) & (batch.reason == _GOES_ON)
            lanes = batch.lane[active]
            vertices = batch.target[active]
            n_steps = min(2 * len(steps), _VISITS_PER_ROUND // (len(lanes) + 1) + 1)
            steps = range(steps.stop, steps.stop + n_steps)

    def visits(self) -> Iterator[pa.RecordBatch]:
        """Yield every visit with its lane's representative ``walker``, in bounded-size batches."""
        for batch in self._legs():
            no_next_hop = ~np.isin(batch.reason, (_GOES_ON, _CAP))
            yield pa.record_batch(
                {
                    "walker": self._walkers.take(self._leaders[batch.lane]),
                    "step": pa.array(batch.step, pa.int32()),
                    "id": self._ids[self._places[batch.vertex]],
                    "next_id": pa.array(
                        self._ids[self._places[batch.target]], mask=no_next_hop
                    ),
                    "stop_reason": pa.array(_STOP_REASONS).take(batch.reason),
                }
            )

    def counts(self) -> Iterator[pa.RecordBatch]:
        """Yield a ``walker`` and partial aggregates per lane for ``walks.MergingWalk.summary``."""
        counts = np.zeros((5, len(self._leaders)), np.int64)
        starts, visits, last_step, successes, failures = counts
        for batch in self._legs():
            np.add.at(starts, batch.lane[batch.step == 0], 1)
            np.add.at(visits, batch.lane, 1)
            np.maximum.at(last_step, batch.lane, batch.step)
            np.add.at(successes, batch.lane[batch.success], 1)
            np.add.at(failures, batch.lane[batch.reason == _HALT], 1)
        yield pa.record_batch(
            {
                "walker": self._walkers.take(self._leaders),
                "starts": starts,
                "visits": visits,
                "last_step": pa.array(last_step, pa.int32()),
                "successes": successes,
                "failures": failures,
            }
        )
