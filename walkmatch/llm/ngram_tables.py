"""Hash-partitioned n-gram tables, with aggregation and lookup operations over a corpus.

A corpus is stored in *chunks* of whole documents. Each n-gram is keyed by a 64-bit hash, and tables
are range-partitioned on that hash into *shards*. A chunk sends each shard one packed row of its
distinct n-grams, either to aggregate their values or to look them up. Even a hot key therefore
reaches its shard at most once per chunk, and tokens are never exploded into individual rows. Shards
respond to senders in the same pass as the aggregation, so the keys do not have to be sent again.

With millions of shards, packed rows would shrink to single n-grams, so each hop splits its input
into at most ``FAN_OUT`` rows. Above that limit, rows pass through *relays*, each of which merges a
wide key range from many chunks and repartitions it more finely. Responses follow the reverse path.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from walkmatch.llm.columns import named, sanitize_text
from walkmatch.llm.words import GOLDEN_RATIO_64, TokenizedTexts, slice_batches, mix
from walkmatch.runtime.scratch import Stored, store, store_and_release_intermediates

BLOCKS_SCHEMA = "sender bigint, shard int, keys binary, values binary"
FAN_OUT = 4096

_REQUESTS_SCHEMA = "sender bigint, shard int, keys binary"
_RESPONSES_SCHEMA = "sender bigint, shard int, values binary"

_START, _END = np.uint64(0), np.uint64(1)
# Small tables are still spread over up to this many shards, adding one shard per this many tokens.
_SPREAD_SHARDS, _SPREAD_TOKENS = 128, 1 << 16


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress a numeric array, so that unused high bytes compress away."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpack(packed: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return planes.reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed, np.uint64))


@dataclass(frozen=True)
class Grams:
    """Sorted distinct ``keys``, and an index into them for each token of a chunk."""

    keys: np.ndarray
    of_token: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "Grams":
        """Like ``np.unique`` with its inverse, in half the memory. ``keys`` is sorted in place."""
        order = keys.argsort()
        keys.sort()
        is_first = np.insert(keys[1:] != keys[:-1], 0, True)
        inverse = np.empty(len(keys), np.int32)
        inverse[order] = is_first.cumsum(dtype=np.int32) - 1
        return cls(keys[is_first], inverse)


class TokenChunk:
    """The tokens of a group of documents: each document's words, followed by an end marker."""

    def __init__(self, row: pa.Table | pa.RecordBatch) -> None:
        self.number = row["chunk"][0].as_py()
        self.ids = row["ids"][0].values
        self.lengths = row["lengths"][0].values.to_numpy()
        self.first = np.cumsum(self.lengths) - self.lengths
        vocabulary = row["vocabulary"][0].as_py()
        tokens = row["tokens"][0].as_py()
        self._grams = [Grams(_unpack_keys(vocabulary), _unpack(tokens, np.int32))]
        self._contexts: dict[int, Grams] = {}

    def contexts(self, order: int) -> Grams:
        """Return each token's preceding context for this n-gram order. Texts are left-padded."""
        if order not in self._contexts:
            lower_order = self.grams(order - 1)
            indices = np.roll(lower_order.of_token, 1) + 1
            indices[self.first] = 0
            keys = np.insert(lower_order.keys, 0, _START)
            used = np.zeros(len(keys), bool)
            used[indices] = True
            self._contexts[order] = Grams(
                keys[used], (used.cumsum(dtype=np.int32) - 1)[indices]
            )
        return self._contexts[order]

    def _keys(self, order: int) -> np.ndarray:
        contexts = self.contexts(order)
        unigrams = self._grams[0]
        keys = mix(contexts.keys + GOLDEN_RATIO_64)[contexts.of_token]
        keys += unigrams.keys[unigrams.of_token]
        return keys

    def grams(self, order: int) -> Grams:
        """Return the n-gram of this order that ends at each token."""
        while len(self._grams) < order:
            self._grams.append(Grams.of(self._keys(len(self._grams) + 1)))
        return self._grams[order - 1]

    def counts(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-gram keys and their counts. Cheaper than :meth:`grams`."""
        if order == 1:
            return self._grams[0].keys, np.bincount(self._grams[0].of_token)
        return np.unique(self._keys(order), return_counts=True)


def _encode_chunk(
    parts: list[tuple[pa.Array, np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    ids, lengths, tokens = zip(*parts)
    encoded = pc.dictionary_encode(np.concatenate(tokens))
    vocabulary, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    ids = pa.concat_arrays(ids)
    lengths = np.concatenate(lengths)
    return pa.record_batch(
        {
            "size": [len(encoded)],
            "lengths": [lengths],
            "vocabulary": [_pack_keys(vocabulary)],
            "tokens": [_pack(ranks.astype(np.int32)[encoded.indices.to_numpy()])],
            "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
        }
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenChunk]:
    return (
        TokenChunk(batch.slice(row, 1))
        for batch in batches
        for row in range(len(batch))
    )


def _plan_fanouts(shards: int) -> list[int]:
    """Return the number of key ranges at each hop, ending with ``shards``."""
    return (
        [*_plan_fanouts(ceil(shards / FAN_OUT)), shards]
        if shards > FAN_OUT
        else [shards]
    )


def partition_into_blocks(
    sender: int, shards: int, keys: np.ndarray, values: np.ndarray | None = None
) -> pa.Table:
    """Partition sorted keys into ``BLOCKS_SCHEMA`` rows. ``values`` has a row per value column."""
    shard_ids = (keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    starts = [0, *(np.flatnonzero(shard_ids[1:] != shard_ids[:-1]) + 1).tolist()]
    parts = [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(keys)])
    ]
    columns = {
        "sender": [sender] * len(parts),
        "shard": shard_ids[starts].astype(np.int32),
        "keys": [_pack_keys(keys[part]) for part in parts],
    }
    if values is not None:
        columns["values"] = [_pack(values[:, part]) for part in parts]
    return pa.table(columns)


def _unpack_block_keys(blocks: pa.Table) -> list[np.ndarray]:
    return [_unpack_keys(packed) for packed in blocks["keys"].to_pylist()]


def _sum_by_key(
    blocks: pa.Table, dtype: type
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys of ``BLOCKS_SCHEMA`` rows, their sums and each row's key indices."""
    block_keys = _unpack_block_keys(blocks)
    block_values = [_unpack(packed, dtype) for packed in blocks["values"].to_pylist()]
    columns = np.hstack(
        [
            values.reshape(-1, len(keys))
            for keys, values in zip(block_keys, block_values)
        ]
    )
    grams = Grams.of(np.concatenate(block_keys))
    sums = np.array([np.bincount(grams.of_token, column) for column in columns], dtype)
    return (
        grams.keys,
        sums,
        np.split(grams.of_token, np.cumsum([len(keys) for keys in block_keys])[:-1]),
    )


def _relay_sums(by_relay: GroupedData, shards: int, dtype: type) -> DataFrame:
    def merge_blocks(blocks: pa.Table) -> pa.Table:
        return partition_into_blocks(
            blocks["receiver"][0].as_py(), shards, *_sum_by_key(blocks, dtype)[:2]
        )

    return by_relay.applyInArrow(merge_blocks, BLOCKS_SCHEMA)


def _relay_requests(by_relay: GroupedData, shards: int) -> DataFrame:
    def merge_requests(requests: pa.Table) -> pa.Table:
        keys = Grams.of(np.concatenate(_unpack_block_keys(requests))).keys
        return partition_into_blocks(requests["receiver"][0].as_py(), shards, keys)

    return by_relay.applyInArrow(merge_requests, _REQUESTS_SCHEMA)


def _concat_in_key_order(blocks: pa.Table, width: int, dtype: type) -> np.ndarray:
    """Concatenate block values in key order. Each block must come from a different shard."""
    packed_values = blocks.sort_by("shard")["values"].to_pylist()
    return np.hstack(
        [_unpack(packed, dtype).reshape(width, -1) for packed in packed_values]
    )


def _serve_requests(
    width: int, dtype: type, questions: pa.Table, source: pa.Table
) -> pa.Table:
    """Look up the requested keys in a table shard, or in the responses to the merged requests."""
    request_keys = _unpack_block_keys(questions)
    source_keys = np.zeros(1, np.uint64)
    values = np.zeros((width, 1), dtype)
    if len(source):
        is_table = "keys" in source.column_names
        source_keys = (
            _unpack_block_keys(source)[0]
            if is_table
            else Grams.of(np.concatenate(request_keys)).keys
        )
        values = _concat_in_key_order(source, width, dtype)
    packed_values = []
    for keys in request_keys:
        indices = np.minimum(np.searchsorted(source_keys, keys), len(source_keys) - 1)
        packed_values.append(_pack(values[:, indices] * (source_keys[indices] == keys)))
    senders = questions.select(["sender", "shard"])
    return senders.append_column("values", pa.array(packed_values, pa.binary()))


@dataclass(frozen=True)
class ShardedTable:
    """A table of ``width`` values per n-gram, stored as one block per shard."""

    frame: DataFrame
    shards: int
    width: int
    dtype: type


@dataclass(frozen=True)
class LookupResponses:
    """``width`` values per requested key, in rows keyed by the requesting chunk."""

    frame: DataFrame
    width: int
    dtype: type


@dataclass(frozen=True)
class AggregatedTable:
    """A table aggregated from chunks, with its metrics and the responses to those chunks."""

    frame: DataFrame
    metrics: dict
    answers: LookupResponses


@dataclass(frozen=True)
class Corpus:
    """Tokenised documents, stored as chunks."""

    chunks: Stored
    chunk_tokens: int

    @classmethod
    def encode(cls, docs: DataFrame, id: str, text: str, chunk_tokens: int) -> "Corpus":
        """Tokenise the documents, emitting a chunk once ``chunk_tokens`` tokens are buffered."""

        def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffer, buffered_tokens = [], 0
            for batch in slice_batches(batches, "text"):
                words = TokenizedTexts(batch["text"])
                tokens = np.insert(words.hashes(), words.first + words.counts, _END)
                buffer.append((batch["id"], words.counts + 1, tokens))
                buffered_tokens += len(tokens)
                if buffered_tokens >= chunk_tokens:
                    yield _encode_chunk(buffer)
                    buffer, buffered_tokens = [], 0
            if buffer:
                yield _encode_chunk(buffer)

        texts = docs.select(named(id).alias("id"), sanitize_text(text).alias("text"))
        schema = StructType.fromDDL(
            "size bigint, lengths array<bigint>, vocabulary binary, tokens binary"
        ).add("ids", ArrayType(texts.schema["id"].dataType))
        chunks = texts.mapInArrow(build_chunks, schema).withColumn(
            "chunk", F.monotonically_increasing_id()
        )
        return cls(store(chunks, tokens="sum(size)"), chunk_tokens)

    @property
    def tokens(self) -> int:
        """The number of tokens, including end markers."""
        return self.chunks.metrics["tokens"] or 0

    @property
    def shards(self) -> int:
        """The shard count for this corpus's tables, chosen so no shard is larger than a chunk."""
        min_shards = min(_SPREAD_SHARDS, self.tokens // _SPREAD_TOKENS + 1)
        return max(ceil(self.tokens / self.chunk_tokens), min_shards)

    def map(self, func: Callable[[TokenChunk], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each chunk and return the resulting rows."""

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _iter_chunks(batches):
                yield from func(chunk).to_batches()

        return self.chunks.frame.mapInArrow(map_partition, schema)

    @property
    def first_cut(self) -> int:
        """The first-hop fan-out to pass to :func:`partition_into_blocks` for :meth:`summed`."""
        return _plan_fanouts(self.shards)[0]

    def _lanes(self, num_ranges: int) -> int:
        """Return the number of salts per key range that gives each task about one chunk's keys."""
        return max(round(self.tokens / self.chunk_tokens / num_ranges), 1)

    def _addressed(self, blocks: DataFrame, num_ranges: int) -> GroupedData:
        num_salts = self._lanes(num_ranges)
        receiver = F.expr(f"shard * {num_salts}L + pmod(hash(sender), {num_salts})")
        return blocks.withColumn("receiver", receiver).groupBy("receiver")

    def summed(
        self,
        blocks: DataFrame,
        dtype: type,
        finalize: Callable,
        schema: str,
        **metrics: str,
    ) -> AggregatedTable:
        """Sum the chunks' ``blocks`` by key, store the table, and build each chunk's responses.

        ``finalize`` takes the keys and sums of a shard. It returns the shard's row of the table and
        one response value per key, which is returned to that key's senders.
        """

        def aggregate_shard(shard_blocks: pa.Table) -> pa.Table:
            keys, sums, key_indices = _sum_by_key(shard_blocks, dtype)
            block, response_values = finalize(keys, sums)
            packed_values = pa.array(
                [_pack(response_values[indices]) for indices in key_indices],
                pa.binary(),
            )
            responses = shard_blocks.select(["sender", "shard"]).append_column(
                "values", packed_values
            )
            return pa.concat_tables([block, responses], promote_options="default")

        relay_inputs = {}
        for num_ranges, next_num_ranges in pairwise(_plan_fanouts(self.shards)):
            relay_inputs[num_ranges] = store(blocks)
            blocks = _relay_sums(
                self._addressed(relay_inputs[num_ranges].frame, num_ranges),
                next_num_ranges,
                dtype,
            )
        combined = blocks.groupBy("shard").applyInArrow(aggregate_shard, schema)
        stored = store(combined.selectExpr("*", "keys IS NULL AS is_answer"), **metrics)
        responses = stored.frame.where("is_answer").select("sender", "shard", "values")
        for num_ranges, relay_input in reversed(relay_inputs.items()):
            by_relay = responses.withColumnRenamed("sender", "receiver").groupBy(
                "receiver"
            )
            cogrouped = self._addressed(
                relay_input.frame.drop("values"), num_ranges
            ).cogroup(by_relay)
            responses = store(
                cogrouped.applyInArrow(
                    partial(_serve_requests, 1, dtype), _RESPONSES_SCHEMA
                )
            ).frame
            relay_input.release()
        table = stored.frame.where("NOT is_answer").drop("is_answer")
        return AggregatedTable(
            table, stored.metrics, LookupResponses(responses, 1, dtype)
        )

    def _answers(
        self, table: ShardedTable, questions: DataFrame, fanouts: list[int]
    ) -> DataFrame:
        """Look up the keys in each row of ``questions``, returning 0 for missing keys."""
        if fanouts[1:]:
            questions = store(questions).frame
            merged_requests = _relay_requests(
                self._addressed(questions, fanouts[0]), fanouts[1]
            )
            source = self._answers(
                table, merged_requests, fanouts[1:]
            ).withColumnRenamed("sender", "receiver")
        else:
            num_salts = self._lanes(table.shards)
            receivers = f"explode(sequence(shard * {num_salts}L, (shard + 1) * {num_salts}L - 1))"
            source = table.frame.withColumn("receiver", F.expr(receivers))
        cogrouped = self._addressed(questions, fanouts[0]).cogroup(
            source.groupBy("receiver")
        )
        return cogrouped.applyInArrow(
            partial(_serve_requests, table.width, table.dtype), _RESPONSES_SCHEMA
        )

    def look_up(
        self, table: ShardedTable, get_keys: Callable[[TokenChunk], np.ndarray]
    ) -> LookupResponses:
        """Look up each chunk's keys in ``table``. ``get_keys`` must return ascending keys."""
        fanouts = _plan_fanouts(table.shards)
        requests = self.map(
            lambda chunk: partition_into_blocks(
                chunk.number, fanouts[0], get_keys(chunk)
            ),
            _REQUESTS_SCHEMA,
        )
        responses = store_and_release_intermediates(
            partial(self._answers, table, requests, fanouts)
        )
        return LookupResponses(responses.frame, table.width, table.dtype)

    def map_with(
        self,
        lookups: Mapping[str, LookupResponses],
        func: Callable[[TokenChunk, dict[str, np.ndarray]], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Like :meth:`map`, with each chunk's responses from :meth:`look_up` or :meth:`summed`.

        ``func`` also receives a dict from each lookup's name to its values, in requested key order.
        """
        layouts = {
            name: (lookup.width, lookup.dtype) for name, lookup in lookups.items()
        }
        responses = [
            lookup.frame.withColumn("name", F.lit(name))
            for name, lookup in lookups.items()
        ]

        def map_chunk(chunk: pa.Table, chunk_responses: pa.Table) -> pa.Table:
            values = {
                name: _concat_in_key_order(
                    chunk_responses.filter(pc.equal(chunk_responses["name"], name)),
                    *layout,
                )
                for name, layout in layouts.items()
            }
            return func(TokenChunk(chunk), values)

        by_chunk = reduce(DataFrame.union, responses).groupBy("sender")
        return (
            self.chunks.frame.groupBy("chunk")
            .cogroup(by_chunk)
            .applyInArrow(map_chunk, schema)
        )
