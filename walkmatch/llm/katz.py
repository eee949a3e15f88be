"""An n-gram language model with Good-Turing discounting and backoff (Katz, 1987).

The probability of an observed n-gram is its discounted count divided by its context's total. An
unseen n-gram gets the context's backoff weight times its lower-order probability. The weight is the
mass reserved by discounting divided by the lower-order mass of the unseen tokens, so the
probabilities for every context sum to exactly one. At the unigram level, the reserved mass goes to
the unknown word. If discounting reserves no mass for a context, a pseudocount of one is added for
unseen tokens, so that no text has zero probability.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from walkmatch.llm.ngram_tables import (
    BLOCKS_SCHEMA,
    LookupResponses,
    TokenChunk,
    Corpus,
    AggregatedTable,
    ShardedTable,
    partition_into_blocks,
)
from walkmatch.runtime import files
from walkmatch.runtime.scratch import (
    eager_shuffle_cleanup,
    store_and_release_intermediates,
)

CHUNK_TOKENS = 1 << 21

_TOKEN_BATCH_SIZE = 1 << 16


def compute_good_turing_discounts(frequencies: Sequence[int]) -> list[float]:
    """Return Katz discount factors for counts 0 to k + 1. The last applies to all higher counts.

    ``frequencies`` are the numbers of n-grams seen 1 to k + 1 times. Counts whose factor is not
    between 0 and 1, as can happen in tiny corpora, are not discounted.
    """
    mass = np.arange(1, len(frequencies) + 1) * np.array(frequencies, float)
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_ratio = mass[-1] / mass[0]
        factors = (mass[1:] / mass[:-1] - cutoff_ratio) / (1 - cutoff_ratio)
    return [1.0, *np.where((factors > 0) & (factors < 1), factors, 1).tolist(), 1.0]


@dataclass(frozen=True)
class ModelSummary:
    """Summary statistics stored separately from the model's tables.

    Attributes:
        frequencies: for each order, how many n-grams were seen once, twice and so on.
    """

    tokens: int
    vocabulary: int
    shards: int
    frequencies: list[list[int]]

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Apply Good-Turing discounts to n-gram counts of the given order."""
        factors = np.array(compute_good_turing_discounts(self.frequencies[order - 1]))
        return counts * factors[np.minimum(counts, len(factors) - 1)]

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities for ``counts``. A count of 0 denotes the unknown word."""
        rare_counts = np.arange(1, len(self.frequencies[0]) + 1)
        reserved_count = float(
            (rare_counts - self.discounted(1, rare_counts)) @ self.frequencies[0]
        )
        adjusted_counts = np.where(
            counts > 0, self.discounted(1, counts), reserved_count or 1
        )
        return adjusted_counts / (self.tokens + (not reserved_count))


def _compute_backoff_probabilities(
    summary: ModelSummary,
    order: int,
    chunk: TokenChunk,
    found: dict,
    positions: np.ndarray,
) -> np.ndarray:
    """Return the probability of each token at ``positions`` given the previous ``order - 1``.

    Training texts have no unseen n-grams, so their chunks receive context totals but no weights.
    """
    counts = found[f"counts {order}"][0, chunk.grams(order).of_token[positions]]
    if order == 1:
        return summary.unigram(counts)
    contexts = found[f"contexts {order}"][:, chunk.contexts(order).of_token[positions]]
    probs = summary.discounted(order, counts) / np.maximum(contexts[0], 1)
    unseen = counts == 0
    if unseen.any():
        totals, weights = contexts[:, unseen]
        lower_order_probs = _compute_backoff_probabilities(
            summary, order - 1, chunk, found, positions[unseen]
        )
        probs[unseen] = np.where(totals > 0, weights, 1) * lower_order_probs
    return probs


def _compute_chunk_probabilities(
    summary: ModelSummary, order: int, chunk: TokenChunk, found: dict
) -> np.ndarray:
    """Run :func:`_compute_backoff_probabilities` over a chunk in batches to limit memory use."""
    probs = np.empty(chunk.lengths.sum())
    for start in range(0, len(probs), _TOKEN_BATCH_SIZE):
        positions = np.arange(start, min(start + _TOKEN_BATCH_SIZE, len(probs)))
        probs[positions] = _compute_backoff_probabilities(
            summary, order, chunk, found, positions
        )
    return probs


def _count_ngrams(corpus: Corpus, order: int, max_discounted: int) -> AggregatedTable:
    """Count n-grams of one order, recording the distinct count and counts of counts as metrics."""
    initial_partitions = corpus.first_cut
    shards = corpus.shards
    rare_counts = range(1, max_discounted + 2)

    def count_chunk(chunk: TokenChunk) -> pa.Table:
        keys, counts = chunk.counts(order)
        return partition_into_blocks(
            chunk.number, initial_partitions, keys, counts[None]
        )

    def add_count_stats(
        keys: np.ndarray, counts: np.ndarray
    ) -> tuple[pa.Table, np.ndarray]:
        count_stats = [
            len(keys),
            *(np.count_nonzero(counts == count) for count in rare_counts),
        ]
        block = partition_into_blocks(0, shards, keys, counts).append_column(
            "census", pa.array([count_stats])
        )
        return block, counts[0]

    partial_counts = corpus.map(count_chunk, BLOCKS_SCHEMA)
    schema = f"{BLOCKS_SCHEMA}, census array<bigint>"
    sum_exprs = ", ".join(
        f"coalesce(sum(census[{idx}]), 0)" for idx in (0, *rare_counts)
    )
    return corpus.summed(
        partial_counts, np.int64, add_count_stats, schema, census=f"array({sum_exprs})"
    )


def _compute_context_sums(
    summary: ModelSummary, order: int, chunk: TokenChunk, found: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a chunk's partial sums of each context's total, reserved count and lower-order mass.

    The last two are sums over distinct n-grams, so an n-gram that occurs c times in the corpus
    contributes 1/c of its term per occurrence.
    """
    counts = found[f"counts {order}"][0]
    ngram_indices = chunk.grams(order).of_token
    contexts = chunk.contexts(order)
    sum_by_context = partial(
        np.bincount, contexts.of_token, minlength=len(contexts.keys)
    )
    reserved_counts = sum_by_context(
        (1 - summary.discounted(order, counts) / counts)[ngram_indices]
    )
    lower_order_mass = sum_by_context(
        _compute_chunk_probabilities(summary, order - 1, chunk, found)
        / counts[ngram_indices]
    )
    return contexts.keys, np.array(
        [sum_by_context(), reserved_counts, lower_order_mass]
    )


def _score_chunk(
    summary: ModelSummary, order: int, chunk: TokenChunk, found: dict
) -> pa.Table:
    counts = found["counts 1"][0]
    unigram_indices = chunk.grams(1).of_token
    add_one_log_probs = np.log10(
        (counts + 1) / (summary.tokens + summary.vocabulary + 1)
    )
    sum_by_text = partial(np.add.reduceat, indices=chunk.first)
    return pa.table(
        {
            "n_tokens": chunk.lengths,
            "n_known": sum_by_text((counts > 0)[unigram_indices], dtype=np.int64),
            "base_score": sum_by_text(add_one_log_probs[unigram_indices]),
            "score": sum_by_text(
                np.log10(_compute_chunk_probabilities(summary, order, chunk, found))
            ),
            "id": chunk.ids,
        }
    )


def _with_perplexity(scores_df: DataFrame, id: str) -> DataFrame:
    perplexity = F.expr("pow(10, -score / n_tokens) AS perplexity")
    return scores_df.select(F.col("id").alias(id), *scores_df.columns[:-1], perplexity)


@dataclass(frozen=True)
class KatzModel:
    """A trained Katz backoff language model.

    Attributes:
        counts: for each order from 1, the count of every n-gram.
        contexts: for each order from 2, the total count and backoff weight of every context.
        training_scores: :meth:`score` output for the training texts, if requested in :meth:`fit`.
    """

    summary: ModelSummary
    counts: list[DataFrame]
    contexts: list[DataFrame]
    training_scores: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 2,
        max_discounted: int = 5,
        id: str = "doc_id",
        text: str = "text",
        chunk_tokens: int = CHUNK_TOKENS,
        score_training: bool = False,
    ) -> "KatzModel":
        """Fit the model on all n-grams up to ``order``, without truncation or pruning.

        Texts are split on ASCII whitespace, with A-Z lower-cased and an end-of-text token appended.
        A null or empty text contains only that token. Duplicate rows count each time. A model
        fitted on an empty corpus assigns probability 1 to the unknown word.

        ``score_training`` populates ``training_scores``. This is much cheaper than scoring the same
        texts afterwards, because it reuses their tokenisation and count lookups.
        """
        if order < 1 or max_discounted < 1:
            raise ValueError("order and max_discounted have to be at least 1")
        with eager_shuffle_cleanup(docs.sparkSession):
            corpus = Corpus.encode(docs, id, text, chunk_tokens)
            counts = [
                _count_ngrams(corpus, n, max_discounted) for n in range(1, order + 1)
            ]
            count_stats = [list(table.metrics["census"]) for table in counts]
            summary = ModelSummary(
                corpus.tokens,
                count_stats[0][0],
                corpus.shards,
                [stats[1:] for stats in count_stats],
            )
            model = cls(summary, [table.frame.drop("census") for table in counts], [])
            lookups = {"counts 1": counts[0].answers}
            for n in range(2, order + 1):
                lookups[f"counts {n}"] = counts[n - 1].answers
                contexts = model._weigh_contexts(corpus, n, lookups)
                lookups[f"contexts {n}"] = contexts.answers
                model = replace(model, contexts=[*model.contexts, contexts.frame])
            if score_training:
                scores_df = store_and_release_intermediates(
                    partial(model._score_chunks, corpus, lookups)
                ).frame
                model = replace(model, training_scores=_with_perplexity(scores_df, id))
            corpus.chunks.release()
        return model

    def _wanted(self, order: int) -> dict:
        """Build the lookup requests for a chunk's n-grams up to ``order``, largest table first."""
        make_table = partial(ShardedTable, shards=self.summary.shards)
        requests = {}
        for n in range(order, 0, -1):
            counts = make_table(self.counts[n - 1], width=1, dtype=np.int64)
            requests[f"counts {n}"] = counts, lambda chunk, n=n: chunk.counts(n)[0]
        for n, context_df in enumerate(self.contexts, 2):
            contexts = make_table(context_df, width=2, dtype=np.float64)
            requests[f"contexts {n}"] = (
                contexts,
                lambda chunk, n=n: chunk.contexts(n).keys,
            )
        return requests

    def _weigh_contexts(
        self, corpus: Corpus, order: int, lookups: dict[str, LookupResponses]
    ) -> AggregatedTable:
        summary = self.summary
        initial_partitions = corpus.first_cut

        def compute_partial_sums(chunk: TokenChunk, found: dict) -> pa.Table:
            return partition_into_blocks(
                chunk.number,
                initial_partitions,
                *_compute_context_sums(summary, order, chunk, found),
            )

        def compute_backoff_weights(
            keys: np.ndarray, sums: np.ndarray
        ) -> tuple[pa.Table, np.ndarray]:
            totals, reserved_counts, lower_order_mass = sums
            totals = totals + (reserved_counts == 0)
            reserved_counts = reserved_counts + (reserved_counts == 0)
            weights = (
                reserved_counts
                / totals
                / np.maximum(1 - lower_order_mass, np.finfo(float).eps)
            )
            return (
                partition_into_blocks(
                    0, summary.shards, keys, np.array([totals, weights])
                ),
                totals,
            )

        partial_sums = corpus.map_with(lookups, compute_partial_sums, BLOCKS_SCHEMA)
        return corpus.summed(
            partial_sums, np.float64, compute_backoff_weights, BLOCKS_SCHEMA
        )

    def _score_chunks(
        self, corpus: Corpus, lookups: dict[str, LookupResponses]
    ) -> DataFrame:
        schema = StructType.fromDDL(
            "n_tokens bigint, n_known bigint, base_score double, score double"
        ).add("id", corpus.chunks.frame.schema["ids"].dataType.elementType)
        return corpus.map_with(
            lookups, partial(_score_chunk, self.summary, len(self.counts)), schema
        )

    def score(
        self,
        docs: DataFrame,
        id: str = "doc_id",
        text: str = "text",
        chunk_tokens: int = CHUNK_TOKENS,
    ) -> DataFrame:
        """Score each text in full, using the same tokenisation as :meth:`fit`.

        Returns ``id``; ``n_tokens``; ``n_known``, the in-vocabulary token count; ``score``, the
        log10 probability of the text; its ``perplexity``; and ``base_score``, the log10 probability
        under an add-one unigram baseline. There is one output row per input row, including null
        and duplicate ids, so empty input produces an empty result. Other columns are ignored.
        """
        requests = self._wanted(len(self.counts))

        def compute_scores() -> DataFrame:
            corpus = Corpus.encode(docs, id, text, chunk_tokens)
            lookups = {
                name: corpus.look_up(*request) for name, request in requests.items()
            }
            return self._score_chunks(corpus, lookups)

        with eager_shuffle_cleanup(docs.sparkSession):
            return _with_perplexity(
                store_and_release_intermediates(compute_scores).frame, id
            )

    def save(self, folder: str) -> None:
        """Write the model to a new folder, with its tables partitioned by kind and order."""
        tables = [("counts", n, df) for n, df in enumerate(self.counts, 1)]
        tables += [("contexts", n, df) for n, df in enumerate(self.contexts, 2)]
        labelled_dfs = [
            df.selectExpr("*", f"'{kind}' AS kind", f"{n} AS n")
            for kind, n, df in tables
        ]
        combined_df = reduce(DataFrame.union, labelled_dfs)
        combined_df.write.partitionBy("kind", "n").parquet(
            files.join_path(folder, "tables")
        )
        summary_json = json.dumps(asdict(self.summary))
        files.write_text(
            combined_df.sparkSession,
            files.join_path(folder, "summary.json"),
            summary_json,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        """Load a model written by :meth:`save`."""
        summary = ModelSummary(
            **json.loads(
                files.read_text(spark, files.join_path(folder, "summary.json"))
            )
        )
        reader = spark.read.schema(f"{BLOCKS_SCHEMA}, kind string, n int")
        combined_df = reader.parquet(files.join_path(folder, "tables"))

        def select_tables(kind: str, min_order: int) -> list[DataFrame]:
            orders = range(min_order, len(summary.frequencies) + 1)
            return [
                combined_df.where(f"kind = '{kind}' AND n = {n}").drop("kind", "n")
                for n in orders
            ]

        return cls(summary, select_tables("counts", 1), select_tables("contexts", 2))
