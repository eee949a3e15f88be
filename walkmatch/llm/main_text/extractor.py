"""Train a DOM node classifier and use it to extract the main text of HTML pages."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkmatch.errors import InputError
from walkmatch.llm.columns import map_texts, sanitize_text
from walkmatch.llm.main_text.boosting import Tree, fit_trees, predict_log_odds
from walkmatch.llm.main_text.dom import PAGE, RUN, Node, get_line_text, parse
from walkmatch.llm.main_text.features import node_features
from walkmatch.llm.markup import BLOCK_TAGS
from walkmatch.llm.words import slice_batches
from walkmatch.runtime.scratch import store


def _iter_lines(nodes: list[Node], root_idx: int) -> Iterator[list[int]]:
    """Yield the text run indices for each block of a page."""
    runs = (
        idx for idx in range(root_idx, nodes[root_idx].end) if nodes[idx].tag == RUN
    )
    return (list(line) for _, line in groupby(runs, lambda idx: nodes[idx].line))


def _find_page_roots(nodes: list[Node]) -> list[int]:
    return [idx for idx, node in enumerate(nodes) if node.tag == PAGE]


def _label_nodes(nodes: list[Node], main_texts: list[str]) -> np.ndarray:
    """Label runs that form a line of their page's main text, and their ancestors, as positive."""
    labels = np.zeros(len(nodes), bool)
    for root_idx, text in zip(_find_page_roots(nodes), main_texts):
        target_lines = set(text.split("\n"))
        for line in _iter_lines(nodes, root_idx):
            direct_runs = [
                run for run in line if nodes[nodes[run].parent].tag in BLOCK_TAGS
            ]
            for runs in (direct_runs, line):
                labels[runs] |= (
                    get_line_text(nodes[run] for run in runs) in target_lines
                )
    for idx in reversed(range(len(nodes))):
        labels[nodes[idx].parent] |= labels[idx]
    return labels


def decode(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return the most likely node selection in which every selected node's parent is selected.

    Parents must precede their children, and a root is its own parent. A bottom-up pass computes
    each node's gain as its log odds plus its children's positive gains. A top-down pass then
    selects each node that has a positive gain and is a root or has a selected parent.
    """
    gains = list(log_odds)
    for idx in reversed(range(len(parents))):
        if gains[idx] > 0 and parents[idx] != idx:
            gains[parents[idx]] += gains[idx]
    selected: list[bool] = []
    for idx, parent in enumerate(parents):
        selected.append(gains[idx] > 0 and (parent == idx or selected[parent]))
    return selected


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for pages in slice_batches(batches, "html"):
        nodes = parse(pages["html"].to_pylist())
        features = [row.tobytes() for row in node_features(nodes)]
        labels = _label_nodes(nodes, pages["text"].to_pylist())
        yield pa.record_batch({"features": features, "label": labels})


def _extract_main_texts(trees: list[Tree], pages: pa.Array) -> list[str]:
    nodes = parse(pages.to_pylist())
    log_odds = predict_log_odds(trees, node_features(nodes))
    selected = decode([node.parent for node in nodes], log_odds.tolist())
    texts = []
    for root_idx in _find_page_roots(nodes):
        lines = (
            get_line_text(
                nodes[run] for run in line if selected[run] or not nodes[run].chars
            )
            for line in _iter_lines(nodes, root_idx)
        )
        texts.append("\n".join(filter(None, lines)))
    return texts


@dataclass(frozen=True)
class MainTextExtractor:
    """Gradient-boosted trees that predict the log odds that each node contains main text."""

    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        max_nodes: int = 200_000,
        trees: int = 100,
        depth: int = 7,
        learning_rate: float = 0.2,
        rows_per_tree: int = 10_000,
    ) -> "MainTextExtractor":
        """Train on pages with ``html`` and the expected main ``text``, one line per block.

        Feature extraction and labelling run on the cluster. The trees are fitted on a deterministic
        sample of at most ``max_nodes`` nodes. Nulls are treated as empty strings. Raises
        ``InputError`` if ``pages`` is empty.
        """
        labelled_df = pages.select(
            sanitize_text("html").alias("html"), sanitize_text("text").alias("text")
        )
        examples = store(
            labelled_df.mapInArrow(
                _build_training_examples, "features binary, label boolean"
            )
        )
        if not examples.rows:
            raise InputError("there are no labelled pages to learn from")
        sample_df = examples.frame.withColumn("draw", F.xxhash64("features", "label"))
        if examples.rows > max_nodes:
            sample_df = sample_df.orderBy("draw").limit(max_nodes)
        table = sample_df.toArrow().sort_by("draw")
        examples.release()
        features = np.frombuffer(b"".join(table["features"].to_pylist()), np.float32)
        features = features.reshape(len(table), -1)
        labels = table["label"].to_numpy()
        return cls(
            fit_trees(features, labels, trees, depth, learning_rate, rows_per_tree)
        )

    def extract(self, pages: DataFrame, html: str = "html") -> DataFrame:
        """Add a ``text`` column with each page's main text, stripped of boilerplate.

        Character references are decoded. Each block, or segment between line breaks, becomes one
        line with whitespace trimmed and collapsed. A null or empty page produces an empty string.
        Malformed, deeply nested and long pages are parsed in full. Pages are processed
        independently without a shuffle, so duplicate rows are preserved and empty input produces
        an empty result. An existing ``text`` column is overwritten.
        """
        text = map_texts(
            sanitize_text(html), partial(_extract_main_texts, self.trees), "string"
        )
        return pages.withColumn("text", text)
