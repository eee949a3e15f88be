"""Detect and remove benchmark contamination in training documents.

Words are lower-cased runs of ASCII letters, digits and non-ASCII characters. The hashes of the
benchmark's word windows are broadcast as an index. Every document window is looked up in that
index, and each hit is verified word by word to rule out hash collisions.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walkmatch.llm.columns import (
    evaluate_once,
    map_texts,
    named,
    make_temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from walkmatch.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    WindowHashes,
    TokenizedTexts,
    concat_ranges,
)
from walkmatch.operators.ordering import add_running_aggregates
from walkmatch.runtime.joins import lookup
from walkmatch.runtime.scratch import store

WINDOW_WORDS = 13
BROADCAST_BYTES = 16 << 20

_SPANS_TYPE = "array<struct<first_word: int, end_word: int, start: int, end: int>>"
_HITS_SCHEMA = f"n_words bigint, spans {_SPANS_TYPE}, items array<string>"


def _build_window_index(items: pa.Table, window: int) -> dict:
    """Build a hash-sorted index of benchmark windows, with a bitmap to prefilter lookups."""
    words = TokenizedTexts(items["text"].combine_chunks(), PUNCTUATION_SPLIT_TABLE)
    item_indices, first_words, lengths = words.shingles(window)
    hashes = WindowHashes(words).of(first_words, lengths)
    sort_order = np.argsort(hashes)
    bitmap = np.zeros(1 << max(20, (8 * len(hashes)).bit_length()), bool)
    bitmap[hashes & np.uint64(len(bitmap) - 1)] = True
    locations = np.column_stack(
        [item_indices, words.starts[first_words], words.ends[first_words + lengths - 1]]
    )
    return {
        "lengths": np.unique(lengths).tolist(),
        "present": bitmap,
        "hashes": hashes[sort_order],
        "places": locations[sort_order].astype(np.int32),
        "data": words.data,
        "ids": items["item"].to_pylist(),
    }


def _find_candidate_windows(
    words: TokenizedTexts, window_index: dict
) -> list[list[int]]:
    """Return the first word, end word and index range of each hash match, sorted by position."""
    hasher = WindowHashes(words)
    bitmap = window_index["present"]
    index_hashes = window_index["hashes"]
    candidates = [np.zeros((0, 4), np.int64)]
    for length in window_index["lengths"]:
        first_words = concat_ranges(
            words.first, np.maximum(words.counts - length + 1, 0)
        )
        hashes = hasher.of(first_words, length)
        in_bitmap = bitmap[(hashes & np.uint64(len(bitmap) - 1)).astype(np.int64)]
        first_words = first_words[in_bitmap]
        hashes = hashes[in_bitmap]
        low = np.searchsorted(index_hashes, hashes)
        high = np.searchsorted(index_hashes, hashes, "right")
        candidates.append(
            np.column_stack([first_words, first_words + length, low, high])[low < high]
        )
    return sorted(np.concatenate(candidates).tolist())


def _runs_to_spans(
    words: TokenizedTexts, text: int, runs: list[list[int]]
) -> list[tuple]:
    """Convert runs of words to spans with word and code point offsets relative to their text."""
    spans = []
    byte_offset = words.offsets[text]
    end = 0
    for first_word, end_word in runs:
        start = end + len(words.data[byte_offset : words.starts[first_word]].decode())
        byte_offset = words.ends[end_word - 1]
        end = start + len(words.data[words.starts[first_word] : byte_offset].decode())
        spans.append(
            (first_word - words.first[text], end_word - words.first[text], start, end)
        )
    return spans


def _scan_texts(texts: pa.Array, window_index: dict) -> list[tuple]:
    """Return the word count, verified hit spans and matching item ids for each text."""
    words = TokenizedTexts(texts, PUNCTUATION_SPLIT_TABLE)
    candidates = _find_candidate_windows(words, window_index)
    text_indices = (
        np.searchsorted(
            words.first, [first_word for first_word, *_ in candidates], "right"
        )
        - 1
    )
    runs = [[] for _ in words.counts]
    passages = [set() for _ in words.counts]
    items_by_passage: dict[bytes, set] = {}
    for text_idx, (first_word, end_word, low, high) in zip(
        text_indices.tolist(), candidates
    ):
        passage = words.data[words.starts[first_word] : words.ends[end_word - 1]]
        if passage not in items_by_passage:
            items_by_passage[passage] = {
                window_index["ids"][item_idx]
                for item_idx, start, stop in window_index["places"][low:high].tolist()
                if window_index["data"][start:stop].split() == passage.split()
            }
        if not items_by_passage[passage]:
            continue
        passages[text_idx].add(passage)
        if runs[text_idx] and first_word <= runs[text_idx][-1][1]:
            runs[text_idx][-1][1] = max(runs[text_idx][-1][1], end_word)
        else:
            runs[text_idx].append([first_word, end_word])
    item_ids = [
        set().union(*map(items_by_passage.get, text_passages)) - {None}
        for text_passages in passages
    ]
    return [
        (
            word_count,
            _runs_to_spans(words, text_idx, runs[text_idx]),
            sorted(item_ids[text_idx]),
        )
        for text_idx, word_count in enumerate(words.counts.tolist())
    ]


def _find_hits(text: Column, items_df: DataFrame, window: int) -> Column:
    broadcast_index = items_df.sparkSession.sparkContext.broadcast(
        _build_window_index(items_df.toArrow(), window)
    )
    return map_texts(
        text, lambda texts: _scan_texts(texts, broadcast_index.value), _HITS_SCHEMA
    )


def _parts(items_df: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the items into parts that exceed ``max_bytes`` by less than one item."""
    size_expr = "octet_length(text) + coalesce(octet_length(item), 0) + 1L"
    if (items_df.agg(F.expr(f"sum({size_expr})")).first()[0] or 0) <= max_bytes:
        return [items_df]
    cumulative_df = add_running_aggregates(
        items_df.distinct(), ["item", "text"], before={"before": ("sum", size_expr)}
    )
    partitioned = store(
        cumulative_df.selectExpr("*", f"before DIV {max_bytes} AS part"),
        last="max(part)",
    )
    return [
        partitioned.frame.where(f"part = {part}")
        for part in range(partitioned.metrics["last"] + 1)
    ]


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that are adjacent or overlapping."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last
        for field_name in ("end_word", "end"):
            extended = extended.withField(
                field_name, F.greatest(last[field_name], span[field_name])
            )
        can_merge = span["first_word"] <= last["end_word"]
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(can_merge, merged).otherwise(F.array_append(acc, span))

    return F.aggregate(F.sort_array(spans), F.array().cast(_SPANS_TYPE), merge_span)


def _scan_remaining_parts(
    annotated_df: DataFrame, text: Column, parts: list[DataFrame], window: int
) -> DataFrame:
    """Scan once per remaining benchmark part and merge in the hits, joining on the text digest."""
    digest_col = make_temp_column_name()
    extra_hits_col = make_temp_column_name()
    keyed_df = annotated_df.withColumn(digest_col, F.sha2(text, 256))
    scan_dfs = [
        with_struct_fields(keyed_df, _find_hits(text, part, window)) for part in parts
    ]
    hit_tables = [
        store(df.where("size(spans) > 0").select(digest_col, "spans", "items"))
        for df in scan_dfs
    ]
    agg_exprs = [
        F.flatten(F.collect_set(name)).alias(name) for name in ("spans", "items")
    ]
    hits_by_digest = reduce(
        DataFrame.union, [table.frame for table in hit_tables]
    ).groupBy(digest_col)
    spans, items = (
        F.coalesce(F.array_union(F.col(name), F.col(extra_hits_col)[name]), F.col(name))
        for name in ("spans", "items")
    )
    return (
        lookup(
            keyed_df,
            hits_by_digest.agg(F.struct(*agg_exprs).alias(extra_hits_col)),
            digest_col,
        )
        .withColumns({"spans": _merge_spans(spans), "items": F.sort_array(items)})
        .drop(digest_col, extra_hits_col)
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_share: float = 0.05,
    broadcast_bytes: int = BROADCAST_BYTES,
    text: str = "text",
) -> DataFrame:
    """Annotate each document with the spans that match a window of any ``benchmark`` item.

    A window is ``window`` consecutive words of an item's ``text``, or all of a shorter item. Adds
    ``n_words``; ``spans``, the matches as end-exclusive word and code point offsets; ``items``, the
    distinct matching ``item_id`` values, sorted as strings; ``n_hit``, the matched word count; and
    ``contaminated``, true if at least one word and at least ``min_share`` of all words match.

    A benchmark of up to ``broadcast_bytes`` takes one scan and no shuffle. A larger one is
    broadcast in parts of that size, with one scan each.

    Null and empty texts in either input have no words, and long texts are not truncated. Items
    with a null id still match but are omitted from ``items``. Duplicate documents are preserved
    and duplicate items count once. An empty benchmark matches nothing, and empty ``docs`` produce
    an empty result. Existing columns with the output names are overwritten.
    """
    items_df = benchmark.select(
        F.col("item_id").cast("string").alias("item"),
        sanitize_text("text").alias("text"),
    )
    first_part, *remaining_parts = _parts(items_df, broadcast_bytes)
    annotated_df = with_struct_fields(
        docs, _find_hits(sanitize_text(text), first_part, window)
    )
    if remaining_parts:
        annotated_df = _scan_remaining_parts(
            annotated_df, sanitize_text(text), remaining_parts, window
        )
    n_hit = F.expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end_word - span.first_word)"
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        F.try_divide("n_hit", "n_words") >= min_share
    )
    return annotated_df.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )


def _flag_contaminated_rows(
    docs: DataFrame, benchmark: DataFrame, text: str, options: dict
) -> DataFrame:
    wrapped_df = docs.select(
        F.struct("*").alias("row"), sanitize_text(text).alias("text")
    )
    return find_contamination(wrapped_df, benchmark, **options)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", **options
) -> DataFrame:
    """Drop rows flagged by :func:`find_contamination` with ``options``; keep the rest unchanged."""
    return (
        _flag_contaminated_rows(docs, benchmark, text, options)
        .where("NOT contaminated")
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", **options
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from each text, keeping every row."""

    def extract_clean_segments(spans: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length("text"))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substr(F.col("text"), start + 1, end - start),
        )

    cleaned_col = make_temp_column_name()
    cleaned_text = F.when(
        F.col("n_hit") > 0,
        F.concat_ws("", evaluate_once(F.col("spans"), extract_clean_segments)),
    )
    cleaned_df = _flag_contaminated_rows(docs, benchmark, text, options).select(
        "row.*", cleaned_text.alias(cleaned_col)
    )
    return cleaned_df.withColumn(
        text, F.coalesce(F.col(cleaned_col), named(text))
    ).drop(cleaned_col)
