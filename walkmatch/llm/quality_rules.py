"""Threshold-based document quality filtering, using only built-in Spark functions."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walkmatch.llm.columns import WORD, evaluate_once, sanitize_text, with_struct_fields

REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from has have he in is it not of on or that the this to was
    we with you
    als auch auf das dem den der des die ein eine es für im in ist mit nicht sich sie und von zu
    au avec ce dans de des du en est et il la le les ne par pas pour que qui sur un une
    al como con de del el en es la las lo los no para por que se su un una y
    """.split())

# Ratios that rules can reference, as (numerator column, denominator column).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "letter_word_share": ("n_letter_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """A rule that adds ``penalty`` when a count or ratio falls outside ``[low, high]``."""

    name: str
    measure: str
    low: float = -inf
    high: float = inf
    penalty: float = 1.0


# A total penalty of 1 or more rejects a text. A penalty of 0.5 marks a weak signal that valid texts
# can also trigger, such as those in a language that STOP_WORDS does not cover.
RULES = (
    Rule("too_short", "n_words", low=20),
    Rule("repetitive", "repeat_word_share", high=0.3),
    Rule("odd_word_length", "mean_word_length", low=2.5, high=12),
    Rule("symbols", "symbols_per_word", high=0.1),
    Rule("shouting", "capital_share", high=0.4),
    Rule("hardly_any_letters", "letter_word_share", low=0.5),
    Rule("mostly_repeated_lines", "dup_line_share", high=0.5),
    Rule("few_stop_words", "stop_word_share", low=0.05, penalty=0.5),
    Rule("long_words", "mean_word_length", high=7, penalty=0.5),
    Rule("few_letters", "letter_word_share", low=0.8, penalty=0.5),
    Rule("repeated_lines", "dup_line_share", high=0.3, penalty=0.5),
    Rule("short_lines", "words_per_line", low=3, penalty=0.5),
    Rule("bullets", "bullet_line_share", high=0.9, penalty=0.5),
    Rule("teasers", "ellipsis_line_share", high=0.3, penalty=0.5),
)


def _has_duplicates(values: Column) -> Column:
    return evaluate_once(
        values, lambda array: F.size(F.array_distinct(array)) < F.size(array)
    )


def _find_repeated_window_starts(windows: Column) -> Column:
    """Return the sorted start positions of duplicate windows, given sorted (words, start) pairs."""

    def is_duplicate(window: Column, index: Column) -> Column:
        prev_window = F.get(windows, index - 1)
        next_window = F.get(windows, index + 1)
        return (window["words"] == prev_window["words"]) | (
            window["words"] == next_window["words"]
        )

    return F.sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, counting overlaps once."""
    new_word_counts = F.transform(
        starts,
        lambda start, index: F.least(
            start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW)
        ),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda total, count: total + count)


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window by combining n-gram hashes, doubling n at each step."""

    def extend_hashes(offset: int, ngram_hashes: Column) -> Column:
        shifted = F.slice(ngram_hashes, offset + 1, F.size(ngram_hashes))
        return F.transform(
            shifted,
            lambda right_hash, index: F.xxhash64(
                F.get(ngram_hashes, index), right_hash
            ),
        )

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    length = 1
    while offset := min(length, REPEAT_WINDOW - length):
        hashes = evaluate_once(hashes, partial(extend_hashes, offset))
        length = length + offset
    return hashes


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once in the text.

    A hash prefilter rules out most texts. The rest sort their windows, which is O(n log n) at worst.
    """

    def build_window(start: Column) -> Column:
        joined = F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
        return F.struct(joined.alias("words"), start.alias("start"))

    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1), build_window
    )
    covered_count = evaluate_once(
        evaluate_once(F.sort_array(windows), _find_repeated_window_starts),
        _count_covered_words,
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(_has_duplicates(_window_hashes(words)), covered_count)
        .otherwise(0)
    )


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def is_stop_word(word: Column) -> Column:
        return F.lower(F.btrim(word, F.lit(".,;:!?\"'()"))).isin(sorted(stop_words))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stop_words": F.size(F.filter(words, is_stop_word)),
        "n_letter_words": count_matches(r"\p{L}\S*"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_lines": F.size(lines),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•]\s"))
        ),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"(\.\.\.|…)\s*+$"))
        ),
    }
    return F.struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def _violates_rule(rule: Rule) -> Column:
    metric = (
        F.try_divide(*RATIOS[rule.measure])
        if rule.measure in RATIOS
        else F.col(rule.measure)
    )
    return ~metric.between(rule.low, rule.high)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add the count columns used by ``RATIOS``, a ``broken_rules`` array and a ``kept`` flag.

    Words are split on ASCII whitespace. Lines are split on line feeds, and lines without words are
    ignored. Null texts have no words, and a ratio with a zero denominator never violates a rule.
    Texts are evaluated independently, without truncation or a shuffle, so duplicate rows are
    preserved and empty input gives empty output. Existing columns with the same names are replaced.
    """

    def compute_counts(doc_text: Column) -> Column:
        tokenized = F.struct(
            F.regexp_extract_all(doc_text, F.lit(WORD), 0).alias("words"),
            F.filter(F.split(doc_text, "\n"), lambda line: line.rlike(WORD)).alias(
                "lines"
            ),
        )
        return evaluate_once(
            tokenized,
            lambda parts: _compute_text_counts(
                doc_text, parts["words"], parts["lines"], stop_words
            ),
        )

    violations = F.array(
        *[F.when(_violates_rule(rule), rule.name) for rule in rules]
    ).cast("array<string>")
    total_penalty = sum(
        (F.when(_violates_rule(rule), rule.penalty).otherwise(0) for rule in rules),
        F.lit(0),
    )
    return with_struct_fields(
        docs, evaluate_once(sanitize_text(text), compute_counts)
    ).withColumns(
        {"broken_rules": F.array_compact(violations), "kept": total_penalty < 1}
    )


def drop_rejected(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Return the rows that :func:`apply_rules` marks as ``kept``, with their original columns."""
    wrapped = docs.select(F.struct("*").alias("row"), sanitize_text(text).alias("text"))
    return apply_rules(wrapped, rules, stop_words).where("kept").select("row.*")
