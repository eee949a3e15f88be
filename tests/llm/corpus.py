"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.builders import frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "Word",
    "Ünï\u00a0code \u2028İ 😀 \x00 \x1f\x85",
    "x" * 70_000,
    "again " * 3000,
]

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeioué"]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random pseudo-words mixed with English stop words."""

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))

    return " ".join(generate_word() for _ in range(num_words))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of texts, using each text's index as its ``doc_id``."""
    return frame(
        spark, "doc_id bigint, text string", list(enumerate(texts))
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, operator-internal names and names needing quotes."""
    default_names = ("id", "row", "key", "label", "a.b", "`c`")
    return docs.withColumns({name: F.lit(name) for name in (*names, *default_names)})


def collect_ordered_by_id(df: DataFrame, *columns: str) -> list:
    """Collect values ordered by ``doc_id``: scalars for one column, tuples for several."""
    rows = df.select("doc_id", *columns).toArrow().sort_by("doc_id").to_pylist()
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row.values())[1:]
        for row in rows
    ]


def write_corpus(
    data_dir: Path, texts: list, benchmark: list = (), sources: list = ()
) -> str:
    """Write the corpus tables as Parquet and return the directory. Labels and pages are empty."""
    int_type = pa.int64()
    str_type = pa.string()
    empty = []
    tables = {
        "documents": {
            "doc_id": (range(len(texts)), int_type),
            "text": (texts, str_type),
            "lang": ([None] * len(texts), str_type),
            "source": (sources or ["web"] * len(texts), str_type),
            "n_chars": ([len(text or "") for text in texts], int_type),
        },
        "benchmark": {
            "item_id": (range(len(benchmark)), int_type),
            "text": (benchmark, str_type),
        },
        "labels": {name: (empty, int_type) for name in ("doc_id", "quality", "toxic")},
        "pages": {
            "page_id": (empty, int_type),
            "url": (empty, str_type),
            "html": (empty, str_type),
        },
    }
    for name, columns in tables.items():
        arrays = {
            column: pa.array(*array_args) for column, array_args in columns.items()
        }
        pq.write_table(pa.table(arrays), data_dir / f"{name}.parquet")
    return str(data_dir)
