"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage
except the last returns the same columns as its input, including any extra columns. All stages
accept an empty DataFrame.
"""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walkmatch import cli
from walkmatch.llm.columns import make_temp_column_name
from walkmatch.llm.decontamination import drop_contaminated
from walkmatch.llm.mixing import mix_sources
from walkmatch.llm.near_duplicates import drop_near_duplicates
from walkmatch.llm.pii import redact_pii
from walkmatch.llm.quality_rules import drop_rejected
from walkmatch.llm.queries import SOURCE_WEIGHTS, table
from walkmatch.runtime.scratch import store_and_release_intermediates


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_rejected(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID.

    Rows with no words or a null ID are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` for rows whose text changed."""
    original_text_col = make_temp_column_name()
    redacted = redact_pii(docs.withColumn(original_text_col, F.col("text")))
    if "n_chars" in docs.columns:
        new_length = F.when(F.col("text") != F.col(original_text_col), F.length("text"))
        redacted = redacted.withColumn(
            "n_chars", new_length.otherwise(F.col("n_chars"))
        )
    return redacted.drop(original_text_col)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, adding a ``copy`` number.

    A null source is treated as its own source. Documents with no words are dropped.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to Parquet."""
    docs = table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        stage_output = store_and_release_intermediates(
            partial(stage, spark, docs, sf_dir)
        )
        if previous_output:
            previous_output.release()
        docs = stage_output.frame
        previous_output = stage_output
    return docs


if __name__ == "__main__":
    sys.exit(cli.main(offered={"run": run}, about=__doc__))
