"""Queries that apply the text operators to the tables in a data directory.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Each query reports on every row.
"""

from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walkmatch.llm.columns import sanitize_text, word_count
from walkmatch.llm.decontamination import find_contamination
from walkmatch.llm.katz import KatzModel
from walkmatch.llm.main_text.extractor import MainTextExtractor
from walkmatch.llm.main_text.layouts import generate_synthetic_pages
from walkmatch.llm.mixing import plan_mix
from walkmatch.llm.near_duplicates import near_duplicate_classes
from walkmatch.llm.pii import RECOGNIZERS, find_pii
from walkmatch.llm.quality_classifier import QualityClassifier
from walkmatch.llm.quality_rules import apply_rules
from walkmatch.llm.toxicity import ToxicityClassifier
from walkmatch.llm.training import sample_labelled_docs
from walkmatch.runtime import files
from walkmatch.runtime.scratch import store

SOURCE_WEIGHTS = (5, 2, 1)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a data directory."""
    return spark.read.parquet(files.join_path(data_dir, f"{name}.parquet"))


def get_reference_sql(name: str) -> str:
    """Return the equivalent DuckDB SQL used to validate the result of the query ``name``."""
    return (resources(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _in_fold(num_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _train_and_classify(
    spark: SparkSession,
    data_dir: str,
    classifier_cls: type,
    label_col: str,
    cutoff: float,
) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    held_out = _in_fold(3, 1)
    sample = sample_labelled_docs(
        docs, table(spark, data_dir, "labels").where(~held_out), label_col
    )
    predicted = (F.col("score") >= cutoff).cast("int")
    scored = classifier_cls.fit(sample).score(docs)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be high quality. A third of the labels is held out."""
    return _train_and_classify(
        spark, data_dir, QualityClassifier, "quality", cutoff=0.5
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be toxic. A third of the labels is held out."""
    return _train_and_classify(spark, data_dir, ToxicityClassifier, "toxic", cutoff=0.7)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and items that each document shares with the benchmark."""
    docs, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(items) AS BIGINT) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Katz backoff model. A seventh of the corpus is held out."""
    docs = table(spark, data_dir, "documents")
    held_out = _in_fold(7, 2)
    model = KatzModel.fit(docs.where(~held_out), score_training=True)
    held_out_scores = model.score(docs.where(held_out | held_out.isNull()))
    return model.training_scores.unionByName(held_out_scores).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.summary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix weighted by ``SOURCE_WEIGHTS``."""
    docs = table(spark, data_dir, "documents")
    sizes = store(
        docs.select("doc_id", "source", word_count(sanitize_text("text")).alias("size"))
    )
    plan = plan_mix(sizes.frame, SOURCE_WEIGHTS, size="size")
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "rate", "copies"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of the high-confidence kinds."""
    base_kinds = [recognizer.kind for recognizer in RECOGNIZERS if recognizer.always]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return find_pii(table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using a tree model trained on synthetic pages."""
    extractor = MainTextExtractor.fit(generate_synthetic_pages(spark))
    pages = extractor.extract(table(spark, data_dir, "pages"))
    return pages.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS BIGINT) AS n_chars"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics, whether it is too short or repetitive, and if it is kept."""
    return apply_rules(table(spark, data_dir, "documents")).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        "arrays_overlap(broken_rules, array('too_short', 'repetitive')) AS base_failed",
        "kept",
        "array_join(broken_rules, ',') AS broken_rules",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label exact and near duplicates with their class's lowest id, and flag the one to keep."""
    classes = near_duplicate_classes(table(spark, data_dir, "documents"))
    return classes.withColumn("kept", F.expr("doc_id = class_id"))


QUERIES = (
    page_texts,
    rule_verdicts,
    quality_scores,
    toxicity_scores,
    language_model_scores,
    duplicate_classes,
    benchmark_overlap,
    personal_data,
    source_mix,
)
