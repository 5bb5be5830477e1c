"""Corpus preprocessing pipeline: toxicity filtering, line and near-duplicate removal, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages except the last
preserve the input columns. Every stage accepts null ids, duplicate rows and an empty corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopwise.llm.line_dedup import LineDedupRule, apply_bitmaps, build_keep_bitmaps
from stopwise.llm.near_duplicates import drop_near_duplicates
from stopwise.llm.queries import (
    read_table,
    build_default_mixture,
    load_default_tokenizer,
    fit_default_toxicity_model,
)
from stopwise.runtime.scratch import materialize, release
from stopwise.runtime.session import apply_defaults


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.5. Null and empty texts are retained."""
    apply_defaults(spark)
    return fit_default_toxicity_model(docs, sf_dir).keep_clean(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and drop documents with no lines left.

    The first occurrence of each line is kept; otherwise a text with ten copies would be removed entirely.
    """
    apply_defaults(spark)
    return apply_bitmaps(docs, build_keep_bitmaps(docs, LineDedupRule(keep_first=True)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. Texts without words are unclustered and retained."""
    apply_defaults(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the default mixture, sampling each document 0-3 times with its original id. Drop texts without words."""
    apply_defaults(spark)
    return build_default_mixture(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids with merge dropout, and verify the result by decoding it."""
    apply_defaults(spark)
    return load_default_tokenizer().encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("piece_encoding", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        release(previous_docs)
    return final_stage(spark, docs, sf_dir)
