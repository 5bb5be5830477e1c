"""Entry points that run the corpus operators with production settings on a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stopwise.errors import ConfigurationError
from stopwise.functions.expressions import named_columns
from stopwise.llm.documents import sample_labels
from stopwise.llm.importance import ImportanceModel, gumbel_top_k
from stopwise.llm.line_dedup import build_keep_bitmaps, build_line_report
from stopwise.llm.mixing import Mixture, assign_cyclic_weights
from stopwise.llm.near_duplicates import similarity_groups
from stopwise.llm.permutation_index import PermutationIndex
from stopwise.llm.pieces import PieceTokenizer
from stopwise.llm.pii.candidates import PII_TYPES
from stopwise.llm.pii.detector import PiiDetector
from stopwise.llm.pii.examples import generate_synthetic_annotations
from stopwise.llm.quality_rules import QualityRules
from stopwise.llm.toxicity import THRESHOLD, ToxicityModel
from stopwise.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlListRule,
    apply_url_list,
    apply_mined_rules,
    mine_rules,
)
from stopwise.runtime.scratch import materialize
from stopwise.runtime.session import apply_defaults

SOURCE_WEIGHTS = (5, 2, 1)
URL_LIST = (
    UrlListRule(ALLOW, "org"),
    UrlListRule(BLOCK, "example.org", "/es/"),
    UrlListRule(BLOCK, "example.org", "/en/1"),
    UrlListRule(ALLOW, "com", "/fr/"),
    UrlListRule(BLOCK, "com", "/de/"),
)
# Hold out 20% of the toxicity labels from training so they can be used for evaluation.
HELD_OUT = "nvl(crc32(string(doc_id)) % 5 = 0, false)"
MAX_QUALITY_LABELS = 100_000
QUERY_VECTORS, NEIGHBOURS = "vec_id % 50 = 0", 5
TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return apply_defaults(spark).read.parquet(f"{folder}/{name}.parquet")


def build_default_mixture(documents: DataFrame) -> Mixture:
    """Build a mixture with a corpus-sized word budget, source weights cycling 5, 2, 1, and at most three epochs."""
    return Mixture(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))


def fit_default_toxicity_model(documents: DataFrame, folder: str) -> ToxicityModel:
    """Fit a toxicity model on the documents and the folder's labels, excluding the holdout set."""
    return ToxicityModel.fit(
        documents,
        read_table(documents.sparkSession, folder, "labels").filter(f"NOT {HELD_OUT}"),
    )


def load_default_tokenizer(tokenizer_folder: str | None = None) -> PieceTokenizer:
    """Load the 32,000-piece model from the given folder, falling back to ``TOKENIZER_DIR``."""
    tokenizer_folder = tokenizer_folder or os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not tokenizer_folder:
        raise ConfigurationError(
            f"set {TOKENIZER_FOLDER_VARIABLE} to the folder that holds {PIECE_MODEL}"
        )
    return PieceTokenizer(os.path.join(tokenizer_folder, PIECE_MODEL))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the default mixture samples from each document."""
    return build_default_mixture(read_table(spark, folder, "documents")).plan()


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and link count at 80% Jaccard similarity on five-word shingles."""
    return similarity_groups(read_table(spark, folder, "documents"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines found in ten or more documents, and return line counts and a hash of each remaining text."""
    documents = read_table(spark, folder, "documents")
    report = build_line_report(documents, build_keep_bitmaps(documents))
    return report.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        *named_columns(kept_sha256="sha2(kept_text, 256)"),
    )


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL, using the URL list's verdicts as labels to mine rules for unmatched URLs."""
    labelled_pages = apply_url_list(read_table(spark, folder, "pages"), URL_LIST)
    return apply_mined_rules(labelled_pages, mine_rules(labelled_pages)).drop("url")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    documents = read_table(spark, folder, "documents")
    score = fit_default_toxicity_model(documents, folder).score("text").alias("score")
    scored = documents.select("doc_id", *named_columns(held_out=HELD_OUT), score)
    return scored.select("*", *named_columns(predicted=f"int(score >= {THRESHOLD})"))


def quality_resampling(
    spark: SparkSession, folder: str, max_labels: int = MAX_QUALITY_LABELS
) -> DataFrame:
    """Return each document's importance weight for the high-quality target and whether resampling selects it.

    The target is the high-quality subset of at most ``max_labels`` labelled documents. The sampling fraction is the
    positive rate across all quality labels, or 1 if there are no labels.
    """
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    target = documents.select("doc_id", "text").join(
        sample_labels(labels, "quality", max_labels), "doc_id"
    )
    fraction = (
        labels.agg(*named_columns(share="nvl(avg(int(boolean(quality))), 1)"))
        .first()
        .share
    )
    return gumbel_top_k(
        documents, ImportanceModel.fit(target.filter("label"), documents), fraction
    ).drop("document")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII in each document, returning counts and a digest of the base-pattern spans, plus all spans."""
    detector = PiiDetector.fit(
        materialize(generate_synthetic_annotations(spark), "annotations")
    )
    detections = detector.find(read_table(spark, folder, "documents"))

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return detections.select(
        "*", *named_columns(base="filter(spans, span -> span.base)")
    ).select(
        "doc_id",
        *named_columns(
            **{
                f"n_{pii_type}": f"bigint(size(filter(base, span -> span.kind = '{pii_type}')))"
                for pii_type in PII_TYPES
            }
        ),
        *named_columns(
            base_sha256=f"sha2({format_spans('base')}, 256)",
            spans=format_spans("spans"),
        ),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, content ratio, and whether it passes the filter."""
    documents = read_table(spark, folder, "documents")
    rules = QualityRules.fit(documents, read_table(spark, folder, "labels"))
    report = rules.report(documents).select(
        "*", *named_columns(n_boilerplate_lines="bigint(size(boilerplate_lines))")
    )
    return report.drop("boilerplate_lines")


def piece_encoding(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids with 10% BPE dropout, and flag whether they decode to its text."""
    return load_default_tokenizer(tokenizer_folder).encode(
        read_table(spark, folder, "documents")
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find five approximate nearest neighbours by cosine similarity for every 50th embedding."""
    embeddings = read_table(spark, folder, "embeddings")
    return PermutationIndex(embeddings).search(
        embeddings.filter(QUERY_VECTORS), NEIGHBOURS
    )
