"""Importance resampling to select documents similar to a target corpus (Xie, Santurkar, Ma and Liang, 2023)."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopwise.errors import ConfigurationError
from stopwise.functions.expressions import named_columns, quoted
from stopwise.llm.documents import DOCUMENT_KEY, unique_column_name
from stopwise.llm.texts import (
    WHITESPACE,
    Words,
    build_byte_class_table,
    iter_chunks,
    splitmix64,
    text_udf,
)
from stopwise.operators.arrays import numbers, parent_indices, starts
from stopwise.operators.ranking import with_row_numbers
from stopwise.runtime.scratch import materialize

# Pseudocount added to every bucket of both models, at the target's scale, to limit the influence of sparse buckets.
SMOOTHING = 4.0

_WORDS_AND_PUNCTUATION = build_byte_class_table(
    WHITESPACE, string.punctuation.encode(), rest=2
)


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target to raw corpus probability for each bucket of hashed unigrams and bigrams.

    Tokens are case-sensitive runs of letters and digits, or of ASCII punctuation. All bigrams of two identical tokens
    share one bucket, so repetition is detected regardless of the word.
    """

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, target_df: DataFrame, raw_df: DataFrame, buckets: int = 1 << 16
    ) -> ImportanceModel:
        """Fit the model on the ``text`` n-gram counts of both corpora. If either has no n-grams, all weights are 1."""
        target_counts = _collect_bucket_counts(target_df, buckets)
        raw_counts = _collect_bucket_counts(raw_df, buckets)
        if not target_counts.any() or not raw_counts.any():
            return cls(np.zeros(buckets))
        return cls(
            np.log(target_counts + SMOOTHING)
            - np.log(raw_counts * (target_counts.sum() / raw_counts.sum()) + SMOOTHING)
        )

    def log_weight(self, text: str | Column) -> Column:
        """Return the log importance weight of each text, or 0 if it is null or empty."""
        return text_udf(self._weigh, "DOUBLE")(text)

    def _weigh(self, texts: pa.Array) -> pa.Array:
        ngrams, counts = _hash_ngrams(texts, len(self.log_ratios))
        return pa.array(
            np.bincount(
                parent_indices(counts), self.log_ratios[ngrams].sum(axis=0), len(texts)
            ),
            pa.float64(),
        )


def gumbel_top_k(
    documents: DataFrame, model: ImportanceModel, fraction: float, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, ``sample_key``, ``rank``, the ``kept`` flag and the ``document`` key per row.

    The sample key is the log weight plus Gumbel noise. Keeping the top ``fraction`` of rows by this key samples them
    without replacement, in proportion to their weights. The noise is derived from a hash of the seed, id and text, so
    it is deterministic and handles null ids. Duplicate rows tie and get consecutive ranks. Other columns are ignored,
    and empty input returns no rows.
    """
    if not 0 <= fraction <= 1:
        raise ConfigurationError("the share to keep must be from 0 to 1")
    weights_df = documents.select(
        *named_columns(document=DOCUMENT_KEY),
        model.log_weight("text").alias("log_weight"),
    )
    weights_df = materialize(weights_df, "weights")
    uniform = (
        f"(shiftrightunsigned(xxhash64({seed}, document), 12) + 0.5D) / pow(2, 52)"
    )
    keyed_df = weights_df.select(
        "*", *named_columns(descending=f"ln(-ln({uniform})) - log_weight")
    )
    ranked_df = with_row_numbers(keyed_df, ["descending", "document"], "rank")
    output_cols = named_columns(
        sample_key="-descending",
        rank="rank",
        kept=f"rank <= {round(fraction * weights_df.count())}",
    )
    return ranked_df.select("document.doc_id", "log_weight", *output_cols, "document")


def resample(
    documents: DataFrame, model: ImportanceModel, fraction: float, seed: int = 0
) -> DataFrame:
    """Return the documents sampled by ``gumbel_top_k`` with all columns. Duplicates of a sampled row are all kept."""
    key_col = unique_column_name(documents, "document")
    sampled_keys = (
        gumbel_top_k(documents, model, fraction, seed)
        .filter("kept")
        .select(F.col("document").alias(key_col))
    )
    return documents.join(
        sampled_keys, F.expr(f"{DOCUMENT_KEY} = {quoted(key_col)}"), "semi"
    )


def _hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each token and the bigram ending at it, and the token count of each text."""
    tokens = Words(texts, _WORDS_AND_PUNCTUATION)
    hashes = tokens.hashes
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[starts(tokens.counts)[tokens.counts > 0]] = 0
    bigrams = (splitmix64(prev_hashes) + hashes) * (prev_hashes != hashes)
    return (np.stack([hashes, bigrams]) % buckets).view(np.int64), tokens.counts


def _collect_bucket_counts(documents: DataFrame, buckets: int) -> np.ndarray:
    partial_counts = documents.select("text").mapInArrow(
        partial(_count_partition_buckets, buckets=buckets),
        "bucket BIGINT, count BIGINT",
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(*named_columns(count="sum(count)"))
        .toArrow()
    )
    return np.bincount(numbers(totals["bucket"]), numbers(totals["count"]), buckets)


def _count_partition_buckets(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for chunk in iter_chunks(batches):
        counts += np.bincount(
            _hash_ngrams(chunk["text"], buckets)[0].ravel(), minlength=buckets
        )
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch(
        {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
    )
