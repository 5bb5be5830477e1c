"""Tests for importance resampling, checking weights against unhashed models and samples against their probabilities."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from stopwise.llm import queries
from stopwise.llm.importance import SMOOTHING, ImportanceModel, gumbel_top_k, resample
from tests.compare import rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def extract_ngrams(text):
    tokens = re.findall(r"\w+|[^\w\s]+", text)
    return [
        *tokens,
        *(() if a == b else (a, b) for a, b in zip([None, *tokens], tokens)),
    ]


def test_weights_match_target_to_raw_likelihood_ratio(spark):
    target_texts = ["the bus stops here.", "the bus, the stop"]
    spam_texts = ["BUY!!! now now now", "the $$$ bus bus"]
    raw_df = documents(spark, enumerate(target_texts + spam_texts))
    model = ImportanceModel.fit(
        documents(spark, enumerate(target_texts)), raw_df, buckets=1 << 20
    )
    target_counts, raw_counts = (
        Counter(ngram for text in texts for ngram in extract_ngrams(text))
        for texts in (target_texts, target_texts + spam_texts)
    )
    scale = target_counts.total() / raw_counts.total()
    for text, log_weight in rows(raw_df.select("text", model.log_weight("text"))):
        ratios = (
            (target_counts[ngram] + SMOOTHING) / (raw_counts[ngram] * scale + SMOOTHING)
            for ngram in extract_ngrams(text)
        )
        assert log_weight == pytest.approx(sum(map(math.log, ratios)))


def test_sampling_follows_weights_and_is_reproducible(spark):
    raw_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'a', 'b') AS text"
    )
    model = ImportanceModel.fit(raw_df.where("text = 'a' OR doc_id % 6 = 1"), raw_df)
    sampled_df = gumbel_top_k(raw_df, model, 0.05).where("kept")
    ids = np.array(rows(sampled_df, "doc_id"))
    # In the target, "a" is 3x as frequent as "b", both as a unigram and as a leading bigram, so it gets 9x the weight.
    assert len(ids) == 1000 and (ids % 2 == 0).mean() == pytest.approx(0.9, abs=0.03)
    assert rows(sampled_df, "doc_id") == rows(
        resample(raw_df.repartition(3), model, 0.05), "doc_id"
    )
    assert rows(sampled_df, "doc_id") != rows(
        resample(raw_df, model, 0.05, seed=1), "doc_id"
    )


def test_selection_matches_held_out_quality_labels(spark, export):
    input_df, labels_df = (
        queries.read_table(spark, export, name) for name in ("documents", "labels")
    )
    model = ImportanceModel.fit(
        input_df.join(labels_df.where("quality = 1 AND doc_id % 2 = 0"), "doc_id"),
        input_df,
    )
    held_out_pdf = (
        gumbel_top_k(input_df, model, 0.85)
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .toPandas()
    )
    assert (held_out_pdf["kept"] == (held_out_pdf["quality"] == 1)).mean() > 0.95


def test_query_keeps_top_ranked_rows_at_positive_label_rate(spark, export):
    result_pdf = (
        queries.quality_resampling(spark, export).toPandas().sort_values("rank")
    )
    positive_rate = (
        queries.read_table(spark, export, "labels").toPandas()["quality"].mean()
    )
    assert (
        result_pdf["sample_key"].is_monotonic_decreasing
        and result_pdf["doc_id"].is_unique
    )
    assert result_pdf["kept"].tolist() == [
        rank < round(positive_rate * len(result_pdf)) for rank in range(len(result_pdf))
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x"),
        (20, "y"),
        (20, "y"),
        (21, generate_text(1, 200_000)),
    ]
    input_df = corpus.with_clashing_columns(documents(spark, records))
    empty_df = documents(spark, [])
    model = ImportanceModel.fit(input_df.where("doc_id > 3"), input_df)
    result_pdf = gumbel_top_k(input_df, model, 0.5).toPandas()
    assert (
        np.isfinite(result_pdf["sample_key"]).all()
        and not result_pdf["log_weight"][result_pdf["doc_id"] < 4].any()
    )
    assert sorted(result_pdf["rank"]) == list(range(1, len(records) + 1))
    corpus.assert_passes_columns_through(resample(input_df, model, 1), input_df)
    assert (
        not ImportanceModel.fit(empty_df, input_df).log_ratios.any()
        and gumbel_top_k(empty_df, model, 0.5).isEmpty()
    )
