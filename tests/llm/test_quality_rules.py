"""Tests for quality rules: counts against a Python reference, the CRF against brute force, and held-out accuracy."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from stopwise.llm import queries
from stopwise.llm.chain_crf import ChainCrf
from stopwise.llm.quality_rules import QualityRules
from stopwise.runtime.session import create_small_dataframe
from tests.compare import rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counts(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def score(crf, features, labels):
    return np.array(labels) @ features @ crf.weights + sum(
        crf.transitions[pair] for pair in pairwise(labels)
    )


@pytest.fixture(scope="module")
def tables(spark, export):
    return [queries.read_table(spark, export, name) for name in ("documents", "labels")]


@pytest.fixture(scope="module")
def rules(tables):
    return QualityRules.fit(tables[0], tables[1].where("doc_id % 2 = 0"))


def test_query_counts_match_python_reference(spark, export, tables):
    actual = queries.quality_rules(spark, export).toArrow()
    assert rows(actual, *COUNT_COLUMNS) == [
        counts(*row) for row in rows(tables[0], "doc_id", "text")
    ]
    assert set(rows(actual, "base_failed", "kept")) == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_counts_handle_edge_case_rows(spark, rules):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "a " * 7,
        "x\n x\nx\n\n\nx\r\nx",
        generate_text(1, 250_000),
        "l\n" * 50_000,
    ]
    records = [
        *enumerate(texts),
        (None, generate_text(2, 30)),
        (None, generate_text(2, 30)),
    ]
    input_df = corpus.with_clashing_columns(documents(spark, records))
    assert rows(rules.report(input_df), *COUNT_COLUMNS) == corpus.sort_rows(
        counts(*record) for record in records
    )
    corpus.assert_passes_columns_through(rules.keep_good(input_df), input_df)
    assert rows(rules.report(documents(spark, [(1, None)]))) == [
        (1, 0, 0, 0, 0, 0, True, False, 0.0, [])
    ]


def test_predictions_match_held_out_labels(rules, tables):
    held_out = (
        rules.report(tables[0])
        .join(tables[1], "doc_id")
        .where("doc_id % 2 = 1 AND NOT base_failed")
        .toPandas()
    )
    assert held_out["kept"][held_out["quality"] == 1].mean() > 0.97
    assert held_out["kept"][held_out["quality"] == 0].mean() < 0.15


def test_flags_boilerplate_lines_and_filters_by_boilerplate_ratio(spark, rules):
    prose = [
        f"{generate_text(seed, 20).capitalize()}, {generate_text(seed + 10, 20)}."
        for seed in (1, 2, 3)
    ]
    boilerplate = [" | ".join(generate_text(seed, 30).split()) for seed in (4, 5)]
    texts = [
        "\n".join([boilerplate[0], "", *prose]),
        "\n".join([*boilerplate, *prose[:2]]),
    ]
    report_df = rules.report(documents(spark, enumerate(texts)))
    assert rows(report_df, "doc_id", "boilerplate_lines", "kept") == [
        (0, [0], True),
        (1, [0, 1], False),
    ]


def test_falls_back_to_base_rules_without_labels(spark):
    empty_df = documents(spark, [])
    rules = QualityRules.fit(
        empty_df,
        create_small_dataframe(
            spark, [(None, 1), (1, None)], "doc_id BIGINT, quality INT"
        ),
    )
    assert rules.report(empty_df).isEmpty()
    assert rows(
        rules.keep_good(
            documents(spark, [(1, generate_text(1, 19)), (2, generate_text(2, 20))])
        ),
        "doc_id",
    ) == [(2,)]


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([1, 0, 7, 2, 5])
    for _ in range(30):
        crf, features = ChainCrf(
            rng.normal(size=3), 2 * rng.normal(size=(2, 2))
        ), rng.normal(size=(15, 3))
        expected = []
        for chain in np.split(features, np.cumsum(lengths)[:-1]):
            expected += max(
                product((0, 1), repeat=len(chain)),
                key=lambda labels: score(crf, chain, labels),
            )
        assert crf.decode(features, lengths).tolist() == expected


def test_fit_maximizes_penalized_log_likelihood():
    rng = np.random.default_rng(1)
    lengths = np.array([1, 2, 3, 4, 4, 5] * 3)
    features = rng.normal(size=(lengths.sum(), 2))
    labels = (features[:, 0] + rng.normal(size=len(features)) > 0).astype(int)

    def log_likelihood(parameters):
        crf = ChainCrf(parameters[:2], parameters[2:].reshape(2, 2))
        total = -0.1 * parameters @ parameters / 2
        for chain, true_labels in zip(
            *(
                np.split(values, np.cumsum(lengths)[:-1])
                for values in (features, labels)
            )
        ):
            scores = [
                score(crf, chain, candidate)
                for candidate in product((0, 1), repeat=len(chain))
            ]
            total += score(crf, chain, tuple(true_labels)) - np.logaddexp.reduce(scores)
        return total

    fitted_crf = ChainCrf.fit(features, labels, lengths, penalty=0.1)
    optimum = np.r_[fitted_crf.weights, fitted_crf.transitions.ravel()]
    assert all(
        log_likelihood(optimum) > log_likelihood(optimum + step)
        for step in np.r_[np.eye(6), -np.eye(6)] * 0.02
    )
