"""Tests for source mixing against a pure-Python loop over sorted documents."""

from __future__ import annotations

from collections import Counter

import pytest

from stopwise.llm import queries
from stopwise.llm.mixing import Mixture, assign_cyclic_weights
from stopwise.runtime.session import create_small_dataframe
from tests.compare import rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words


def redistribute_budget(sizes: dict, weights: dict, budget: float) -> dict:
    capped = set()
    while True:
        remaining = budget - sum(3 * sizes[name] for name in capped)
        uncapped_weight = sum(weights[name] for name in sizes.keys() - capped)
        targets = {
            name: (
                3 * sizes[name]
                if name in capped
                else remaining * weights[name] / uncapped_weight
            )
            for name in sizes
        }
        if not (
            over_cap := {name for name in sizes if targets[name] > 3 * sizes[name]}
        ):
            return targets
        capped |= over_cap


def assert_is_the_standard_plan(plan_df, input_df):
    records = rows(
        input_df.selectExpr("xxhash64(0, doc_id) AS turn", "doc_id", "source", "text")
    )
    sizes = Counter()
    for *_, source, text in records:
        sizes[source] += len(words(text))
    source_names = sorted(sizes, key=lambda name: (name is None, name))
    targets = redistribute_budget(
        sizes,
        {name: (5, 2, 1)[i % 3] for i, name in enumerate(source_names)},
        sizes.total(),
    )
    remaining = {name: int(target + 0.5) for name, target in targets.items()}
    allocated = Counter()
    for _, doc_id, source, text in records * 3:
        num_words = min(len(words(text)), remaining[source])
        allocated[doc_id] += num_words
        remaining[source] -= num_words
    expected = [
        (
            doc_id,
            len(words(text)),
            sizes[source],
            pytest.approx(targets[source]),
            allocated[doc_id],
            source,
        )
        for _, doc_id, source, text in records
    ]
    assert rows(plan_df) == corpus.sort_rows(expected)


@pytest.fixture(scope="module")
def uneven(spark):
    """Build a skewed corpus: a dominant source, two that hit the epoch cap in turn, one with no words, and edge cases."""
    records = [(i, generate_text(i, 5 + i % 40), "b") for i in range(300)]
    records += [
        (1000, generate_text(1, 7), "A"),
        (1001, generate_text(2, 2300), "c"),
        (1002, None, "é"),
        (None, "no id", "b"),
    ]
    records += [
        (2000 + i, text, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(3, 30_000)])
    ]
    return corpus.with_clashing_columns(documents(spark, records, "source STRING"))


def test_query_matches_reference_implementation(spark, small_export):
    plan_df = queries.source_mix(spark, small_export)
    assert [dtype for _, dtype in plan_df.dtypes[:5]] == [
        "bigint",
        "bigint",
        "bigint",
        "double",
        "bigint",
    ]
    assert_is_the_standard_plan(
        plan_df, queries.read_table(spark, small_export, "documents")
    )


def test_mixture_matches_planned_word_counts_and_truncates_at_word_boundaries(
    uneven, without_broadcasts
):
    mixture = queries.build_default_mixture(uneven.repartition(5))
    assert_is_the_standard_plan(mixture.plan(), uneven)
    corpus.assert_passes_columns_through(mixture.documents(), uneven)
    original_texts = dict(rows(uneven, "doc_id", "text"))
    word_counts = Counter()
    for doc_id, text in rows(mixture.documents(), "doc_id", "text"):
        assert (
            original_texts[doc_id].startswith(text)
            and words(text) == words(original_texts[doc_id])[: len(words(text))]
        )
        word_counts[doc_id] += len(words(text))
    assert word_counts == Counter(dict(rows(mixture.plan(), "doc_id", "taken")))


def test_truncates_duplicate_rows_equally_and_excludes_unweighted_sources(spark):
    input_df = documents(
        spark,
        [(1, generate_text(1, 100), "a")] * 4 + [(2, generate_text(2, 100), "b")],
        "source STRING",
    )
    mixture = Mixture(
        input_df,
        create_small_dataframe(spark, [("a", 1)], "source STRING, weight INT"),
        budget_share=0.5,
    )
    assert rows(mixture.plan(), "doc_id", "target", "taken") == [(1, 250, 62)] * 4 + [
        (2, 0, 0)
    ]
    assert [len(words(text)) for (text,) in rows(mixture.documents(), "text")] == [
        62
    ] * 4


def test_budget_is_capped_at_max_epochs(spark):
    input_df = documents(spark, [(1, "a b", "x"), (2, "c", "y")], "source STRING")
    assert rows(
        Mixture(
            input_df, assign_cyclic_weights(input_df, [1]), 10, max_epochs=2
        ).plan(),
        "taken",
    ) == [(2,), (4,)]


def test_empty_input_returns_empty_mixture_without_python_udfs(spark):
    mixture = queries.build_default_mixture(documents(spark, [], "source STRING"))
    assert mixture.plan().isEmpty() and mixture.documents().isEmpty()
    assert "Python" not in mixture.documents()._jdf.queryExecution().toString()
