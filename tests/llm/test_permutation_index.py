"""Tests for the permutation index against brute-force nearest-neighbour search."""

from __future__ import annotations

import numpy as np
import pytest

from stopwise.llm import queries
from stopwise.llm.permutation_index import (
    IndexSettings,
    PermutationIndex,
    _InvertedIndex,
)
from stopwise.runtime.session import create_small_dataframe
from tests.compare import rows
from tests.llm import corpus


def build_embeddings_df(spark, records):
    return create_small_dataframe(
        spark, records, "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    )


def test_query_reaches_90_percent_recall_with_exact_scores(spark, large_export):
    embeddings_df = queries.read_table(spark, large_export, "embeddings")
    ids, vectors = map(np.array, zip(*rows(embeddings_df, "vec_id", "embedding")))
    norms = np.linalg.norm(vectors, axis=1)
    result_df = queries.nearest_neighbours(spark, large_export)
    hits = []
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    results_by_query = result_df.toPandas().sort_values("rank").groupby("query_id")
    assert list(results_by_query.groups) == ids[ids % 50 == 0].tolist()
    for query_id, neighbours in results_by_query:
        query_index = np.searchsorted(ids, query_id)
        cosines = np.where(
            ids == query_id,
            -np.inf,
            vectors @ vectors[query_index] / norms / norms[query_index],
        )
        assert (
            neighbours["rank"].tolist() == [1, 2, 3, 4, 5]
            and neighbours["score"].is_monotonic_decreasing
        )
        np.testing.assert_allclose(
            neighbours["score"],
            cosines[np.searchsorted(ids, neighbours["vec_id"])],
            atol=1e-14,
        )
        hits += list(np.isin(ids[np.argsort(-cosines)[:5]], neighbours["vec_id"]))
    assert np.mean(hits) >= 0.9


def test_maintains_recall_with_duplicates_across_blocks_and_breaks_ties_by_lowest_id(
    spark,
):
    vectors = np.random.default_rng(0).normal(size=(3000, 16))
    vectors[::3] = vectors[0]
    embeddings_df = build_embeddings_df(spark, enumerate(vectors.tolist()))
    index = PermutationIndex(
        embeddings_df,
        IndexSettings(
            pivots=256, posted=16, probed=32, shard_rows=300, block_queries=20
        ),
    )
    assert index.recall(embeddings_df.where("vec_id % 50 = 0"), 5) >= 0.95
    assert rows(
        index.search(embeddings_df.where("vec_id = 6"), 4), "rank", "vec_id"
    ) == [(1, 0), (2, 3), (3, 9), (4, 12)]


def test_reranking_scales_with_sqrt_of_row_count_and_pivots_are_capped():
    settings_10m, settings_1b = (
        IndexSettings().for_rows(num_rows) for num_rows in (10**7, 10**9)
    )
    assert settings_1b.rerank_share * 10**9 == pytest.approx(
        10 * settings_10m.rerank_share * 10**7, rel=0.01
    )
    assert (
        IndexSettings().for_rows(0).pivots
        == IndexSettings().pivots
        < settings_1b.pivots
        == settings_1b.max_pivots
    )
    assert settings_1b.for_rows(10**9) == settings_1b


def test_maintains_recall_far_above_base_row_count(spark):
    vectors = np.random.default_rng(2).normal(size=(12_000, 16))
    embeddings_df = build_embeddings_df(spark, enumerate(vectors.tolist()))
    index = PermutationIndex(
        embeddings_df, IndexSettings(pivots=256, posted=16, probed=32, base_rows=800)
    )
    assert (index.settings.pivots, index.settings.rerank_share) == (1024, 0.02)

    cosines = vectors[::50] @ vectors.T / np.linalg.norm(vectors, axis=1)
    expected = {
        (50 * i, vec_id)
        for i, ranking in enumerate(np.argsort(-cosines))
        for vec_id in ranking[1:6].tolist()
    }
    actual = rows(
        index.search(embeddings_df.where("vec_id % 50 = 0"), 5), "query_id", "vec_id"
    )
    assert len(expected.intersection(actual)) >= 0.95 * len(expected)


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(1)
    indexed_prefixes = np.array([rng.permutation(12)[:4] for _ in range(50)])
    query_prefix = rng.permutation(12)[:6]

    def get_pivot_ranks(prefix):
        return np.array(
            [
                prefix.tolist().index(pivot) if pivot in prefix else 6
                for pivot in range(12)
            ]
        )

    expected = [
        np.abs(get_pivot_ranks(prefix) - get_pivot_ranks(query_prefix)).sum()
        for prefix in indexed_prefixes
    ]
    assert (
        _InvertedIndex(indexed_prefixes, 12).footrule(query_prefix).tolist() == expected
    )


def test_ignores_invalid_rows(spark):
    valid_records = [
        (0, [1.0, 0.0]),
        (1, [1e200, 1e200]),
        (2, [-1e-200, 0.0]),
        (2, [-1e-200, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [1.0, -np.inf],
        [1.0, 0.0, 0.0],
    ]
    embeddings_df = corpus.with_clashing_columns(
        build_embeddings_df(
            spark, [*valid_records, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
        )
    )
    result_df = PermutationIndex(embeddings_df).search(
        embeddings_df.where("vec_id NOT IN (1, 2)"), 5
    )
    assert rows(result_df) == [(0, 1, 1, pytest.approx(0.5**0.5)), (0, 2, 2, -1.0)]


def test_empty_index_returns_no_results(spark):
    assert (
        PermutationIndex(build_embeddings_df(spark, []))
        .search(build_embeddings_df(spark, [(0, [1.0])]), 5)
        .isEmpty()
    )
