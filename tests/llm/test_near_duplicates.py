"""Tests for the Jaccard similarity join against SQL and brute-force reference implementations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stopwise.definitions import load_definition
from stopwise.llm import metric_join, queries
from stopwise.llm.metric_join import JoinSettings
from stopwise.llm.near_duplicates import drop_near_duplicates, similarity_groups
from tests import brute_force
from tests.compare import assert_same_rows, connect_duckdb, rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words


def brute_force_clusters(records, percent=80):
    token_lists = [words(corpus.ascii_lower(text or "")) for _, text in records]
    shingle_sets = [
        (
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
            if tokens
            else set()
        )
        for tokens in token_lists
    ]
    adjacency = np.array(
        [
            [bool(a) and 100 * len(a & b) >= percent * len(a | b) for b in shingle_sets]
            for a in shingle_sets
        ]
    )
    np.fill_diagonal(adjacency, True)
    ids = np.array([doc_id for doc_id, _ in records])
    return sorted(
        zip(
            ids,
            map(len, shingle_sets),
            brute_force.least_reachable(ids, adjacency),
            adjacency.sum(axis=1) - 1,
        )
    )


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    tokens = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randint(0, 1)] = rng.choice(
            [[], ["x"], [generate_text(rng.random(), 1)]]
        )
    return " ".join(tokens)


def generate_overlapping_texts() -> list[str | None]:
    rng = random.Random(1)
    tokens = generate_text(1, 900).split()
    edited_copies = [
        apply_random_edits(generate_text(2, 120), rng, rng.randint(0, 5))
        for _ in range(90)
    ]
    near_duplicates = [f"{generate_text(3, 150)} {i}" for i in range(40)]
    sliding_windows = [
        " ".join(tokens[start : start + 100]) for start in range(0, 800, 4)
    ]
    nested_prefixes = [generate_text(4, length) for length in range(1, 40)]
    shared_prefix_texts = [
        f"{generate_text(5, 60)} {generate_text(100 + i, rng.randint(1, 30))}"
        for i in range(40)
    ]
    return [
        *edited_copies,
        *near_duplicates,
        *sliding_windows,
        *nested_prefixes,
        *shared_prefix_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        edited_copies[0].upper(),
        "ü",
        "Ü",
    ]


def test_query_matches_sql_definition(spark, export):
    expected = (
        connect_duckdb(export)
        .sql(load_definition("similarity_groups"))
        .to_arrow_table()
    )
    assert max(expected["n_links"].to_pylist()) > 1
    assert_same_rows(queries.jaccard_join(spark, export), expected)


@pytest.mark.parametrize("percent", [80, 55])
def test_finds_each_similar_pair_once_with_small_partitions(
    spark, monkeypatch, percent
):
    depths = []
    original_voronoi = metric_join._voronoi
    monkeypatch.setattr(
        metric_join,
        "_voronoi",
        lambda *args: depths.append(args[-1]) or original_voronoi(*args),
    )
    texts = generate_overlapping_texts()
    records = list(zip(random.Random(2).sample(range(-500, 5000), len(texts)), texts))
    settings = JoinSettings(percent, leaf_sets=10, pivots=3, slab_sets=12)
    input_df = corpus.with_clashing_columns(documents(spark, records + records[:3]))
    assert rows(similarity_groups(input_df, settings=settings)) == brute_force_clusters(
        records + records[:3], percent
    )
    assert max(depths) >= (2 if percent == 80 else 1)


def test_deduplication_keeps_first_document_per_group(spark):
    long_text = generate_text(1, 60_000)
    short_text = generate_text(2, 50)
    records = [
        (5, long_text),
        (3, long_text[:-9000]),
        (4, long_text[: len(long_text) // 2]),
        (None, short_text),
        (9, short_text),
        (9, short_text),
    ]
    records += [(None, "alone"), (7, None), (8, None), (9, "the same id")]
    input_df = corpus.with_clashing_columns(documents(spark, records))
    deduped_df = drop_near_duplicates(input_df)
    corpus.assert_passes_columns_through(deduped_df, input_df)
    assert rows(deduped_df, "doc_id", "text") == corpus.sort_rows(
        set(records) - {(5, long_text), (None, short_text)}
    )


def test_empty_input_returns_no_groups(spark):
    assert similarity_groups(documents(spark, [])).isEmpty()
