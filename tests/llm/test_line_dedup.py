"""Tests for line deduplication against SQL and pure-Python reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from stopwise.definitions import load_definition
from stopwise.llm import queries
from stopwise.llm.line_dedup import (
    LineDedupRule,
    apply_bitmaps,
    build_keep_bitmaps,
    build_line_report,
)
from stopwise.runtime.session import temporary_settings
from tests.compare import assert_same_rows, connect_duckdb, rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

# Force keys to span many range partitions, and many Arrow batches within a partition.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "23",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def expected_report(records, rule):
    def normalise_line(line):
        return corpus.ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    occurrences_by_key = defaultdict(set)
    for doc_id, text in records:
        for position, line in enumerate((text or "").split("\n")):
            occurrences_by_key[normalise_line(line)].add(
                (-1 if doc_id is None else doc_id, position)
            )
    for doc_id, text in records:
        lines = (text or "").split("\n")
        retained_lines = []
        for position, line in enumerate(lines):
            occurrences = occurrences_by_key[normalise_line(line)]
            below_threshold = (
                len(normalise_line(line)) < rule.min_length
                or len({line_doc_id for line_doc_id, _ in occurrences})
                < rule.min_documents
            )
            if below_threshold or (
                rule.keep_first
                and min(occurrences) == (-1 if doc_id is None else doc_id, position)
            ):
                retained_lines.append(line)
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def test_query_matches_sql_definition(spark, export):
    expected = (
        connect_duckdb(export).sql(load_definition("kept_lines")).to_arrow_table()
    )
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_rows(queries.line_dedup(spark, export), expected)


@pytest.mark.parametrize(
    "rule", [LineDedupRule(), LineDedupRule(2, min_length=2, keep_first=True)]
)
def test_counts_keys_across_partitions_and_batches(spark, rule):
    rng = random.Random(0)
    line_pool = [f"line {i}" for i in range(60)] + [
        "Menu",
        " MENU\t\r",
        "",
        " ",
        "é",
        "É",
    ] * 4
    records = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 12))))
        for doc_id in range(130)
    ]
    records += [
        *enumerate(EDGE_CASE_TEXTS, 200),
        (None, "menu\nline 1"),
        *[(300, "said twice\nmenu\nsaid twice")] * 12,
    ]
    input_df = corpus.with_clashing_columns(documents(spark, records))
    with temporary_settings(spark, SMALL_PARTITION_SETTINGS):
        report_df = build_line_report(input_df, build_keep_bitmaps(input_df, rule))
    assert rows(report_df.drop("flips")) == corpus.sort_rows(
        expected_report(records, rule)
    )


def test_bitmaps_are_run_encoded_and_remove_duplicate_lines(spark):
    long_text = "\n".join(f"own {i}\nshared" for i in range(30_000))
    records = [
        (1, "a\nb\nshared\nSHARED\nc", 0),
        (2, "shared", 0),
        (3, None, 0),
        (4, long_text, 0),
        (5, "shared\n", 0),
    ]
    input_df = corpus.with_clashing_columns(documents(spark, records, "n_chars BIGINT"))
    bitmaps_df = build_keep_bitmaps(input_df, LineDedupRule(2))
    assert rows(bitmaps_df.filter("document.doc_id < 4"), "flips") == [
        ([0, 1],),
        ([2, 4],),
    ]
    deduped_df = apply_bitmaps(input_df, bitmaps_df)
    deduped_text = long_text.replace("\nshared", "")
    corpus.assert_passes_columns_through(deduped_df, input_df)
    expected = [
        (1, "a\nb\nc", 5),
        (3, None, None),
        (4, deduped_text, len(deduped_text)),
        (5, "", 0),
    ]
    assert rows(deduped_df, "doc_id", "text", "n_chars") == expected


@pytest.mark.parametrize("records", [[], [(1, None), (2, "")]])
def test_input_without_lines_is_unchanged(spark, records):
    input_df = documents(spark, records)
    assert rows(apply_bitmaps(input_df, build_keep_bitmaps(input_df))) == records
