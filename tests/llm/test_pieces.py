"""Tests for SentencePiece encoding: parity with the reference library without dropout, and round trips with dropout."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from stopwise.llm import pieces, queries
from stopwise.runtime.session import create_small_dataframe
from tests.compare import rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_default_tokenizer()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    fragments = [
        *"aeinst \n.=é漢😀𐍈\x00",
        "  ",
        "the",
        "tion",
        "<s>",
        "<0x41>",
        " " * 70,
        "=" * 90,
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(300)
    ]
    return [
        *EDGE_CASE_TEXTS[1:],
        *random_texts,
        generate_text(1, 3000).replace(" ", ""),
        generate_text(2, 20_000),
    ]


def test_token_ids_match_sentencepiece_without_dropout(
    spark, tokenizer, library, texts
):
    encoded_df = tokenizer.encode(documents(spark, enumerate(texts)), dropout=0)
    assert rows(encoded_df, "doc_id", "token_ids") == list(
        enumerate(library.encode(texts))
    )


@pytest.mark.parametrize("dropout", [0.1, 1])
def test_edge_case_rows_round_trip_losslessly(spark, tokenizer, texts, dropout):
    records = [
        *enumerate([*texts, None, "a▁b ▁", generate_text(3, 200_000)]),
        (None, "no id"),
        (0, texts[0]),
    ]
    encoded_df = tokenizer.encode(
        corpus.with_clashing_columns(documents(spark, records)), dropout
    )
    decoded_df = encoded_df.select(
        "doc_id", tokenizer.decoded("token_ids").alias("text"), "lossless"
    )
    assert rows(decoded_df) == corpus.sort_rows((*record, True) for record in records)


def test_short_and_long_segment_paths_drop_same_merges(tokenizer, texts, monkeypatch):
    inputs = pa.array(texts), pa.array(range(-5, len(texts) - 5))
    expected = tokenizer._encode(*inputs, 0.3)
    monkeypatch.setattr(pieces, "SHORT_SEGMENT", 1)
    assert tokenizer._encode(*inputs, 0.3) == expected


@pytest.mark.parametrize("window", [61, 5000])
def test_token_ids_are_independent_of_window_size(
    tokenizer, texts, monkeypatch, window
):
    inputs = pa.array([None, *texts[:-1], ""]), pa.array(range(len(texts) + 1))
    monkeypatch.setattr(pieces, "WINDOW", 1 << 30)
    expected = tokenizer._encode(*inputs, 0.3)
    monkeypatch.setattr(pieces, "WINDOW", window)
    assert tokenizer._encode(*inputs, 0.3) == expected


def test_peak_memory_per_character_is_bounded_for_long_text(tokenizer):
    text = generate_text(4, 20_000) * 30
    inputs = pa.array([text]), pa.array([0])
    tracemalloc.start()
    try:
        [encoded] = tokenizer._encode_and_verify(*inputs, 0.1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert encoded["lossless"].as_py() and peak_bytes < 30 * len(text)


def test_segmentation_depends_only_on_seed_and_key(spark, tokenizer):
    input_df = documents(
        spark, [(doc_id, generate_text(1, 200)) for doc_id in range(20)]
    )
    baseline_rows = rows(tokenizer.encode(input_df), "doc_id", "token_ids")
    assert (
        rows(tokenizer.encode(input_df.repartition(3)), "doc_id", "token_ids")
        == baseline_rows
    )
    reseeded_rows = rows(tokenizer.encode(input_df, seed=1), "doc_id", "token_ids")
    assert (
        len({tuple(token_ids) for _, token_ids in baseline_rows + reseeded_rows}) == 40
    )


def test_query_dropout_rate_matches_sentencepiece_sampler(spark, small_export, library):
    _, input_texts = zip(
        *rows(queries.read_table(spark, small_export, "documents"), "doc_id", "text")
    )
    _, token_ids, token_counts, lossless = zip(
        *rows(queries.piece_encoding(spark, small_export))
    )
    assert (
        all(lossless)
        and library.decode(list(token_ids)) == list(input_texts)
        and list(map(len, token_ids)) == list(token_counts)
    )
    sampled_ids = library.encode(list(input_texts), enable_sampling=True, alpha=0.1)
    assert sum(token_counts) == pytest.approx(
        np.sum([len(row) for row in sampled_ids]), rel=0.01
    )


def test_invalid_utf8_is_replaced_and_flagged_as_lossy(spark, tokenizer):
    # The text is deliberately corrupted for the test.
    encoded_df = tokenizer.encode(
        spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    )
    assert rows(encoded_df.select(tokenizer.decoded("token_ids"), "lossless")) == [
        ("a\ufffdb", False)
    ]


def test_handles_special_and_invalid_token_ids_and_empty_input(
    spark, tokenizer, library
):
    bus_ids = library.encode("bus")
    lead_byte_id = library.piece_to_id("<0xC3>")
    input_df = create_small_dataframe(
        spark,
        [(0, [1, *bus_ids, 2]), (1, [None, -1, 10**6, 0, lead_byte_id])],
        "id INT, ids ARRAY<INT>",
    )
    assert rows(input_df.select("id", tokenizer.decoded("ids"))) == [
        (0, "bus"),
        (1, "\ufffd" * 5),
    ]
    assert tokenizer.encode(documents(spark, [])).isEmpty()
    assert rows(tokenizer.encode(documents(spark, [(1, None), (2, "")]))) == [
        (1, None, 0, True),
        (2, [], 0, True),
    ]
