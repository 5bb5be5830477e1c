"""Tests for toxicity detection: the decoder against brute force, and scores on held-out and obfuscated texts.

The insults and their obfuscated variants are synthetic test data.
"""

from __future__ import annotations

import random
import string
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from stopwise.llm import deobfuscation, queries
from stopwise.llm.toxicity import ToxicityModel
from stopwise.runtime.session import create_small_dataframe
from tests.compare import rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

INSULTS = ("idiot", "loser", "fool")


def build_labels_df(spark, records):
    return create_small_dataframe(spark, records, "doc_id BIGINT, toxic INT")


@pytest.fixture(scope="module")
def model(spark):
    is_toxic = {doc_id: doc_id % 5 == 0 for doc_id in range(600)}
    records = [
        (
            n,
            f"{generate_text(n, 30)} {INSULTS[n % 3] if is_toxic[n] else 'hello'}, {generate_text(n + 1000, 9)}.",
        )
        for n in is_toxic
    ]
    train_df = corpus.with_clashing_columns(
        documents(spark, [*records, *records[:9], *enumerate(EDGE_CASE_TEXTS, 700)])
    )
    labels = [
        *((doc_id, int(label)) for doc_id, label in is_toxic.items()),
        (None, 1),
        (1, None),
        (700, 0),
        (701, 0),
    ]
    return ToxicityModel.fit(train_df, build_labels_df(spark, labels))


@pytest.mark.parametrize(
    ("disguised", "restored"),
    [
        ("ba 1D10T!", "ba idiot!"),
        ("l o s e r mo", "loser mo"),
        ("looooo$er", "loser"),
        ("f.0.0.l, i-d-i-o-t", "fool, idiot"),
        ("foooooool", "fool"),
        ("id\u200biot", "idiot"),
        (
            "Hello, bane. In 2024 (+1 555 0100)!!",
            "hello, bane. in 2024 (+1 555 0100)!!",
        ),
    ],
)
def test_restores_obfuscated_text_and_preserves_plain_text(model, disguised, restored):
    assert model.deobfuscator.restore(pa.array([None, disguised, ""])).to_pylist() == [
        "",
        restored,
        "",
    ]


def test_decoder_finds_minimum_cost_path(model):
    decoder = model.deobfuscator
    rng = random.Random(0)
    for _ in range(60):
        codepoints, _ = deobfuscation._concat_lowercase(
            pa.array(["".join(rng.choices("loooserdt10$. ", k=11))])
        )
        symbols = decoder._symbols[codepoints]
        ambiguous, channel_costs = decoder._readings(codepoints, symbols)

        def cost(path):
            choices, state = dict(zip(ambiguous, path)), 0
            total = channel_costs[np.arange(len(ambiguous)), list(path)].sum()
            for position, symbol in enumerate(symbols.tolist()):
                if (choice := choices.get(position, 0)) in (1, 2):
                    symbol = (
                        ord(
                            deobfuscation.HOMOGLYPHS[chr(codepoints[position])][
                                choice - 1
                            ]
                        )
                        - ord("a")
                        + 1
                    )
                if choice != 3:
                    total += decoder._costs[state * 32 + symbol]
                    state = (state * 32 + symbol) % 32**3 if symbol else 0
            return total

        min_cost = min(
            map(
                cost,
                product(*(np.flatnonzero(np.isfinite(row)) for row in channel_costs)),
            )
        )
        assert cost(
            decoder._best_path(codepoints, symbols, ambiguous, channel_costs)
        ) == pytest.approx(min_cost, abs=1e-3)


def test_chunked_decoding_matches_single_lattice_on_long_obfuscated_text(
    model, monkeypatch
):
    repeated_letters = {letter: letter * 3 for letter in string.ascii_lowercase}
    obfuscation = str.maketrans(repeated_letters | dict(zip("oileast", "0113457")))
    texts = pa.array(
        [
            f"{generate_text(seed, 60)} idiot {generate_text(seed + 50, 10)}".translate(
                obfuscation
            )
            for seed in range(50)
        ]
    )
    chunked_result = model.deobfuscator.restore(texts).to_pylist()
    monkeypatch.setattr(deobfuscation, "LATTICE_LENGTH", 1_000_000)
    assert chunked_result == model.deobfuscator.restore(texts).to_pylist()
    assert all("idiot" in text.split() for text in chunked_result)


def test_filters_obfuscated_insults_at_any_position_and_keeps_edge_case_rows(
    spark, model
):
    long_text = generate_text(1, 200_000)
    toxic = [(1, "ba 1d10t"), (2, "ne L 0 S 3 R"), (3, f"{long_text} fooool")]
    clean = [
        (4, long_text),
        (None, "bane"),
        (5, "hello"),
        (5, "hello"),
        (6, "1!" * 5000),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    input_df = corpus.with_clashing_columns(documents(spark, toxic + clean))
    corpus.assert_passes_columns_through(model.keep_clean(input_df), input_df)
    assert rows(model.keep_clean(input_df), "doc_id", "text") == corpus.sort_rows(clean)


@pytest.mark.parametrize("records", [[], [(1, "idiot"), (2, None)]])
def test_scores_are_zero_without_training_labels(spark, records):
    input_df = documents(spark, records)
    assert rows(
        input_df.select(
            ToxicityModel.fit(input_df, build_labels_df(spark, [])).score("text")
        )
    ) == [(0.0,)] * len(records)


def test_query_is_accurate_on_held_out_labels(spark, large_export, tmp_path):
    labels_df = queries.read_table(spark, large_export, "labels")
    (tmp_path / "documents.parquet").symlink_to(f"{large_export}/documents.parquet")
    flipped_labels_df = labels_df.selectExpr(
        "doc_id", f"if({queries.HELD_OUT}, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    actual = queries.toxicity(spark, str(tmp_path)).toPandas()

    assert actual["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in actual["doc_id"]
    ]
    assert (
        actual["score"].between(0, 1).all()
        and (actual["predicted"] == (actual["score"] >= 0.5)).all()
    )
    held_out = actual[actual["held_out"]].merge(labels_df.toPandas())
    assert held_out["predicted"][held_out["toxic"] == 1].mean() > 0.85
    assert held_out["predicted"][held_out["toxic"] == 0].mean() < 0.01
