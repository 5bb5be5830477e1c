"""End-to-end tests for the corpus pipeline, checking that each stage's output feeds the next stage."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from stopwise.llm import queries
from stopwise.runtime.scratch import materialize
from stopwise.runtime.session import create_small_dataframe
from tests.compare import rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words


def write_corpus(spark, directory, records, labels):
    docs_df = documents(
        spark,
        [(*record, "ab"[index % 2]) for index, record in enumerate(records)],
        "source STRING",
    )
    corpus.with_clashing_columns(docs_df).write.parquet(
        f"{directory}/documents.parquet"
    )
    create_small_dataframe(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{directory}/labels.parquet"
    )
    return queries.read_table(spark, str(directory), "documents")


def test_each_stage_removes_its_target_content(spark, tmp_path):
    clean = [
        (doc_id, f"{generate_text(doc_id, 60)}\nA shared footer")
        for doc_id in range(100)
    ]
    # The insult is synthetic test data.
    toxic = [
        (doc_id, f"{generate_text(doc_id, 40)} {'idiot' if doc_id < 130 else '1d10t'}")
        for doc_id in range(100, 135)
    ]
    duplicates = [
        (200, generate_text(0, 60)),
        (201, generate_text(1, 59).upper()),
        clean[2],
    ]
    edge_cases = [*enumerate(EDGE_CASE_TEXTS, 300), (None, generate_text(400, 20_000))]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(130)]
    input_df = docs_df = write_corpus(
        spark, tmp_path, [*clean, *toxic, *duplicates, *edge_cases], labels
    )

    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        corpus.assert_passes_columns_through(docs_df, input_df)
        outputs[name] = rows(docs_df, "doc_id", "text")

    assert outputs["toxicity"] == corpus.sort_rows(clean + duplicates + edge_cases)
    line_deduped = [
        clean[0],
        *((doc_id, generate_text(doc_id, 60)) for doc_id in range(1, 100)),
    ]
    assert outputs["line_dedup"] == corpus.sort_rows(
        [*line_deduped, *duplicates[:2], line_deduped[2], *edge_cases]
    )
    assert outputs["jaccard_join"] == corpus.sort_rows(line_deduped + edge_cases)
    n_words = [
        sum(len(words(text)) for _, text in outputs[name])
        for name in ("jaccard_join", "source_mix")
    ]
    assert (
        n_words[0] == n_words[1]
        and 1
        < max(Counter(doc_id for doc_id, _ in outputs["source_mix"]).values())
        <= 3
    )

    encoded_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert (
        rows(
            encoded_df.select(
                "doc_id", queries.load_default_tokenizer().decoded("token_ids")
            )
        )
        == outputs["source_mix"]
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()
