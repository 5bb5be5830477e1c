"""Document quality rules: word, symbol and repetition counts, and the fraction of non-boilerplate content."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopwise.llm.chain_crf import ChainCrf
from stopwise.llm.documents import sample_labelled_texts
from stopwise.llm.texts import (
    Words,
    build_byte_class_table,
    iter_chunks,
    record,
    splitmix64,
    text_udf,
)
from stopwise.operators.arrays import (
    numbers,
    parent_indices,
    to_list_array,
    element_positions,
    flatten_lists,
)

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
# Phrases that are typical of web page boilerplate.
BOILERPLATE_PATTERN = "all rights reserved|cookie|copyright|licen[cs]e|log in|privacy policy|sign up|subscribe|terms of|©"
# Training documents are split into chains of up to this many lines, so that a chain limit bounds the sample size.
CHAIN_LINES = 32

_CHARACTER_CLASSES = build_byte_class_table(
    SYMBOLS.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b",.",
    bytes(set(string.punctuation.encode()) - set(f"{SYMBOLS},.".encode())),
    # UTF-8 continuation bytes.
    bytes(range(0x80, 0xC0)),
    rest=6,
)
_SYMBOL, _CONTINUATION, _KINDS = 0, 5, 7
_NUM_FEATURES = 15
_REPORT_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT, "
    "base_failed BOOLEAN, kept BOOLEAN, content_share DOUBLE, boilerplate_lines ARRAY<BIGINT>"
)


@dataclass(frozen=True)
class QualityRules:
    """Keeps documents that pass the base rules and have at least ``min_content_share`` of their words in content lines.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of
    them are in repeated 8-grams. A conditional random field (CRF) classifies each line as content or boilerplate.
    """

    field: ChainCrf
    min_words: int = 20
    max_repeat_percent: int = 30
    min_content_share: float = 0.5

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_training_chains: int = 8000,
        min_boilerplate_docs: int = 5,
    ) -> QualityRules:
        """Fit the CRF on at most ``max_training_chains`` chains of lines, given a ``quality`` label per ``doc_id``.

        Line labels are derived: a line is boilerplate if its document's quality is 0, or if it occurs in at least
        ``min_boilerplate_docs`` distinct texts in the sample. Null labels are ignored and duplicate ids count once.
        Without any labels, every line is classified as content.
        """
        sample = sample_labelled_texts(
            documents, labels, "quality", max_training_chains
        )
        chains = sample.select(
            F.xxhash64("text").alias("digest"), "label", "text"
        ).mapInArrow(
            _build_chains,
            "digest BIGINT, label BOOLEAN, part BIGINT, lines ARRAY<BIGINT>, features ARRAY<FLOAT>",
        )
        chains = (
            chains.orderBy(F.xxhash64("digest", "part"), "label")
            .limit(max_training_chains)
            .toArrow()
        )
        line_hashes, lengths = flatten_lists(chains["lines"])
        line_ids = np.unique(line_hashes, return_inverse=True)[1]
        line_doc_pairs = np.unique(
            np.stack([line_ids, np.repeat(numbers(chains["digest"]), lengths)]), axis=1
        )
        is_boilerplate = (
            np.bincount(line_doc_pairs[0])[line_ids] >= min_boilerplate_docs
        )
        is_content = (
            np.repeat(numbers(chains["label"]).astype(bool), lengths) & ~is_boilerplate
        )
        features = (
            flatten_lists(chains["features"])[0]
            .reshape(-1, _NUM_FEATURES)
            .astype(float)
        )
        return cls(ChainCrf.fit(features, is_content, lengths))

    def assessment(self, text: str | Column) -> Column:
        """Return a struct column of quality metrics for the full text, with the ``base_failed`` and ``kept`` flags.

        Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. ``n_dup_lines`` counts
        non-blank lines that duplicate an earlier line. ``boilerplate_lines`` holds zero-based line numbers. Null or
        empty text has all-zero metrics and isn't kept.
        """
        return text_udf(self._assess, _REPORT_SCHEMA)(text)

    def report(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``assessment`` fields for each row. Empty input returns no rows.

        Each row is assessed on its text alone, so ids may be null or duplicated. Other columns are ignored.
        """
        return documents.select(
            "doc_id", self.assessment("text").alias("found")
        ).select("doc_id", "found.*")

    def keep_good(self, documents: DataFrame) -> DataFrame:
        """Filter to the rows that pass the quality rules, preserving all columns."""
        return documents.filter(self.assessment("text")["kept"])

    def _assess(self, texts: pa.Array) -> pa.StructArray:
        stats = _LineStats(texts)
        is_content = self.field.decode(stats.features(), stats.counts)
        n_words = stats.per_text(stats.words)
        n_repeat_words = stats.per_text(stats.repeat_words)
        content_share = stats.per_text(stats.words * is_content) / np.maximum(
            n_words, 1
        )
        base_failed = (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )
        return record(
            n_words=n_words,
            word_chars=stats.per_text(stats.characters),
            n_symbols=stats.per_text(stats.kinds[:, _SYMBOL]),
            n_dup_lines=stats.per_text(stats.duplicate),
            n_repeat_words=n_repeat_words,
            base_failed=base_failed,
            kept=~base_failed & (content_share >= self.min_content_share),
            content_share=content_share,
            boilerplate_lines=to_list_array(
                stats.number[~is_content], stats.per_text(~is_content)
            ),
        )


class _LineStats:
    """Per-line statistics for a batch of texts, excluding blank lines."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        offsets = np.r_[0, np.flatnonzero(words.data == ord("\n")) + 1]
        word_offsets = np.searchsorted(words.starts, offsets)
        non_blank = np.flatnonzero(np.diff(word_offsets))
        self.words = np.diff(word_offsets)[non_blank]
        self.text = np.searchsorted(words.bounds, offsets[non_blank], "right") - 1
        self.number = non_blank - np.searchsorted(offsets, words.bounds)[self.text]
        self.counts = np.bincount(self.text, minlength=len(texts))

        def sum_per_line(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, word_offsets[non_blank], dtype=np.int64)

        bins = np.repeat(
            np.arange(len(offsets) - 1) * _KINDS, np.diff(offsets)
        ) + _CHARACTER_CLASSES.take(words.data)
        self.kinds = np.bincount(bins, minlength=(len(offsets) - 1) * _KINDS).reshape(
            -1, _KINDS
        )[non_blank]
        self.characters = sum_per_line(words.lengths) - self.kinds[:, _CONTINUATION]
        self.repeat_words = sum_per_line(_in_repeated_windows(words))
        self.echoes = sum_per_line(
            (words.hashes == np.roll(words.hashes, 1))
            & (element_positions(self.words) > 0)
        )

        self.hashes = words.span_hashes(offsets[non_blank], np.diff(offsets)[non_blank])
        self.duplicate = np.ones(len(non_blank), bool)
        self.duplicate[
            np.unique(
                self.hashes + splitmix64(self.text.view(np.uint64)), return_index=True
            )[1]
        ] = False

        last_word = word_offsets[non_blank + 1] - 1
        self.ends_sentence = np.isin(
            words.data[(words.starts + words.lengths)[last_word] - 1], list(b".?")
        )
        lines = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(words.data)
        )
        self.has_furniture = numbers(
            pc.match_substring_regex(lines, BOILERPLATE_PATTERN, ignore_case=True)
        )[non_blank]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, values, len(self.counts)).astype(np.int64)

    def features(self) -> np.ndarray:
        positions = element_positions(self.counts)
        line_counts = self.counts[self.text]
        return np.column_stack(
            [
                np.ones(len(self.words)),
                np.log(np.minimum(self.words, 64)) / 2,
                np.log(self.characters / self.words),
                np.sqrt(self.kinds[:, :_CONTINUATION] / self.characters[:, None]),
                self.repeat_words / self.words,
                self.echoes / self.words,
                self.duplicate,
                self.ends_sentence,
                self.has_furniture,
                (positions == 0) & (line_counts > 1),
                (positions == line_counts - 1) & (line_counts > 1),
            ]
        )


def _in_repeated_windows(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    ngram_hashes, words_remaining = words.windows(WINDOW_WORDS)
    ngram_starts = np.flatnonzero(words_remaining >= WINDOW_WORDS)
    salts = splitmix64(np.arange(len(words.counts), dtype=np.uint64))
    keys = (ngram_hashes + np.repeat(salts, words.counts))[ngram_starts]
    _, ngram_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeat_ends = np.zeros(len(ngram_hashes), np.int64)
    repeat_starts = ngram_starts[counts[ngram_ids] > 1]
    repeat_ends[repeat_starts] = repeat_starts + WINDOW_WORDS
    return np.maximum.accumulate(repeat_ends) > np.arange(len(repeat_ends))


def _build_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        stats = _LineStats(chunk["text"])
        chain_counts = -(-stats.counts // CHAIN_LINES)
        text_indices = parent_indices(chain_counts)
        chain_indices = element_positions(chain_counts)
        lengths = np.minimum(
            stats.counts[text_indices] - chain_indices * CHAIN_LINES, CHAIN_LINES
        )
        yield pa.record_batch(
            {
                "digest": chunk["digest"].take(text_indices),
                "label": chunk["label"].take(text_indices),
                "part": chain_indices,
                "lines": to_list_array(stats.hashes.view(np.int64), lengths),
                "features": to_list_array(
                    stats.features().astype(np.float32), lengths * _NUM_FEATURES
                ),
            }
        )
