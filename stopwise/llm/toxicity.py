"""Toxicity scoring for documents, after reversing obfuscation used to evade word filters."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopwise.functions.expressions import literal, named_columns
from stopwise.llm.deobfuscation import Deobfuscator
from stopwise.llm.documents import sample_labelled_texts
from stopwise.llm.texts import iter_chunks, record, text_udf
from stopwise.operators.arrays import (
    numbers,
    parent_indices,
    to_list_array,
    flatten_lists,
)
from stopwise.runtime.scratch import materialize, release

THRESHOLD = 0.5
# Prefixes of these lengths are used as terms alongside whole words, so inflected forms share features.
STEM_LENGTHS = (4, 6)
STEM_MARKER = "*"
# Minimum log-likelihood ratio (a term's toxic document rate vs. the base rate) for a term to be selected.
MIN_EVIDENCE = 4.0
# Smoothing pseudocount of clean occurrences added to every term to suppress spurious correlations.
CLEAN_PRIOR = 1.0
# Early stopping keeps the weight spread across a document's toxic terms, which benefits rare terms.
EM_ITERATIONS = 60


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model over the terms of deobfuscated text: any single occurrence can make a document toxic.

    The score is 1 - exp(-h), where h is ``background`` plus the sum of ``hazards`` over all term occurrences.
    Surrounding clean text therefore doesn't dilute a toxic term, regardless of document length.
    """

    deobfuscator: Deobfuscator
    hazards: Mapping[str, float]
    background: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 30_000,
        max_terms: int = 4096,
    ) -> ToxicityModel:
        """Fit the language model on all documents, and the scorer on labels with ``doc_id`` and ``toxic`` columns.

        The scorer is trained on at most ``max_training_rows`` documents. Spark counts all their terms and selects the
        ``max_terms`` most predictive; only those counts are collected to the driver. Null labels are ignored and
        duplicate ids count once. If there are no toxic examples, every score is 0.
        """
        deobfuscator = Deobfuscator.fit(documents)
        deobfuscate_udf = text_udf(
            partial(deobfuscator.restore, letters_only=True), "STRING"
        )
        sample_df = sample_labelled_texts(documents, labels, "toxic", max_training_rows)
        sample_df = materialize(
            sample_df.select("doc_id", "label", deobfuscate_udf("text").alias("text")),
            "restored",
        )
        terms = _select_predictive_terms(sample_df, max_terms)
        count_udf = text_udf(
            partial(_count_terms, terms=terms),
            "terms ARRAY<BIGINT>, counts ARRAY<BIGINT>",
        )
        counts_df = sample_df.select(
            "doc_id", "label", count_udf("text").alias("found")
        ).select("doc_id", "label", "found.*")
        hazards, background = _fit_noisy_or(
            counts_df.toArrow().sort_by("doc_id"), len(terms)
        )
        release(sample_df)
        return cls(
            deobfuscator,
            {term: hazard for term, hazard in zip(terms, hazards.tolist()) if hazard},
            background,
        )

    def score(self, text: str | Column) -> Column:
        """Return the probability that a whole text is toxic. Null or empty text gets the background probability."""
        return text_udf(
            partial(_score_texts, self.deobfuscator, self.hazards, self.background),
            "DOUBLE",
        )(text)

    def keep_clean(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below the threshold. Empty input gives an empty result.

        Only ``text`` is scored, so ids may be null or duplicated, and other columns pass through regardless of name.
        """
        return documents.filter(self.score("text") < threshold)


def _score_texts(
    deobfuscator: Deobfuscator,
    hazards: Mapping[str, float],
    background: float,
    texts: pa.Array,
) -> pa.Array:
    doc_idx, term_idx = _find_term_occurrences(
        deobfuscator.restore(texts, letters_only=True), list(hazards)
    )
    return pa.array(
        -np.expm1(
            -(
                background
                + np.bincount(
                    doc_idx, np.array([*hazards.values()])[term_idx], len(texts)
                )
            )
        )
    )


def _extract_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array, str]]:
    """Yield (document indices, tokens, suffix marker) for whole words, then for each stem length."""
    tokenized = pc.ascii_split_whitespace(texts)
    words = tokenized.flatten()
    doc_idx = numbers(pc.list_parent_indices(tokenized))
    lengths = numbers(pc.utf8_length(words))
    yield doc_idx[lengths > 0], words.filter(lengths > 0), ""
    for stem_length in STEM_LENGTHS:
        long_enough = lengths >= stem_length
        yield doc_idx[long_enough], pc.utf8_slice_codeunits(
            words.filter(long_enough), 0, stem_length
        ), STEM_MARKER


def _find_term_occurrences(
    texts: pa.Array, terms: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and term index of every occurrence of the given terms."""
    occurrences = []
    for doc_idx, tokens, marker in _extract_terms(texts):
        vocabulary = [
            (
                term.removesuffix(marker)
                if term.endswith(STEM_MARKER) == bool(marker)
                else None
            )
            for term in terms
        ]
        term_idx = numbers(
            pc.index_in(tokens, pa.array(vocabulary, tokens.type)).fill_null(-1)
        )
        occurrences.append(np.stack([doc_idx[term_idx >= 0], term_idx[term_idx >= 0]]))
    return tuple(np.hstack(occurrences))


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        for doc_idx, tokens, marker in _extract_terms(chunk["text"].cast(pa.string())):
            encoded = tokens.dictionary_encode()
            pair_keys = np.sort(
                numbers(encoded.indices).astype(np.int64) * len(chunk) + doc_idx
            )
            term_idx, doc_idx = np.divmod(
                pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(chunk)
            )
            toxic_counts = np.bincount(
                term_idx, numbers(chunk["label"])[doc_idx]
            ).astype(np.int64)
            terms = pc.binary_join_element_wise(encoded.dictionary, marker, "")
            yield pa.record_batch(
                {
                    "term": terms,
                    "toxic": toxic_counts,
                    "clean": np.bincount(term_idx) - toxic_counts,
                }
            )


def _select_predictive_terms(sample_df: DataFrame, max_terms: int) -> list[str]:
    """Return the top terms by log-likelihood ratio among those that more than triple the odds of toxicity."""
    base_rate = (
        sample_df.agg(*named_columns(rate="(count_if(label) + 0.5D) / (count(*) + 1)"))
        .first()
        .rate
    )
    counts_df = sample_df.select("label", "text").mapInArrow(
        _count_document_frequencies, "term STRING, toxic BIGINT, clean BIGINT"
    )
    term_rate = "toxic / (toxic + clean)"
    llr_expr = f"toxic * ln({term_rate} / {literal(base_rate)}) + nvl(clean * ln((1 - {term_rate}) / {literal(1 - base_rate)}), 0)"
    candidates_df = (
        counts_df.groupBy("term")
        .agg(*named_columns(toxic="sum(toxic)", clean="sum(clean)"))
        .filter(f"toxic > {literal(3 * base_rate / (1 - base_rate))} * clean")
        .select("term", *named_columns(evidence=llr_expr))
        .filter(f"evidence >= {literal(MIN_EVIDENCE)}")
    )
    return [
        row.term
        for row in candidates_df.orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        .collect()
    ]


def _count_terms(texts: pa.Array, terms: list[str]) -> pa.StructArray:
    (doc_idx, term_idx), counts = np.unique(
        np.stack(_find_term_occurrences(texts, terms)), axis=1, return_counts=True
    )
    lengths = np.bincount(doc_idx, minlength=len(texts))
    return record(
        terms=to_list_array(term_idx, lengths), counts=to_list_array(counts, lengths)
    )


def _fit_noisy_or(term_counts: pa.Table, terms: int) -> tuple[np.ndarray, float]:
    """Fit by expectation maximisation: attribute each toxic document to its terms by hazard, then update the hazards."""
    is_toxic = numbers(term_counts["label"]).astype(bool)
    (term_idx, lengths), (counts, _) = flatten_lists(
        term_counts["terms"]
    ), flatten_lists(term_counts["counts"])
    if not is_toxic.any():
        return np.zeros(terms), 0.0
    exposure = np.bincount(term_idx, counts, terms) + CLEAN_PRIOR
    in_toxic_doc = np.repeat(is_toxic, lengths)
    doc_idx = parent_indices(lengths[is_toxic])
    term_idx = term_idx[in_toxic_doc]
    counts = counts[in_toxic_doc]
    hazards, background = np.full(terms, 0.1), 0.01
    for _ in range(EM_ITERATIONS):
        inverse_probs = -1 / np.expm1(
            -background
            - np.bincount(doc_idx, counts * hazards[term_idx], is_toxic.sum())
        )
        hazards *= (
            np.bincount(term_idx, counts * inverse_probs[doc_idx], terms) / exposure
        )
        background *= inverse_probs.sum() / (len(is_toxic) + CLEAN_PRIOR)
    return hazards.round(4), float(background)
