"""Noisy-channel decoding of leetspeak, spaced-out letters and elongated words.

Each character can be kept, replaced with a letter it resembles, or deleted. These candidates form a lattice. The best
path balances the probability of the obfuscation against the probability of the decoded words under a character
language model. All costs are negative natural log probabilities.
"""

from __future__ import annotations

import string
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from stopwise.functions.expressions import named_columns
from stopwise.llm.texts import (
    as_strings,
    iter_chunks,
    to_code_points,
    from_code_points,
    text_udf,
)
from stopwise.operators.arrays import numbers, element_positions, starts

# Maps each homoglyph to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Separators that may be inserted between the letters of a word.
SEPARATOR_CHARS = " *-./_~"
# Invisible characters stripped before decoding: the soft hyphen, and zero-width spaces and joiners.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\ufeff"

HOMOGLYPH_COST = 2.0
# Cost of keeping a homoglyph as a literal: standalone, or adjacent to a letter.
SIGN_COST, GLUED_SIGN_COST = 2.5, 7.0
# Cost of deleting a repeated character: from a pair, or from a longer run.
DOUBLE_COST, STRETCH_COST = 6.0, 0.5
# Cost of deleting a separator between single characters, or punctuation between longer word fragments.
SPELLED_OUT_COST, BROKEN_WORD_COST = 0.5, 4.0

# Model alphabet: 0 for word boundaries, 1 to 26 for a to z, and five hash buckets for all other letters.
ALPHABET_SIZE = 32
CONTEXT_LENGTH = 3
# Long spans without three consecutive unambiguous characters are decoded in chunks of this length. Chunks overlap
# on both sides so that a word crossing a chunk boundary is decoded in full.
LATTICE_LENGTH, LATTICE_OVERLAP = 96, 24

_NUM_STATES = ALPHABET_SIZE**CONTEXT_LENGTH
_SKIP, _UNDECIDED = 3, -1
_ASCII_SIZE = 128


class Deobfuscator:
    """Deobfuscates text with a character 4-gram model, stored as the cost of each symbol given the previous three."""

    def __init__(self, costs: np.ndarray):
        self._costs = costs
        self._symbols = _build_symbol_table()
        self._letters = np.zeros((_ASCII_SIZE, 2), np.uint32)
        for homoglyph, letters in HOMOGLYPHS.items():
            self._letters[ord(homoglyph), : len(letters)] = to_code_points(letters)

    @classmethod
    def fit(cls, documents: DataFrame) -> Deobfuscator:
        """Fit the model on the character 4-gram counts of all words. Model size is independent of corpus size."""
        partial_counts = documents.select("text").mapInArrow(
            _count_ngrams, "gram BIGINT, count BIGINT"
        )
        totals = (
            partial_counts.groupBy("gram")
            .agg(*named_columns(count="sum(count)"))
            .toArrow()
        )
        counts = np.zeros(_NUM_STATES * ALPHABET_SIZE)
        counts[numbers(totals["gram"])] = numbers(totals["count"])
        costs = (
            -np.log(
                _smooth_witten_bell(
                    counts.reshape((ALPHABET_SIZE,) * (CONTEXT_LENGTH + 1))
                )
            )
            .astype(np.float32)
            .ravel()
        )
        # A gap between words incurs its cost only once, regardless of length.
        costs[0] = 0
        return cls(costs)

    def restored(self, text: str | Column) -> Column:
        """Return a column of lowercased, deobfuscated text. Nulls become empty strings."""
        return text_udf(self.restore, "STRING")(text)

    def restore(self, texts: pa.Array, letters_only: bool = False) -> pa.Array:
        """Lowercase and deobfuscate an Arrow array within a task. With ``letters_only``, non-letters become spaces."""
        points, lengths = _concat_lowercase(texts)
        symbols = self._symbols.take(points)
        ambiguous, edit_costs = self._readings(points, symbols)
        edits = self._best_path(points, symbols, ambiguous, edit_costs)

        restored = (
            np.where(symbols > 0, points, np.uint32(ord(" ")))
            if letters_only
            else points.copy()
        )
        is_replaced = (edits > 0) & (edits < _SKIP)
        restored[ambiguous[is_replaced]] = self._letters[
            points[ambiguous[is_replaced]], edits[is_replaced] - 1
        ]
        deleted = ambiguous[edits == _SKIP]
        decoded = from_code_points(np.delete(restored, deleted))
        begins = CONTEXT_LENGTH + starts(lengths + 1)
        begins, ends = (
            offsets - np.searchsorted(deleted, offsets)
            for offsets in (begins, begins + lengths)
        )
        return pa.array(
            [decoded[begin:end] for begin, end in zip(begins.tolist(), ends.tolist())],
            pa.string(),
        )

    def _readings(
        self, points: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ambiguous positions and the channel cost of each edit: keep, replace with either letter, delete."""
        ascii_codes = np.minimum(points, _ASCII_SIZE - 1).astype(np.uint8)
        is_letter = symbols > 0
        is_homoglyph = (self._letters[:, 0] > 0).take(ascii_codes)
        is_word_char = is_letter | is_homoglyph
        is_repeat = is_word_char & (points == np.roll(points, 1))
        is_isolated = (
            is_word_char & ~np.roll(is_word_char, 1) & ~np.roll(is_word_char, -1)
        )
        is_separator = np.isin(
            np.arange(_ASCII_SIZE), to_code_points(SEPARATOR_CHARS)
        ).take(ascii_codes)
        # The last letter of a spelled-out word may be followed by a homoglyph, such as an exclamation mark.
        is_spelled_out = (
            is_separator
            & np.roll(is_isolated, 1)
            & np.roll(is_word_char, -1)
            & ~np.roll(is_letter, -2)
        )
        splits_word = (
            is_separator
            & (ascii_codes != ord(" "))
            & np.roll(is_word_char, 1)
            & np.roll(is_word_char, -1)
        )

        idx = np.flatnonzero(is_homoglyph | is_repeat | is_spelled_out | splits_word)
        adjoins_letter = (is_letter[idx - 1] & (ascii_codes[idx] != ord("!"))) | (
            is_letter[idx + 1] & (ascii_codes[idx] != ord("("))
        )
        is_elongated = is_repeat[idx] & (is_repeat[idx - 1] | is_repeat[idx + 1])
        edit_costs = np.empty((len(idx), _SKIP + 1), np.float32)
        edit_costs[:, 0] = is_homoglyph[idx] * np.where(
            adjoins_letter, GLUED_SIGN_COST, SIGN_COST * ~is_repeat[idx]
        )
        edit_costs[:, 1:_SKIP] = np.where(
            self._letters[ascii_codes[idx]] > 0, HOMOGLYPH_COST, np.inf
        )
        edit_costs[:, _SKIP] = np.select(
            [is_elongated, is_repeat[idx], is_spelled_out[idx], splits_word[idx]],
            [STRETCH_COST, DOUBLE_COST, SPELLED_OUT_COST, BROKEN_WORD_COST],
            np.inf,
        )
        return idx, edit_costs

    def _best_path(
        self,
        points: np.ndarray,
        symbols: np.ndarray,
        ambiguous: np.ndarray,
        edit_costs: np.ndarray,
    ):
        """Choose the edit at each ambiguous position using Viterbi decoding.

        Paths converge to one state after three unambiguous characters, so the text splits into short lattices. These
        are decoded as a batch, one character per step, each keeping the lowest-cost path to every state.
        """
        position, end = _find_lattice_bounds(ambiguous)
        row_by_position = np.full(len(points), len(ambiguous), np.int32)
        row_by_position[ambiguous] = np.arange(len(ambiguous))
        edit_costs = np.vstack([edit_costs, np.float32([0, np.inf, np.inf, np.inf])])
        replacements = np.zeros(edit_costs.shape, np.uint8)
        replacements[:-1, 1:_SKIP] = self._symbols[
            self._letters[np.minimum(points[ambiguous], _ASCII_SIZE - 1)]
        ]

        state = _encode_contexts(symbols, position)
        cost = np.zeros(len(position), np.float32)
        steps = []
        while len(position):
            parent, edit = np.nonzero(edit_costs[row_by_position[position]] < np.inf)
            position = position[parent]
            end = end[parent]
            state = state[parent]
            row = row_by_position[position]
            is_deletion = edit == _SKIP
            symbol = np.where(edit == 0, symbols[position], replacements[row, edit])
            ngram = state * ALPHABET_SIZE + symbol
            cost = (
                cost[parent]
                + edit_costs[row, edit]
                + np.where(is_deletion, 0, self._costs[ngram])
            )
            state = np.where(is_deletion, state, ngram % _NUM_STATES * (symbol > 0))

            finished = position + 1 == end
            best = _argmin_by_key(position * _NUM_STATES + state * ~finished, cost)
            steps.append((row[best], edit[best], parent[best], finished[best]))
            active = best[~finished[best]]
            position = position[active] + 1
            end = end[active]
            state = state[active]
            cost = cost[active]
        return _backtrack(steps, len(ambiguous) + 1)[:-1]


def _build_symbol_table() -> np.ndarray:
    points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    num_letters = len(string.ascii_lowercase)
    table = np.strings.isalpha(points.view("U1")) * (
        num_letters + 1 + points % (ALPHABET_SIZE - num_letters - 1)
    )
    table[to_code_points(string.ascii_lowercase)] = np.arange(1, num_letters + 1)
    return table.astype(np.uint8)


def _concat_lowercase(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the lowercased texts, joined and padded with newlines, and each text's length."""
    lowered = [text.lower() for text in as_strings(texts)]
    for character in INVISIBLE_CHARS:
        lowered = [text.replace(character, "") for text in lowered]
    padding = "\n" * CONTEXT_LENGTH
    return to_code_points(padding + "\n".join(lowered) + padding), np.array(
        [len(text) for text in lowered], np.int64
    )


def _encode_contexts(symbols: np.ndarray, positions: np.ndarray | slice) -> np.ndarray:
    """Encode the symbols preceding each position as one integer, truncating the context at the start of the word."""
    state, in_word = 0, True
    for lag in range(CONTEXT_LENGTH):
        symbol = np.roll(symbols, lag + 1)[positions] * in_word
        state = state + symbol.astype(np.int32) * ALPHABET_SIZE**lag
        in_word = symbol > 0
    return state


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbol_table = _build_symbol_table()
    counts = np.zeros(_NUM_STATES * ALPHABET_SIZE, np.int64)
    for chunk in iter_chunks(batches):
        symbols = symbol_table.take(_concat_lowercase(chunk["text"])[0])
        counts += np.bincount(
            _encode_contexts(symbols, slice(None)) * ALPHABET_SIZE + symbols,
            minlength=len(counts),
        )
    ngrams = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"gram": ngrams, "count": counts[ngrams]})


def _smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return P(symbol | context) with Witten-Bell smoothing, which favours lower-order estimates for rare contexts."""
    lower_order = (
        _smooth_witten_bell(counts.sum(axis=0))
        if counts.ndim > 1
        else 1 / ALPHABET_SIZE
    )
    num_distinct = np.maximum((counts > 0).sum(axis=-1, keepdims=True), 1)
    return (counts + num_distinct * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + num_distinct
    )


def _find_lattice_bounds(ambiguous: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each span that must be decoded as one lattice."""
    is_span_start = np.diff(ambiguous, prepend=-CONTEXT_LENGTH - 1) > CONTEXT_LENGTH
    begins = ambiguous[is_span_start]
    ends = ambiguous[np.roll(is_span_start, -1)] + CONTEXT_LENGTH + 1
    num_chunks = np.maximum(-((begins + LATTICE_OVERLAP - ends) // LATTICE_LENGTH), 1)
    begins = (
        np.repeat(begins, num_chunks) + element_positions(num_chunks) * LATTICE_LENGTH
    )
    return begins, np.minimum(
        begins + LATTICE_LENGTH + 2 * LATTICE_OVERLAP, np.repeat(ends, num_chunks)
    )


def _backtrack(steps: list[tuple[np.ndarray, ...]], size: int) -> np.ndarray:
    """Recover the edits along the lowest-cost paths. Where two chunks overlap, each determines its nearer half."""
    best_edits = np.full(size, _UNDECIDED)
    backpointers = np.empty(0, np.int64)
    for step, (row, edit, parent, finished) in reversed(list(enumerate(steps))):
        on_path = np.r_[
            np.flatnonzero(finished), np.flatnonzero(~finished)[backpointers]
        ]
        backpointers = parent[on_path]
        if step < LATTICE_LENGTH + LATTICE_OVERLAP:
            undecided = on_path[best_edits[row[on_path]] == _UNDECIDED]
            best_edits[row[undecided]] = edit[undecided]
    return best_edits


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost for each key. Ties resolve to the first occurrence."""
    order = np.argsort(keys, kind="stable")
    is_group_start = np.diff(keys[order], prepend=-1) > 0
    group = np.cumsum(is_group_start) - 1
    min_idx = np.flatnonzero(
        costs[order]
        == np.minimum.reduceat(costs[order], np.flatnonzero(is_group_start))[group]
    )
    return order[min_idx[np.diff(group[min_idx], prepend=-1) > 0]]
