"""SentencePiece encoding with seeded BPE-dropout (Provilkov, Emelianenko and Voita, 2020), and decoding."""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stopwise.errors import ConfigurationError
from stopwise.llm.texts import (
    as_strings,
    to_code_points,
    from_code_points,
    record,
    splitmix64,
    text_udf,
)
from stopwise.operators.arrays import numbers, to_list_array, starts

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"
# Segments up to this length are merged with vectorised operations. Longer ones use a heap, with the same result.
SHORT_SEGMENT = 48
# Texts are merged in windows of about this many characters, so that the merge queue doesn't grow with text length.
WINDOW = 1 << 17

_PROBE_TEXT = (
    "The  Quick brown ﬁ Ｆox  jumps, übermäßig 123 times\n\tinternationalization "
)
_EMPTY = np.iinfo(np.int64).max
_NO_PIECE = -1
_BOUNDARY_SEARCH_WINDOW = 1024


class PieceTokenizer:
    """Tokenizer for a SentencePiece BPE model with byte fallback and no text normalisation.

    The model file is read once, at construction; tasks receive the lookup tables built from it. Other model types
    raise ``ConfigurationError``.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        vocab_size = model.get_piece_size()
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = (
            piece
            for piece in range(vocab_size)
            if not any(check(piece) for check in special_checks)
        )
        vocab = {
            model.id_to_piece(piece).replace(SPACE_MARKER, " "): piece
            for piece in regular_ids
        }

        self._unknown = vocab_size
        self._characters = {
            ord(token): piece for token, piece in vocab.items() if len(token) == 1
        }
        self._bytes = np.array(
            [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)], np.int32
        )
        self._ranks = np.unique(
            [-model.get_score(piece) for piece in range(vocab_size)],
            return_inverse=True,
        )[1]
        # Character pairs that aren't adjacent in any piece are absent from this table; no merge can span them.
        pairs = {pair: _NO_PIECE for token in vocab for pair in pairwise(token)}
        pairs |= {
            (token[:i], token[i:]): piece
            for token, piece in vocab.items()
            for i in range(1, len(token))
        }
        pairs = {
            self._key(vocab[a], vocab[b]): piece
            for (a, b), piece in pairs.items()
            if a in vocab and b in vocab
        }
        self._pairs = pd.Index(list(pairs))
        self._merged = np.array([*pairs.values(), _NO_PIECE], np.int32)

        piece_bytes = {piece: token.encode() for token, piece in vocab.items()}
        piece_bytes |= {
            piece: bytes([value]) for value, piece in enumerate(self._bytes.tolist())
        }
        piece_bytes |= dict.fromkeys(
            [model.unk_id(), self._unknown], "\N{REPLACEMENT CHARACTER}".encode()
        )
        self._spellings = pa.array(
            [piece_bytes.get(piece, b"") for piece in range(vocab_size + 1)],
            pa.binary(),
        )

        probe_ids = self._encode(pa.array([_PROBE_TEXT]), pa.array([0]), 0.0)[0].as_py()
        if not model.is_byte(int(self._bytes[0])) or probe_ids != model.encode(
            _PROBE_TEXT
        ):
            raise ConfigurationError(
                f"{model_file} isn't a BPE model with byte fallback and without normalisation"
            )

    def encode(
        self,
        documents: DataFrame,
        dropout: float = 0.1,
        seed: int = 0,
        key: str = "doc_id",
    ) -> DataFrame:
        """Tokenize each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and the round-trip flag ``lossless``.

        Adjacent symbols are merged in order of piece score, leftmost first. Each merge is skipped with probability
        ``dropout``, based on a hash of the seed, the SQL expression ``key``, the position and the piece id. Reruns and
        task retries are therefore deterministic, while a different seed or key gives a different segmentation.
        Duplicate rows are segmented identically unless their keys differ; a null key is treated like any other value.

        Without dropout the ids match SentencePiece's, except that a literal "▁" is encoded as bytes so that it
        isn't decoded as a space. Texts may have any length. Empty text gives no ids, and null text gives null.
        Only invalid UTF-8 fails to round-trip. Other columns are ignored, and empty input returns no rows.
        """
        if not 0 <= dropout <= 1:
            raise ConfigurationError("dropout must be from 0 to 1")
        kernel = partial(self._encode_and_verify, dropout=dropout)
        encode_udf = text_udf(
            kernel, "token_ids ARRAY<INT>, n_tokens BIGINT, lossless BOOLEAN"
        )
        result = encode_udf("text", F.expr(f"xxhash64({seed}, {key})")).alias("encoded")
        return documents.select("doc_id", result).select("doc_id", "encoded.*")

    def decoded(self, token_ids: str | Column) -> Column:
        """Decode a column of token ids. Control ids are dropped; null or unknown ids and invalid UTF-8 give U+FFFD."""

        def decode(ids: pa.Array) -> pa.Array:
            return self._decode(ids)

        return F.arrow_udf(decode, "STRING")(token_ids)

    def _key(self, left, right):
        return left * (self._unknown + 1) + right

    def _pair_numbers(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(self._key(left.astype(np.int64), right))

    def _encode_and_verify(
        self, texts: pa.Array, keys: pa.Array, dropout: float
    ) -> pa.StructArray:
        ids = self._encode(texts, keys, dropout)
        lossless = pc.equal(self._decode(ids), texts).fill_null(True)
        return record(
            token_ids=ids,
            n_tokens=ids.value_lengths().fill_null(0).cast(pa.int64()),
            lossless=lossless,
        )

    def _encode(self, texts: pa.Array, keys: pa.Array, dropout: float) -> pa.ListArray:
        prefixed = [f" {text}" if text else "" for text in as_strings(texts)]
        code_points = to_code_points("".join(prefixed))
        lengths = np.array([len(text) for text in prefixed])
        char_to_id = np.full(sys.maxunicode + 1, self._unknown, np.int32)
        char_to_id[list(self._characters)] = list(self._characters.values())
        symbols = char_to_id[code_points]
        offsets = np.r_[0, np.cumsum(lengths)]
        # Each position's salt is its text's key plus a fixed stride per preceding character in that text.
        base_salts = numbers(keys) - offsets[:-1] * self._unknown

        ids = []
        token_counts = np.zeros(len(lengths), np.int64)
        for start, end in self._windows(symbols):
            clipped_lengths = np.diff(np.clip(offsets, start, end))
            salts = (
                np.repeat(base_salts, clipped_lengths)
                + np.arange(start, end) * self._unknown
            )
            self._merge(
                symbols[start:end],
                starts(clipped_lengths),
                _BpeDropout(salts.view(np.uint64), dropout),
            )
            window_ids, widths = self._with_bytes(
                symbols[start:end], code_points[start:end]
            )
            ids.append(window_ids)
            token_counts += np.diff(
                np.r_[0, np.cumsum(widths)][np.r_[0, np.cumsum(clipped_lengths)]]
            )
        return pc.if_else(
            texts.is_valid(), to_list_array(np.concatenate(ids), token_counts), None
        )

    def _windows(self, symbols: np.ndarray) -> Iterator[tuple[int, int]]:
        """Return consecutive windows, split where no merge can cross so that windowing doesn't affect the result."""
        boundaries = [0]
        for offset in range(WINDOW, len(symbols), WINDOW):
            lookahead = symbols[offset : offset + min(_BOUNDARY_SEARCH_WINDOW, WINDOW)]
            boundaries.extend(
                offset
                + 1
                + np.flatnonzero(self._pair_numbers(lookahead[:-1], lookahead[1:]) < 0)[
                    :1
                ]
            )
        return pairwise([*boundaries, len(symbols)])

    def _with_bytes(
        self, symbols: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback to unknown characters, returning the token ids and the token count per position."""
        is_unknown = symbols == self._unknown
        widths = (symbols != _NO_PIECE).astype(np.int64)
        widths[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], points[is_unknown], "right"
        )
        ids = np.repeat(symbols, widths)
        ids[ids == self._unknown] = self._bytes[
            np.frombuffer(from_code_points(points[is_unknown]).encode(), np.uint8)
        ]
        return ids, widths

    def _merge(
        self, symbols: np.ndarray, text_starts: np.ndarray, dropout: _BpeDropout
    ) -> None:
        """Apply BPE merges in place, writing each piece id at its first position and ``_NO_PIECE`` at the rest."""
        pair_indices = self._pair_numbers(symbols[:-1], symbols[1:])
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = pair_indices < 0
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = np.column_stack([boundaries[:-1], boundaries[1:]])
        sizes = np.diff(boundaries)
        self._merge_short(
            symbols,
            self._merged[pair_indices],
            segments[(sizes > 1) & (sizes <= SHORT_SEGMENT)],
            is_boundary,
            dropout,
        )
        for start, end in segments[sizes > SHORT_SEGMENT].tolist():
            symbols[start:end] = self._merge_long(
                symbols[start:end].tolist(), start, dropout
            )

    def _merge_short(
        self,
        symbols: np.ndarray,
        candidates: np.ndarray,
        segments: np.ndarray,
        is_boundary: np.ndarray,
        dropout: _BpeDropout,
    ) -> None:
        """Merge short segments in vectorised steps, each applying or skipping every segment's best queued merge."""
        positions = np.arange(len(symbols) + 1)
        next_pos = positions + 1
        prev_pos = positions - 1
        queue = np.full(len(positions), _EMPTY)

        def enqueue(left: np.ndarray, pieces: np.ndarray) -> None:
            candidates[left] = pieces
            queue[left] = np.where(
                pieces == _NO_PIECE, _EMPTY, self._ranks[pieces] << 32 | left
            )

        pair_starts = np.flatnonzero(~is_boundary[1:])
        enqueue(pair_starts, candidates[pair_starts])
        while len(segments):
            best = np.minimum.reduceat(queue, segments.ravel())[::2]
            active = np.flatnonzero(best != _EMPTY)
            segments, left = segments.take(active, axis=0), best[active] & 0xFFFFFFFF
            queue[left] = _EMPTY
            left = left[~dropout.skips(left, candidates[left])]
            right = next_pos[left]
            end = next_pos[right]
            symbols[left], symbols[right], queue[right] = (
                candidates[left],
                _NO_PIECE,
                _EMPTY,
            )
            next_pos[left], prev_pos[end] = end, left
            changed = np.concatenate(
                [prev_pos[left[~is_boundary[left]]], left[~is_boundary[end]]]
            )
            enqueue(
                changed,
                self._merged[
                    self._pair_numbers(symbols[changed], symbols[next_pos[changed]])
                ],
            )

    @cached_property
    def _merges(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._merged.tolist()))

    def _merge_long(
        self, symbols: list[int], offset: int, dropout: _BpeDropout
    ) -> list[int]:
        size, queue = len(symbols), []
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))

        def enqueue(left: int) -> None:
            if left >= 0 and (right := next_pos[left]) < size:
                piece = self._merges.get(
                    self._key(symbols[left], symbols[right]), _NO_PIECE
                )
                if piece != _NO_PIECE:
                    heapq.heappush(
                        queue, (int(self._ranks[piece]), left, next_pos[right], piece)
                    )

        for position in range(size):
            enqueue(position)
        while queue:
            _, left, end, piece = heapq.heappop(queue)
            is_stale = symbols[left] == _NO_PIECE or next_pos[next_pos[left]] != end
            if not is_stale and not dropout.skips_one(offset + left, piece):
                symbols[left], symbols[next_pos[left]] = piece, _NO_PIECE
                next_pos[left], prev_pos[end] = end, left
                enqueue(prev_pos[left])
                enqueue(left)
        return symbols

    def _decode(self, ids: pa.ListArray) -> pa.Array:
        pieces = numbers(ids.flatten().fill_null(self._unknown))
        piece_bytes = self._spellings.take(
            np.where((pieces < 0) | (pieces > self._unknown), self._unknown, pieces)
        )
        offsets = np.r_[0, np.cumsum(numbers(ids.value_lengths().fill_null(0)))]
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, piece_bytes), b""
        ).to_pylist()
        texts = pa.array(
            [text.decode(errors="replace").removeprefix(" ") for text in joined],
            pa.string(),
        )
        return pc.if_else(ids.is_valid(), texts, None)


class _BpeDropout:
    """Deterministic BPE-dropout that skips merges based on a keyed hash of the position and piece id."""

    def __init__(self, salts: np.ndarray, probability: float):
        self._salts = salts
        self._limit = round(probability * 2**53)

    def skips(self, where: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return (
            splitmix64(self._salts[where] + pieces.astype(np.uint64)) >> 11
            < self._limit
        )

    def skips_one(self, place: int, piece: int) -> bool:
        return splitmix64(int(self._salts[place]) + piece) >> 11 < self._limit
