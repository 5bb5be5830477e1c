"""Executor-side text utilities: chunking Arrow batches to a bounded size, and tokenizing and hashing words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from stopwise.operators.arrays import numbers, parent_indices, element_positions, starts

CHUNK_BYTES = 1 << 20

_UINT64_MASK = (1 << 64) - 1
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def build_byte_class_table(*groups: bytes, rest: int) -> np.ndarray:
    """Build a lookup table mapping each byte to its group's index, or to ``rest`` if it is in no group."""
    table = np.full(256, rest, np.uint8)
    for class_id, group in enumerate(groups):
        table[list(group)] = class_id
    return table


WHITESPACE = b" \t\n\x0b\x0c\r"
_WHITESPACE_BYTE_CLASSES = build_byte_class_table(WHITESPACE, rest=1)


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``CHUNK_BYTES`` of ``text``. A single text is never split."""
    for batch in batches:
        for row_slice in _iter_chunk_slices(batch["text"]):
            yield batch[row_slice]


def text_udf(
    kernel: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a kernel that maps a chunk of texts, plus any extra columns, to one value per row."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in _iter_chunk_slices(columns[0]):
                yield kernel(*(column[row_slice] for column in columns))

    return F.arrow_udf(apply, result_type)


def record(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine named arrays into a struct array for a kernel to return."""
    return pa.record_batch(fields).to_struct_array()


def as_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()
    ]


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def from_code_points(code_points: np.ndarray) -> str:
    """Convert Unicode code points to a string. Inverse of ``to_code_points``."""
    return code_points.tobytes().decode("utf-32-le")


def splitmix64(value):
    """Compute the SplitMix64 hash of a Python integer, or of each element of a uint64 array."""
    value = (value + _GOLDEN_RATIO) & _UINT64_MASK
    value = ((value ^ (value >> 30)) * 0xBF58476D1CE4E5B9) & _UINT64_MASK
    value = ((value ^ (value >> 27)) * 0x94D049BB133111EB) & _UINT64_MASK
    return value ^ (value >> 31)


class Words:
    """The words in a batch of texts, stored as UTF-8 byte spans and 64-bit hashes. Null texts have no words.

    A word is a run of bytes of the same nonzero class; by default, any run without ASCII whitespace. ``data`` holds
    the concatenated, newline-terminated texts, and ``bounds`` holds their start offsets.
    """

    def __init__(
        self, texts: pa.Array, class_table: np.ndarray = _WHITESPACE_BYTE_CLASSES
    ):
        encoded = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        # Pad the buffer so ``span_hashes`` can read eight bytes at any offset.
        self._padded = b"\n".join([*encoded, bytes(8)])
        self.data = np.frombuffer(self._padded, np.uint8)[:-8]
        self.bounds = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        byte_classes = class_table.take(self.data)
        run_starts = np.flatnonzero(
            byte_classes != np.r_[np.uint8(0), byte_classes[:-1]]
        )
        word_runs = np.flatnonzero(byte_classes[run_starts])
        self.starts = run_starts[word_runs]
        self.lengths = run_starts[word_runs + 1] - self.starts
        self.counts = np.diff(np.searchsorted(self.starts, self.bounds))
        self.hashes = self.span_hashes(self.starts, self.lengths)

    def span_hashes(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash per span of ``data``, reading eight bytes at a time. Spans must be non-empty."""
        unaligned = np.ndarray(len(self.data), "<u8", self._padded, strides=(1,))
        block_counts = (lengths + 7) >> 3
        block_positions = element_positions(block_counts)
        last_block_idx = np.cumsum(block_counts) - 1
        blocks = unaligned[np.repeat(offsets, block_counts) + 8 * block_positions]
        blocks[last_block_idx] <<= (8 * (-lengths & 7)).view(np.uint64)
        prefix_sums = np.cumsum(
            splitmix64(splitmix64(blocks) + block_positions.view(np.uint64))
        )[last_block_idx]
        return splitmix64(
            np.diff(prefix_sums, prepend=np.uint64(0)) + lengths.view(np.uint64)
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the ``width``-word window starting at each word, and the words remaining in its text.

        The remaining count includes the word itself. Windows are truncated at the end of a text.
        """
        padded_idx = np.arange(len(self.starts)) + parent_indices(self.counts) * (
            width - 1
        )
        size = len(self.starts) + len(self.counts) * (width - 1)
        padded_hashes = np.zeros(size + width, np.uint64)
        sums = np.zeros(size, np.uint64)
        padded_hashes[padded_idx] = self.hashes
        for offset in range(width):
            sums += padded_hashes[offset : offset + size] * (splitmix64(offset) | 1)
        return splitmix64(sums[padded_idx]), np.repeat(
            self.counts, self.counts
        ) - element_positions(self.counts)


def _iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    chunk_ids = (
        starts(numbers(pc.binary_length(texts).fill_null(0)).astype(np.int64))
        // CHUNK_BYTES
    )
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])
