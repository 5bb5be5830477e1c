"""Line-level deduplication of boilerplate shared by many documents, such as menus, footers and licences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from stopwise.errors import ConfigurationError
from stopwise.functions.expressions import named_columns
from stopwise.llm.documents import (
    DOCUMENT_KEY,
    join_as_struct,
    unique_column_name,
    replace_text,
)
from stopwise.llm.texts import iter_chunks
from stopwise.operators.arrays import numbers
from stopwise.runtime.scratch import materialize, release

_SORT_COLUMNS = ("high", "low", "doc_id", "digest", "position")


@dataclass(frozen=True)
class LineDedupRule:
    """Drops lines whose key has at least ``min_length`` code points and occurs in at least ``min_documents`` documents.

    The key is the line with surrounding ASCII whitespace stripped and A-Z lowercased. With ``keep_first``, the first
    occurrence of each key, ordered by document id and position, is retained.
    """

    min_documents: int = 10
    min_length: int = 1
    keep_first: bool = False

    def __post_init__(self):
        if self.min_documents < 1:
            raise ConfigurationError("min_documents must be at least 1")


def build_keep_bitmaps(
    documents: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Build a run-length encoded bitmap of the lines to keep for each ``document`` with at least one dropped line.

    ``flips`` lists the line numbers at which the bitmap toggles, starting from "keep": [2, 4] drops lines 2 and 3.

    Lines are shuffled only as 128-bit hashes. Range partitioning by hash, document and position avoids skew by
    spreading very frequent lines across tasks, and each task streams its sorted partition. The few occurrences at
    partition boundaries that can't be resolved locally are resolved together in a second pass.

    Texts of any length are split on line feeds; a null or empty text is one empty line. Rows with the same id and
    text count as one document. Otherwise ids may be duplicated or null, with nulls sorted first. Other columns are
    ignored, and empty input produces no bitmaps.
    """
    keyed_df = documents.select(*named_columns(document=DOCUMENT_KEY), "text").select(
        "document.*", "text"
    )
    schema = "high BIGINT, low BIGINT, doc_id BIGINT, digest BIGINT, position INT"
    # Materialize so that sampling the range boundaries doesn't hash every text a second time.
    hashes_df = materialize(
        keyed_df.mapInArrow(partial(_hash_lines, min_length=rule.min_length), schema),
        "line-hashes",
    )
    sorted_df = hashes_df.repartitionByRange(*_SORT_COLUMNS).sortWithinPartitions(
        *_SORT_COLUMNS
    )
    candidates_df = materialize(
        sorted_df.mapInArrow(partial(_scan, rule=rule), f"{schema}, certain BOOLEAN"),
        "verdicts",
    )
    release(hashes_df)

    dropped_df = (
        candidates_df.filter("certain")
        .select(*_SORT_COLUMNS)
        .union(_resolve_boundary_keys(candidates_df.filter("NOT certain"), rule))
    )
    next_lines = "transform(lines, line -> line + 1)"
    flips = f"array_sort(concat(array_except(lines, {next_lines}), array_except({next_lines}, lines)))"
    grouped_df = dropped_df.groupBy(
        *named_columns(document="struct(doc_id, digest)")
    ).agg(*named_columns(lines="collect_set(position)"))
    return grouped_df.select("document", *named_columns(flips=flips))


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove dropped lines from each document and filter out documents with none left. Null text stays null.

    Duplicate rows are preserved, and other columns pass through regardless of name.
    """
    bitmap_col = unique_column_name(documents, "bitmap")
    joined_df = join_as_struct(
        documents, DOCUMENT_KEY, materialize(bitmaps, "bitmaps"), "document", bitmap_col
    )
    retained_df = joined_df.filter(f"{_dropped_count(bitmap_col)} < {_LINE_COUNT}")
    return replace_text(retained_df, documents.columns, _deduplicated_text(bitmap_col))


def build_line_report(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped``, ``kept_text`` (never null) and ``flips`` for each row."""
    materialized_df = materialize(bitmaps, "bitmaps")
    return join_as_struct(
        documents.select("doc_id", "text"),
        DOCUMENT_KEY,
        materialized_df,
        "document",
        "bitmap",
    ).select(
        "doc_id",
        *named_columns(n_lines=_LINE_COUNT, n_dropped=_dropped_count("bitmap")),
        *named_columns(
            kept_text=f"nvl({_deduplicated_text('bitmap')}, '')",
            flips="nvl(bitmap.flips, array())",
        ),
    )


_LINE_COUNT = (
    r"bigint(nvl(octet_length(text) - octet_length(replace(text, '\n')), 0) + 1)"
)


def _dropped_count(bitmap_col: str) -> str:
    # Subtracting the accumulator from each flip gives an alternating sum: the total of end - start over dropped runs.
    return f"nvl(aggregate({bitmap_col}.flips, 0L, (total, flip) -> flip - total), 0)"


def _deduplicated_text(bitmap_col: str) -> str:
    start = f"nvl(get({bitmap_col}.flips, 2 * run - 1), 0)"
    end = f"nvl(get({bitmap_col}.flips, 2 * run), size(lines))"
    runs = f"transform(sequence(0, int(size({bitmap_col}.flips) / 2)), run -> slice(lines, {start} + 1, {end} - {start}))"
    kept_text = rf"transform(array(split(text, '\n')), lines -> array_join(flatten({runs}), '\n'))[0]"
    return f"if({bitmap_col} IS NULL, text, {kept_text})"


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        row_indices = []
        positions = []
        digests = bytearray()
        for row_index, text in enumerate(
            chunk["text"].cast(pa.binary()).fill_null(b"").to_pylist()
        ):
            for position, line in enumerate(text.lower().split(b"\n")):
                key = line.strip()
                if len(key.decode(errors="replace")) >= min_length:
                    row_indices.append(row_index)
                    positions.append(position)
                    digests += xxhash.xxh3_128_digest(key)
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        doc_keys = chunk.drop_columns("text").take(pa.array(row_indices, pa.int32()))
        yield pa.record_batch(
            [
                high,
                low,
                doc_keys["doc_id"],
                doc_keys["digest"],
                pa.array(positions, pa.int32()),
            ],
            _SORT_COLUMNS,
        )


def _scan(
    batches: Iterator[pa.RecordBatch], rule: LineDedupRule
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's occurrences that are ``certain`` to be dropped or depend on an adjacent partition.

    For the current key, only occurrences in its first ``min_documents`` documents are buffered. Any later occurrence
    shows that the key is frequent and can't be its first, so it can be dropped immediately.
    """
    buffered, at_partition_start = [], True
    for batch in filter(len, batches):
        rows = pa.concat_batches([*buffered, batch])
        rows = rows.filter(
            _differs_from_previous(rows, "high", "low", "digest", "position")
        )
        is_new_key = _differs_from_previous(rows, "high", "low")
        key_index = np.cumsum(is_new_key) - 1
        is_new_document = is_new_key | _differs_from_previous(rows, "digest")
        running_doc_count = np.cumsum(is_new_document)
        within_threshold = (
            running_doc_count - running_doc_count[is_new_key][key_index]
            < rule.min_documents
        )
        is_frequent = (
            np.bincount(key_index, is_new_document)[key_index] >= rule.min_documents
        )

        is_pending = within_threshold & (key_index == key_index[-1])
        is_boundary = within_threshold & (key_index == 0) & at_partition_start
        should_drop = is_frequent & ~(is_new_key & rule.keep_first)
        yield rows.append_column("certain", pa.array(~is_boundary)).filter(
            (should_drop | is_boundary) & ~is_pending
        )
        buffered = [rows.filter(is_pending)]
        at_partition_start = at_partition_start and key_index[-1] == 0
    for rows in buffered:
        yield rows.append_column("certain", pa.array(np.zeros(len(rows), bool)))


def _differs_from_previous(batch: pa.RecordBatch, *columns: str) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any of ``columns``."""
    return np.r_[
        True, np.any([np.diff(numbers(batch[name])) != 0 for name in columns], axis=0)
    ]


def _resolve_boundary_keys(boundary_df: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return boundary occurrences to drop. Each partition contributes at most ``min_documents`` documents per key."""
    window_spec = "PARTITION BY high, low ORDER BY doc_id, digest"
    rank_cols = named_columns(
        document=f"dense_rank() OVER ({window_spec})",
        place=f"rank() OVER ({window_spec}, position)",
    )
    count_cols = named_columns(documents="max(document) OVER (PARTITION BY high, low)")
    ranked_df = boundary_df.select("*", *rank_cols).select("*", *count_cols)
    return ranked_df.filter(
        f"documents >= {rule.min_documents} AND place > {int(rule.keep_first)}"
    ).select(*_SORT_COLUMNS)
