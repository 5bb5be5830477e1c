"""Word shingling and lossless prefix filtering for set similarity joins."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame

from stopwise.functions.expressions import named_columns
from stopwise.llm.texts import Words, record, text_udf
from stopwise.operators.arrays import to_list_array, starts
from stopwise.runtime.scratch import materialize, release


def shingle_set(text_column: str, width: int, percent: int = 100) -> Column:
    """Compute a text's ``width``-word shingle set as a 128-bit ``fingerprint``, ``size`` and sorted ``shingles``.

    ``shingles`` holds only the smallest hashes, just over ``percent`` percent of the set. ASCII letters are lowercased.
    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    kernel = partial(_compute_shingles, width=width, percent=percent)
    return text_udf(kernel, "fingerprint BINARY, size BIGINT, shingles ARRAY<BIGINT>")(
        text_column
    )


def find_candidate_pivots(
    shingle_sets: DataFrame, similarity_percent: int
) -> DataFrame:
    """Return (``set_id``, ``pivot``) pairs such that any two sets meeting the similarity threshold share a pivot.

    A shingle's pivot is the lowest ``set_id`` containing it. A set lacks at most 100 - ``similarity_percent`` percent
    of a similar set's shingles, so with both sorted by ascending frequency, their first shared shingle falls within a
    prefix of about that length. Each set is therefore assigned only to the pivots of its prefix, and is dropped if no
    other set contains any of those shingles.

    This also holds if ``shingles`` contains only each set's smallest hashes, provided all sets retain the same fraction
    and it exceeds the fraction a similar set may lack. Retaining more hashes lets more frequent shingles be skipped.
    """
    postings = shingle_sets.select(
        "set_id", *named_columns(shingle="explode(shingles)")
    )
    shingle_counts = postings.groupBy("shingle").agg(
        *named_columns(holders="count(*)", pivot="min(set_id)")
    )
    shared_shingles = materialize(
        shingle_counts.filter("holders > 1"), "shared-shingles"
    )
    suffix_length = named_columns(
        ignorable=f"size(shingles) - (size * {100 - similarity_percent} + 99) div 100 - 1"
    )
    cumulative_count = named_columns(
        passed="sum(count) OVER (PARTITION BY set_id ORDER BY holders DESC, pivot DESC)"
    )
    prefix_pivots = (
        postings.join(shared_shingles, "shingle")
        .groupBy("set_id", "holders", "pivot")
        .count()
        .join(shingle_sets.select("set_id", *suffix_length), "set_id")
        .select("*", *cumulative_count)
        .filter("passed > ignorable")
    )
    pivots = materialize(prefix_pivots.select("set_id", "pivot").distinct(), "pivots")
    release(shared_shingles)
    return pivots


def _compute_shingles(texts: pa.Array, width: int, percent: int) -> pa.StructArray:
    words = Words(pc.ascii_lower(texts))
    window_hashes = words.windows(width)[0].view(np.int64)
    shingle_sets = []
    for offset, count in zip(starts(words.counts).tolist(), words.counts.tolist()):
        hashes = np.sort(
            window_hashes[offset : offset + max(count - width + 1, min(count, 1))]
        )
        shingle_sets.append(
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        )
    sketches = [hashes[: len(hashes) * percent // 100 + 1] for hashes in shingle_sets]
    return record(
        fingerprint=pa.array(
            [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets], pa.binary()
        ),
        size=np.array([len(hashes) for hashes in shingle_sets]),
        shingles=to_list_array(
            np.concatenate(sketches), np.array([len(hashes) for hashes in sketches])
        ),
    )
