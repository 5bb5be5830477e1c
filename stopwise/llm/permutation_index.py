"""Approximate cosine nearest neighbour search using a metric inverted file (Amato, Gennaro and Savino, 2014)."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.functions.expressions import named_columns, quoted
from stopwise.operators.arrays import (
    numbers,
    to_list_array,
    element_positions,
    flatten_lists,
)
from stopwise.operators.ranking import first_per_key
from stopwise.runtime.scratch import materialize

MIN_SHARDS = 8
_COSINES_PER_PRODUCT = 1 << 20


@dataclass(frozen=True)
class IndexSettings:
    """Index and search settings. The index is fitted on a sample of ``pivots`` vectors, but every vector is indexed.

    A vector is added to the posting lists of its ``posted`` nearest pivots, and a query probes those of its ``probed``
    nearest. In each shard of about ``shard_rows`` vectors, a ``rerank_share`` fraction is reranked exactly, with at
    least ``rerank_factor`` candidates per requested neighbour. The defaults work even for unclustered vectors.

    ``pivots`` and ``rerank_share`` are base values for indexes much smaller than ``base_rows``; see ``for_rows``.
    """

    pivots: int = 4096
    posted: int = 64
    probed: int = 128
    rerank_share: float = 0.08
    rerank_factor: int = 4
    shard_rows: int = 8192
    block_queries: int = 8192
    seed: int = 0
    base_rows: float = 100_000
    max_pivots: int = 32_768

    def for_rows(self, num_rows: int) -> IndexSettings:
        """Return the settings scaled for ``num_rows`` vectors. An infinite ``base_rows`` disables scaling.

        In larger datasets, nearest neighbours are closer and easier to distinguish by their pivots. The pivot count
        therefore grows with the square root of the row count, up to ``max_pivots``, which shortens each posting list.
        The reranked fraction shrinks at the same rate.
        """
        scale = math.sqrt(1 + num_rows / self.base_rows)
        pivots = min(round(self.pivots * scale), self.max_pivots)
        return replace(
            self,
            pivots=pivots,
            rerank_share=self.rerank_share / scale,
            base_rows=math.inf,
        )


class PermutationIndex:
    """An index that represents each vector by the ranking of its nearest pivots.

    Rows are hash-partitioned into shards by id, and each shard has its own inverted index, so hot pivots and large
    groups of duplicates cannot cause task skew.

    Indexed rows and queries are dropped if their id is null, or their vector is null, all zeros, not of the most common
    dimension, or contains a null or non-finite value. Rows are deduplicated by id and other columns are ignored.
    Searching an empty index returns no results.
    """

    def __init__(
        self,
        rows: DataFrame,
        settings: IndexSettings = IndexSettings(),
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ):
        self._columns = id_column, vector_column
        valid_rows = _filter_valid_vectors(rows, *self._columns)
        dim_counts = valid_rows.groupBy(*named_columns(length="size(vector)")).count()
        self._length, num_rows = dim_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        self.settings = settings = settings.for_rows(num_rows)
        self._shards = max(MIN_SHARDS, math.ceil(num_rows / settings.shard_rows))
        hash_ordered = valid_rows.filter(f"size(vector) = {self._length}").orderBy(
            F.xxhash64(F.lit(settings.seed), "id", "vector")
        )
        sample = hash_ordered.limit(settings.pivots).toArrow()["vector"]
        self._pivots = np.unique(
            _l2_normalise(_to_matrix(sample, self._length)), axis=0
        )
        self.entries = self._represent(rows, settings.posted)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and exact cosine ``score`` for each query's top ``k`` neighbours.

        Candidates are ranked by Spearman's footrule distance between their pivot permutation and the query's, and the
        best are reranked exactly. The query's own id is excluded, and ties are broken by the smaller id.
        """
        return self._search(queries, k, self.settings)

    def recall(self, queries: DataFrame, k: int) -> float:
        """Return the recall@k of ``search``, measured against an exact brute-force search."""
        ground_truth = self._search(
            queries, k, replace(self.settings, rerank_share=1.0)
        ).select("query_id", "vec_id")
        joined = ground_truth.join(
            self.search(queries, k), ["query_id", "vec_id"], "left"
        )
        return (
            joined.agg(*named_columns(recall="nvl(avg(int(rank IS NOT NULL)), 1)"))
            .first()
            .recall
        )

    def _search(self, queries: DataFrame, k: int, settings: IndexSettings) -> DataFrame:
        query_entries = self._represent(queries, settings.probed)
        num_blocks = max(1, math.ceil(query_entries.count() / settings.block_queries))
        query_entries = query_entries.select(
            "*",
            *named_columns(
                block=_hash_partition_id(num_blocks),
                shard=_explode_partition_ids(self._shards),
            ),
        )
        index_entries = self.entries.select(
            "*",
            *named_columns(
                shard=_hash_partition_id(self._shards),
                block=_explode_partition_ids(num_blocks),
            ),
        )
        search_shard = _make_shard_search(len(self._pivots), self._length, k, settings)
        tiles = query_entries.groupBy("shard", "block").cogroup(
            index_entries.groupBy("shard", "block")
        )
        shard_results = tiles.applyInArrow(
            search_shard, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
        )
        rank = named_columns(
            rank="row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
        )
        return shard_results.select("query_id", *rank, "vec_id", "score").filter(
            f"rank <= {k}"
        )

    def _represent(self, rows: DataFrame, num_nearest: int) -> DataFrame:
        """Encode each row as ``id``, ``vector`` and ``permutation`` (the indices of its nearest pivots, nearest first)."""
        pivots, dim = self._pivots, self._length

        @F.arrow_udf("ARRAY<INT>")
        def compute_permutations(vectors: pa.Array) -> pa.Array:
            return to_list_array(
                _find_nearest_pivots(
                    _l2_normalise(_to_matrix(vectors, dim)), pivots, num_nearest
                )
            )

        valid_rows = _filter_valid_vectors(rows, *self._columns).filter(
            f"size(vector) = {dim}"
        )
        deduplicated = first_per_key(valid_rows, ["id"], "xxhash64(vector)")
        return materialize(
            deduplicated.withColumn("permutation", compute_permutations("vector")),
            "permutations",
        )


class _InvertedIndex:
    """Posting lists that map each pivot to the rows whose permutation contains it, and its position in each."""

    def __init__(self, permutations: np.ndarray, pivots: int):
        self._size, self._posted = permutations.shape
        self._rows, self._positions = np.divmod(
            np.argsort(permutations.ravel(), kind="stable"), self._posted
        )
        self._bounds = np.r_[
            0, np.cumsum(np.bincount(permutations.ravel(), minlength=pivots))
        ]

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's footrule distance to ``permutation``. Missing pivots rank just past the end of the longer list."""
        missing_rank = max(len(permutation), self._posted)
        lengths = self._bounds[permutation + 1] - self._bounds[permutation]
        postings = np.repeat(self._bounds[permutation], lengths) + element_positions(
            lengths
        )
        max_ranks = np.maximum(
            self._positions[postings], np.repeat(np.arange(len(permutation)), lengths)
        )
        disjoint_distance = (missing_rank - np.arange(len(permutation))).sum() + (
            missing_rank - np.arange(self._posted)
        ).sum()
        return disjoint_distance - 2 * np.bincount(
            self._rows[postings], missing_rank - max_ranks, self._size
        )


def _make_shard_search(
    pivots: int, dim: int, k: int, settings: IndexSettings
) -> Callable[..., pa.Table]:
    def search_shard(queries, shard):
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if queries.num_rows and shard.num_rows:
            shard = shard.sort_by("id")
            ids = numbers(shard["id"])
            vectors = _l2_normalise(_to_matrix(shard["vector"], dim))
            index = _InvertedIndex(
                flatten_lists(shard["permutation"])[0].reshape(len(ids), -1), pivots
            )
            num_candidates = min(
                len(ids),
                max(
                    math.ceil(settings.rerank_share * len(ids)),
                    settings.rerank_factor * k,
                ),
            )
            permutations = flatten_lists(queries["permutation"])[0].reshape(
                queries.num_rows, -1
            )
            tie_breaker = np.arange(len(ids)) / len(ids)
            for query_id, vector, permutation in zip(
                numbers(queries["id"]),
                _l2_normalise(_to_matrix(queries["vector"], dim)),
                permutations,
            ):
                rows = np.sort(
                    np.argpartition(
                        index.footrule(permutation) + tie_breaker, num_candidates - 1
                    )[:num_candidates]
                )
                rows = rows[ids[rows] != query_id]
                # Unlike matrix multiplication, this gives identical vectors bitwise-identical scores.
                scores = (vectors[rows] * vector).sum(axis=1)
                top_k = np.argsort(-scores, kind="stable")[:k]
                results.append(
                    (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
                )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )

    return search_shard


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    renamed = rows.select(
        *named_columns(id=f"bigint({quoted(id_column)})", vector=quoted(vector_column))
    )
    return renamed.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )


def _hash_partition_id(num_partitions: int) -> str:
    return f"int(pmod(xxhash64(id), {num_partitions}))"


def _explode_partition_ids(num_partitions: int) -> str:
    return f"explode(sequence(0, {num_partitions - 1}))"


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return flatten_lists(vectors)[0].astype(float).reshape(-1, dim)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Normalise vectors to unit length. Pre-scaling by a power of two is lossless and avoids overflow and underflow."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, num_nearest: int
) -> np.ndarray:
    num_nearest = min(num_nearest, len(pivots))
    permutations = np.empty((len(vectors), num_nearest), np.int32)
    batch_size = math.ceil(_COSINES_PER_PRODUCT / max(len(pivots), 1))
    for start in range(0, len(vectors), batch_size):
        rows = slice(start, start + batch_size)
        distances = -(vectors[rows] @ pivots.T)
        nearest = np.argpartition(distances, num_nearest - 1, axis=1)[:, :num_nearest]
        permutations[rows] = np.take_along_axis(
            nearest, np.take_along_axis(distances, nearest, 1).argsort(axis=1), 1
        )
    return permutations
