"""Compressed block storage for symmetric graphs, far smaller than one row per edge and direction.

Points are hash-partitioned into *shards*, and a *block* stores each edge between two shards once. Shards are assigned
round-robin to *bands*, and a *tile* contains the blocks between two bands, so a task that processes a tile needs only
the points of those bands.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from stopwise.functions.expressions import named_columns
from stopwise.operators.arrays import numbers
from stopwise.runtime.session import get_parallelism

# Target block size: roughly this many points' worth of edges.
POINTS_PER_BLOCK = 4096
POINTS_PER_BAND = 2_000_000
MIN_BANDS = 4
# A graph with at most this many edges per point is sparse and can use fewer bands.
SPARSE_EDGES = 32
MIN_SPARSE_BANDS = 3
# Number of edges that a task buffers before sorting them by block.
EDGES_PER_SORT = 1_000_000

_WEIGHT_AGGREGATES = ("count", "sum", "min", "max")


@dataclass(frozen=True)
class BlockGrid:
    """The partitioning of a graph into shards and bands."""

    points: int
    shards: int
    bands: int

    @classmethod
    def of(cls, spark: SparkSession, num_points: int) -> BlockGrid:
        """Create a grid sized for a graph of about ``num_points`` points."""
        num_bands = max(
            MIN_BANDS,
            math.isqrt(get_parallelism(spark)) + 1,
            math.ceil(num_points / POINTS_PER_BAND),
        )
        return cls(
            num_points,
            num_bands
            * max(1, math.ceil(math.sqrt(num_points / POINTS_PER_BLOCK) / num_bands)),
            num_bands,
        )

    def for_edges(self, num_edges: int) -> BlockGrid:
        """Return a grid with the same shards, using fewer bands for sparse graphs, where replicating points dominates."""
        if num_edges > SPARSE_EDGES * self.points:
            return self
        return replace(
            self, bands=max(MIN_SPARSE_BANDS, math.ceil(self.points / POINTS_PER_BAND))
        )

    def shard_of(self, key: str) -> str:
        """Return SQL for a point's shard id."""
        return f"int(pmod(xxhash64({key}), {self.shards}))"

    def by_shard(self, df: DataFrame) -> GroupedData:
        """Group rows by ``shard``, with one partition per shard."""
        return df.repartitionById(self.shards, "shard").groupBy("shard")

    def edges_by_block(self, edges: DataFrame) -> GroupedData:
        """Group compressed chunks of ``edges`` by block, orienting each edge so that its head is in the lower shard."""
        oriented_edges = edges.select(
            "*", *named_columns(one=self.shard_of("head"), other=self.shard_of("tail"))
        ).select(
            *named_columns(
                head="if(one > other, tail, head)",
                tail="if(one > other, head, tail)",
                weight="double(weight)",
            ),
            *named_columns(block=_block_id_sql("one", "other")),
        )
        return self._by_block(
            oriented_edges.mapInArrow(_serialize_blocks, "block INT, edges BINARY")
        )

    def shards_by_block(self, shards: DataFrame) -> GroupedData:
        """Replicate each shard's rows to every block that involves the shard, and group them by block."""
        replicated = shards.select(
            "*", *named_columns(_other=f"explode(sequence(0, {self.shards - 1}))")
        )
        return self._by_block(
            replicated.select(
                *named_columns(block=_block_id_sql("shard", "_other")), *shards.columns
            )
        )

    def blocks_in_tiles(self, blocks: DataFrame) -> DataFrame:
        """Assign each block a ``tile`` from its ``head_shard`` and ``tail_shard``, with one partition per tile.

        Blocks within a single band are distributed across that band's tiles, which already have its points.
        """
        head_band = f"head_shard % {self.bands}"
        tail_band = f"tail_shard % {self.bands}"
        fallback_band = f"({head_band} + 1 + ((head_shard + tail_shard) div {self.bands}) % {self.bands - 1}) % {self.bands}"
        return self._in_tiles(
            blocks.select(
                "*",
                *named_columns(
                    tile=_pair_index_sql(
                        head_band,
                        f"if({head_band} = {tail_band}, {fallback_band}, {tail_band})",
                    )
                ),
            )
        )

    def shards_in_tiles(self, shards: DataFrame) -> DataFrame:
        """Return one row per ``tile``, co-partitioned with its blocks, with a ``shards`` map of its two bands' rows."""
        replicated = shards.select(
            "*", *named_columns(_step=f"explode(sequence(1, {self.bands - 1}))")
        )
        tile_sql = _pair_index_sql(
            f"shard % {self.bands}", f"(shard + _step) % {self.bands}"
        )
        entries = replicated.select(
            *named_columns(
                tile=tile_sql,
                entry=f"struct(shard, struct({', '.join(shards.columns)}))",
            )
        )
        return (
            self._in_tiles(entries)
            .groupBy("tile")
            .agg(*named_columns(shards="map_from_entries(collect_list(entry))"))
        )

    def _by_block(self, df: DataFrame) -> GroupedData:
        return df.repartitionById(math.comb(self.shards + 1, 2), "block").groupBy(
            "block"
        )

    def _in_tiles(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(math.comb(self.bands, 2), "tile")


def to_undirected_edges(graph: DataFrame) -> DataFrame:
    """Keep one direction of each edge in a symmetric graph."""
    return graph.filter("nvl(head <= tail, head IS NULL)")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Add the reverse of every edge except self-loops. This is the inverse of ``to_undirected_edges``."""
    both_directions_sql = "stack(2, true, head, tail, NOT head <=> tail, tail, head) AS (is_new, head, tail)"
    return (
        edges.selectExpr(both_directions_sql, "weight").filter("is_new").drop("is_new")
    )


def aggregate_edge_weights(edges: DataFrame, num_points: int) -> DataFrame:
    """Compute the count, sum, min and max of the weights of each distinct undirected edge, ignoring orientation."""

    def aggregate_block(chunks: pa.Table) -> pa.Table:
        per_edge = deserialize_tables(chunks["edges"]).group_by(
            ["head", "tail"], use_threads=False
        )
        return per_edge.aggregate(
            [("weight", agg_name) for agg_name in _WEIGHT_AGGREGATES]
        )

    key_type = dict(edges.dtypes)["head"]
    schema = f"head {key_type}, tail {key_type}, weight_count BIGINT, weight_sum DOUBLE, weight_min DOUBLE, weight_max DOUBLE"
    return (
        BlockGrid.of(edges.sparkSession, num_points)
        .edges_by_block(edges)
        .applyInArrow(aggregate_block, schema)
    )


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize_tables(chunks: pa.Array | pa.ChunkedArray) -> pa.Table:
    """Deserialize and concatenate a column of tables written by ``serialize_table``."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.concat_tables(
        pa.ipc.open_stream(chunk.as_buffer(), options=options).read_all()
        for chunk in chunks
    )


def _pair_index_sql(left: str, right: str) -> str:
    """Return SQL that maps unordered pairs of distinct non-negative integers to consecutive indices from 0."""
    return f"int(greatest({left}, {right}) * (greatest({left}, {right}) - 1L) div 2 + least({left}, {right}))"


def _block_id_sql(left: str, right: str) -> str:
    return _pair_index_sql(f"least({left}, {right})", f"greatest({left}, {right}) + 1")


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in _coalesce_batches(batches):
        edges = edges.sort_by("block")
        block_ids, offsets, lengths = np.unique(
            numbers(edges["block"]), return_index=True, return_counts=True
        )
        chunks = [
            serialize_table(edges.slice(*span).drop_columns("block"))
            for span in zip(offsets, lengths)
        ]
        yield pa.record_batch(
            {"block": block_ids, "edges": pa.array(chunks, pa.binary())}
        )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= EDGES_PER_SORT:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer).combine_chunks()
