"""Spatial partitioning of distinct points into balanced boxes, so that nearby points are processed by the same task."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from stopwise.operators.arrays import to_matrix, numbers

SAMPLES_PER_BOX = 64
BOXES_PER_LAYER = 16_384


@dataclass(frozen=True)
class _SplitNode:
    axis: int
    value: float
    below: _SplitNode | int
    above: _SplitNode | int


@dataclass(frozen=True)
class Tiling:
    """A k-d tree whose leaf boxes cover the whole space; a sample only determines the split values.

    If more tiles are needed than a small tree has boxes, each box is hash-partitioned into ``layers`` tiles. This keeps
    both the tree size and the tile size bounded as the data grows.
    """

    axes: tuple[str, ...]
    boxes: int
    layers: int
    root: _SplitNode | int

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        axes: Sequence[str],
        num_points: int,
        tiles: int,
        boxes_per_layer: int = BOXES_PER_LAYER,
    ) -> Tiling:
        """Fit about ``tiles`` tiles to ``num_points`` points, or fewer if the tiles would be too small."""
        tiles = max(min(tiles, num_points // SAMPLES_PER_BOX), 1)
        num_layers = math.ceil(tiles / boxes_per_layer)
        num_boxes = math.ceil(tiles / num_layers)
        sample_size = num_boxes * SAMPLES_PER_BOX
        sample = points.select(*axes).filter(
            f"pmod(xxhash64({', '.join(axes)}), {max(num_points, 1)}) < {sample_size}"
        )
        positions = to_matrix(sample.limit(2 * sample_size).toArrow(), axes)
        return cls(
            tuple(axes),
            num_boxes,
            num_layers,
            _build_kd_tree(positions, num_boxes, itertools.count()),
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Add a ``tile`` column with each point's tile id."""

        def find_box_ids(*coordinates: pa.Array) -> pa.Array:
            positions = np.column_stack([numbers(column) for column in coordinates])
            box_ids = np.zeros(len(positions), dtype=np.int32)
            for box_id, indexes in self._reached_boxes(
                positions, np.zeros(len(positions))
            ):
                box_ids[indexes] = box_id
            return pa.array(box_ids)

        layer = F.pmod(F.hash(*self.axes), F.lit(self.layers))
        return points.withColumn(
            "tile", F.arrow_udf(find_box_ids, "int")(*self.axes) * self.layers + layer
        )

    def group(self, df: DataFrame) -> GroupedData:
        """Group rows by their ``tile``, with one task per tile."""
        return df.repartitionById(self.boxes * self.layers, "tile").groupBy("tile")

    def reached(
        self, positions: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield candidate tile ids, each with the indexes of the positions whose search radius may overlap the tile."""
        for box_id, indexes in self._reached_boxes(positions, radii):
            yield from (
                (box_id * self.layers + layer, indexes) for layer in range(self.layers)
            )

    def _reached_boxes(
        self, positions: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        stack = [(self.root, np.arange(len(positions)))]
        while stack:
            node, indexes = stack.pop()
            if isinstance(node, int):
                yield node, indexes
            elif len(indexes):
                centre = positions[indexes, node.axis]
                radius = radii[indexes]
                stack.append((node.below, indexes[centre - radius < node.value]))
                stack.append((node.above, indexes[centre + radius >= node.value]))


def _build_kd_tree(
    sample: np.ndarray, num_boxes: int, box_ids: Iterator[int]
) -> _SplitNode | int:
    """Build a k-d tree, preferring the widest axis that still splits evenly when many points share a coordinate."""
    if num_boxes > 1 and len(sample) > 1:
        split_values = np.quantile(sample, (num_boxes // 2) / num_boxes, axis=0)
        axis = int(
            np.argmax(
                np.ptp(sample, axis=0) * (sample < split_values).mean(axis=0) ** 2
            )
        )
        is_below = sample[:, axis] < split_values[axis]
        if is_below.any():
            num_boxes_below = min(
                max(round(num_boxes * is_below.mean()), 1), num_boxes - 1
            )
            below = _build_kd_tree(sample[is_below], num_boxes_below, box_ids)
            return _SplitNode(
                axis,
                float(split_values[axis]),
                below,
                _build_kd_tree(sample[~is_below], num_boxes - num_boxes_below, box_ids),
            )
    return next(box_ids)
