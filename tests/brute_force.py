"""Brute-force reference implementations of the clustering and nearest-neighbour operators, for small inputs."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd


def euclidean(points: np.ndarray) -> np.ndarray:
    return np.sqrt(sum(np.subtract.outer(axis, axis) ** 2 for axis in points.T))


def indicator_matrix(sets: Sequence[Sequence[int]]) -> np.ndarray:
    indicators = np.zeros(
        (len(sets), max((max(elements, default=0) for elements in sets), default=0) + 1)
    )
    for row, elements in enumerate(sets):
        indicators[row, list(elements)] = 1
    return indicators


def dice(sets: Sequence[Sequence[int]]) -> np.ndarray:
    indicators = indicator_matrix(sets)
    size_sums = np.add.outer(indicators.sum(axis=1), indicators.sum(axis=1))
    return np.where(
        size_sums > 0, 1 - 2 * (indicators @ indicators.T) / np.maximum(size_sums, 1), 0
    )


def gower(
    pdf: pd.DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> np.ndarray:
    terms = [
        np.not_equal.outer(pdf[name].to_numpy(), pdf[name].to_numpy()) * 1.0
        for name in categorical_cols
    ]
    for name in numeric_cols:
        values = pdf[name].to_numpy()
        terms.append(np.abs(np.subtract.outer(values, values)) / (np.ptp(values) or 1))
    return sum(terms) / len(terms)


def least_reachable(keys: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    labels = keys.copy()
    while not np.array_equal(
        labels,
        new_labels := np.where(adjacency, labels, labels[:, None]).min(
            axis=1, initial=2**62
        ),
    ):
        labels = new_labels
    return labels


def dbscan(
    keys: np.ndarray, adjacency: np.ndarray, min_points: int
) -> list[tuple[int, bool, int]]:
    """Run DBSCAN on an adjacency matrix and return sorted (key, is_core, cluster) tuples."""
    is_core = adjacency.sum(axis=1) >= min_points
    labels = least_reachable(keys[is_core], adjacency[np.ix_(is_core, is_core)])
    clusters = [
        min(labels[neighbour_mask], default=-1)
        for neighbour_mask in adjacency[:, is_core]
    ]
    return sorted(zip(keys.tolist(), is_core.tolist(), map(int, clusters)))


def assert_exact_neighbours(
    actual: pd.DataFrame,
    key_col: str,
    keys: Sequence[int],
    distances: np.ndarray,
    k: int,
) -> None:
    """Assert that each point has its k nearest neighbours in order, with correct distances and no self or duplicates."""
    k = min(k, len(keys) - 1)
    key_to_index = pd.Series(range(len(keys)), index=keys)
    actual = actual.assign(
        own=actual[key_col].map(key_to_index),
        other=actual["neighbour_id"].map(key_to_index),
    ).sort_values(["own", "rank"])
    assert actual["rank"].tolist() == list(range(1, k + 1)) * len(keys)
    assert not actual.duplicated(["own", "other"]).any()
    assert (actual["own"] != actual["other"]).all()
    np.testing.assert_allclose(
        actual["distance"], distances[actual["own"], actual["other"]], atol=1e-12
    )
    np.testing.assert_allclose(
        actual["distance"], np.sort(distances, axis=1)[:, 1 : k + 1].ravel(), atol=1e-12
    )


def neighbour_distance_ratio(
    embedding: np.ndarray, distances: np.ndarray, k: int = 15
) -> float:
    """Return the mean true distance to the k nearest neighbours in the embedding, divided by the all-pairs mean."""
    nearest = np.argsort(
        euclidean(embedding) + np.diag(np.full(len(embedding), np.inf)), axis=1
    )[:, :k]
    return np.take_along_axis(distances, nearest, axis=1).mean() / distances.mean()


def neighbour_recall(embedding: np.ndarray, distances: np.ndarray, k: int) -> float:
    """Return recall@k of the embedding's nearest neighbours against the true ones, counting ties as hits."""
    self_penalty = np.diag(np.full(len(embedding), np.inf))
    nearest = np.argsort(euclidean(embedding) + self_penalty, axis=1)[:, :k]
    return (
        np.take_along_axis(distances, nearest, axis=1)
        <= np.sort(distances + self_penalty)[:, k - 1, None]
    ).mean()
